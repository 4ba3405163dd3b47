from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from reelhouse.cli import REPORTS, main
from reelhouse.plans.lists import read_snapshots
from reelhouse.sources.archive import DATASETS
from reelhouse.sources.schemas import FEED_PAGES
from reelhouse.streaming.jobs import STREAM_JOBS
from tests.builders import (
    D1,
    D2,
    at,
    make_df,
    land,
    make_page,
    make_response,
    collect_sorted,
    make_movie_version,
)


def test_run_then_query_the_lake_with_sql(lake, tmp_path):
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1]), make_page(1, [1], run=at(D2))],
    )
    job_args = ["--jobs", "bronze_favorite_movies", "silver_favorites"]
    for day in ("2025-06-01", "2025-06-02"):
        main(["run", "--root", lake.root, "--day", day, *job_args], lake.spark)
    output_path = str(tmp_path / "result")
    statement = "SELECT id, add_date, last_date FROM silver_favorites"
    main(["sql", "--root", lake.root, "--output", output_path, statement], lake.spark)
    assert collect_sorted(lake.spark.read.parquet(output_path)) == [(1, D1, D2)]


def test_import_list_loads_legacy_files_idempotently(lake, tmp_path):
    legacy_dir = tmp_path / "old"
    legacy_dir.mkdir()
    csv_text = (
        "\ufeffid;original_title;title;rating;job_date\r\n42.0;Ação;;7.5;2025-06-01\r\n"
    )
    (legacy_dir / "rated_20250601.csv").write_bytes(csv_text.encode())
    command = [
        "import-list",
        "--root",
        lake.root,
        "rated_movies",
        "--files",
        str(legacy_dir),
    ]
    for owner in ("7", "8", "7"):
        main([*command, "--owner", owner], lake.spark)
    assert collect_sorted(read_snapshots(lake)) == [
        (owner, "rated_movies", 42, "Ação", None, 7.5, D1) for owner in (7, 8)
    ]


def test_stream_processes_landing_backlog(lake):
    lake.landing.land(
        "feed_pages", make_df(lake.spark, FEED_PAGES, [make_page(1, [1])])
    )
    main(["stream", "--root", lake.root, "registry"], lake.spark)
    assert collect_sorted(STREAM_JOBS["registry"].result(lake)) == [
        (1, D1, "favorites")
    ]


def test_query_prints_a_report(spark, data_root, capsys):
    main(["query", "--archive", str(data_root / "sf0.001"), "report_top_profit"], spark)
    assert "profit_rank" in capsys.readouterr().out


def test_extract_requires_api_url(lake):
    with pytest.raises(SystemExit, match="--api-url"):
        main(
            ["extract", "--root", lake.root, "--subscriptions", "none.csv"], lake.spark
        )


def test_lake_reports_include_movie_fetched_same_day(lake, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_rows = {
        "movie_details": [make_movie_version(1, 1, at(D1), budget=1, revenue=5)],
        "export_lines": [(1, D2, '{"id":2}')],
    }
    for dataset in DATASETS:
        land(archive_dir, dataset, archive_rows.get(dataset, []))
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [2], feed="popular", run=at(D2))],
    )
    land(
        lake.landing.folder,
        "detail_responses",
        [make_response(2, D2, revenue=9, vote_count=3)],
    )

    def run_cli(*command: str) -> DataFrame:
        output_path = str(tmp_path / command[0])
        main([*command, "--root", lake.root, "--output", output_path], lake.spark)
        return lake.spark.read.parquet(output_path)

    main(["import", "--root", lake.root, "--archive", str(archive_dir)], lake.spark)
    main(
        ["run", "--root", lake.root, "--day", str(D2), "--allow-missing-pulls"],
        lake.spark,
    )
    top_profit_df = run_cli("report", "report_top_profit")
    assert collect_sorted(top_profit_df, "profit_rank", "id", "lucro") == [
        (1, 2, 9),
        (2, 1, 4),
    ]
    dashboard_df = run_cli("dashboard", "--movies", "2")
    assert collect_sorted(
        dashboard_df, "id", "votos", "popular_regions", "watchlist_accounts"
    ) == [(2, 3, 1, 0)]
    period_df = run_cli("period", "--days", str(D1), str(D2))
    assert collect_sorted(period_df, "id", "snapshots") == [(1, 1), (2, 1)]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda report: report(lake.spark, lake).collect(), REPORTS.values()
            )
        )
