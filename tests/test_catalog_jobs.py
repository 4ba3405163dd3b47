from pathlib import Path

import pytest

from reelhouse.plans import catalog, details, ids, layout
from reelhouse.plans.history import import_history
from reelhouse.sources import exports, schemas, storage
from tests.builders import (
    D1,
    D2,
    D3,
    at,
    current_files,
    data_files,
    make_df,
    land,
    make_page,
    make_response,
    collect_sorted,
    make_movie_version,
)

RUN_1, RUN_2 = at(D1, 9, 30), at(D2, 9, 30)


def write_export(lake, day, *movie_ids):
    lines = [(1, day, f'{{"id":{movie_id}}}') for movie_id in movie_ids]
    exports.write_exports(
        make_df(lake.spark, schemas.EXPORT_LINES, lines), lake.exports_dir
    )


def test_interrupted_run_resumes_and_rerun_is_idempotent(lake, monkeypatch, tmp_path):
    monkeypatch.setattr(
        storage, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    write_export(lake, D1, 1, 2)
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1, 1, 3, 4], feed="changes", run=at(D2))],
    )
    land(
        lake.landing.folder,
        "detail_responses",
        [
            make_response(1, vote_count=10),
            make_response(2, http_status=500),
            *[make_response(movie_id, D2, vote_count=20) for movie_id in (1, 2, 3, 9)],
        ],
    )
    catalog.run_catalog(lake, RUN_1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "refresh_dimension", lambda *args: 1 / 0)
        catalog.run_catalog(lake, RUN_2)

    for _ in range(2):
        catalog.run_catalog(lake, RUN_2)
        for spec in (layout.BRONZE_DETAILS, layout.SILVER_DETAILS):
            timestamps = collect_sorted(
                lake.table(spec).read(), "id", "job_date", "updated_date"
            )
            assert timestamps == [
                (1, RUN_1, RUN_2),
                (2, RUN_2, RUN_2),
                (3, RUN_2, RUN_2),
            ]
        dimension_rows = collect_sorted(
            lake.table(layout.GOLD_DIM_MOVIE).read(), "id", "updated_date"
        )
        assert dimension_rows == [(1, RUN_2), (2, RUN_2), (3, RUN_2)]
        fact_rows = collect_sorted(
            lake.table(layout.GOLD_FACT_MOVIE).read(), "job_date", "id", "votos"
        )
        assert fact_rows == [
            (RUN_1, 1, 10),
            (RUN_2, 1, 20),
            (RUN_2, 2, 20),
            (RUN_2, 3, 20),
        ]

    unloaded_rows = collect_sorted(
        lake.read_report("unloaded_ids"), "run_date", "movie_id", "http_status"
    )
    assert unloaded_rows == [(D1, 2, 500), (D2, 4, None)]
    assert not list((tmp_path / "shared").iterdir())
    assert not list(Path(lake.root).rglob("*staging*"))


def test_day_without_new_or_changed_movies_writes_nothing(lake):
    for name, rows in {
        "known_ids": [(1, "daily_dump", at(D1))],
        "movie_details": [make_movie_version(1, 1, at(D1))],
        "feed_pages": [],
        "detail_responses": [make_response(1, D2)],
    }.items():
        land(lake.landing.folder, name, rows)
    import_history(lake, lake.landing, [layout.BRONZE_IDS, layout.BRONZE_DETAILS])
    files_before = data_files(f"{lake.root}/bronze")
    details.load_details(lake, RUN_2)
    assert data_files(f"{lake.root}/bronze") == files_before


def test_failed_import_can_be_retried_without_duplicating_rows(lake):
    specs = [layout.BRONZE_IDS, layout.BRONZE_DETAILS]
    land(lake.landing.folder, "known_ids", [(1, "daily_dump", at(D1))])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_history(lake, lake.landing, specs)
    land(lake.landing.folder, "movie_details", [make_movie_version(1, 1, at(D1))])
    import_history(lake, lake.landing, specs)
    assert [lake.table(spec).read().count() for spec in specs] == [1, 1]


@pytest.mark.parametrize("spec", [layout.BRONZE_DETAILS, layout.BRONZE_POPULAR])
def test_import_killed_before_publish_is_rerun(lake, monkeypatch, spec):
    land(
        lake.landing.folder,
        "movie_details",
        [make_movie_version(1, 1, at(D1)), make_movie_version(2, 2, at(D2))],
    )
    land(
        lake.landing.folder,
        "popular_history",
        [(5, 1, "", 0.0, at(D1)), (5, 2, "", 0.0, at(D2))],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *args: 1 / 0)
        patch.setattr(storage, "remove_own", lambda *args: None)
        import_history(lake, lake.landing, [spec])
    # Simulate a crash during Spark's commit: one data file and the success marker are missing.
    (marker,) = Path(lake.root, "bronze").rglob(storage.FINISHED)
    data_files(marker.parent).pop().unlink()
    marker.unlink()
    import_history(lake, lake.landing, [spec])
    assert collect_sorted(lake.table(spec).read(), "id") == [(1,), (2,)]


def test_dimension_upserts_only_changed_movies(lake):
    def refresh(**second_movie_fields) -> set[Path]:
        rows = [
            make_movie_version(1, 1, at(D1)),
            make_movie_version(2, 2, at(D2), **second_movie_fields),
        ]
        silver_df = catalog.to_silver(make_df(lake.spark, schemas.MOVIE_DETAILS, rows))
        catalog.refresh_dimension(lake, silver_df)
        return current_files(lake.table(layout.GOLD_DIM_MOVIE))

    initial_files = refresh(title="same")
    assert refresh(title="same", vote_count=9) == initial_files
    unchanged_files = initial_files & refresh(original_title="same")
    assert [file.parent.name for file in unchanged_files] == ["day=2025-06-01"]
    assert collect_sorted(lake.table(layout.GOLD_DIM_MOVIE).read(), "titulo") == [
        (None,),
        (None,),
    ]


def test_fact_backfill_matches_daily_runs(lake):
    rows = [
        make_movie_version(1, 1, at(D1), vote_count=1),
        make_movie_version(2, 1, at(D2, 10), vote_count=2),
    ]
    rows += [
        make_movie_version(3, 1, at(D1, 1), vote_count=0, landed_at=at(D2)),
        make_movie_version(4, 2, at(D3, 11)),
    ]
    versions_df = make_df(lake.spark, schemas.MOVIE_DETAILS, rows)
    for days in ([D1, D3], [D1, D2, D3]):
        catalog.backfill_facts(lake, versions_df, [at(day, 10) for day in days])
    fact_rows = collect_sorted(
        lake.table(layout.GOLD_FACT_MOVIE).read(), "id", "job_date", "votos"
    )
    assert fact_rows == [(1, at(D1, 10), 1), (1, at(D2, 10), 1), (1, at(D3, 10), 2)]


def test_silver_skips_late_rows_before_watermark_but_loads_ties(lake):
    initial_rows = [make_movie_version(1, 1, at(D2), title="first")]
    late_rows = [
        make_movie_version(2, 2, at(D1)),
        make_movie_version(3, 1, at(D2), title="tied"),
        make_movie_version(4, None, at(D3)),
    ]
    for rows in (initial_rows, initial_rows + late_rows):
        catalog.refresh_silver(
            lake, bronze=make_df(lake.spark, schemas.MOVIE_DETAILS, rows)
        )
    assert collect_sorted(lake.table(layout.SILVER_DETAILS).read(), "id", "titulo") == [
        (1, "tied")
    ]


def test_silver_duplicates_are_reported_and_raise_only_in_strict_mode(lake):
    bronze_df = make_df(
        lake.spark, schemas.MOVIE_DETAILS, [make_movie_version(1, 1, at(D1))]
    )
    silver_df = catalog.to_silver(bronze_df)
    lake.table(layout.SILVER_DETAILS).append(silver_df.union(silver_df))
    catalog.refresh_silver(lake, D2, bronze_df.limit(0))
    assert collect_sorted(lake.read_report("duplicate_ids"), "id", "qtd") == [(1, 2)]
    with pytest.raises(ValueError, match="more than once"):
        catalog.refresh_silver(lake, D2, bronze_df.limit(0), strict=True)


def test_staging_load_overwrites_previous_load_even_without_ids(lake):
    staging = ids.IdStaging(lake)
    staging.drop()
    staging.load(make_df(lake.spark, schemas.EXPORT_LINES, [(1, D1, '{"id":7}')] * 2))
    (file,) = data_files(staging.csv_path)
    assert file.read_text().splitlines()[0] == "id,source_type,data_processamento"
    assert collect_sorted(staging.table.read()) == [(7, "daily_dump", at(D1, 9))]

    staging.load(make_df(lake.spark, schemas.EXPORT_LINES, [(1, D2, "{}")]))
    assert collect_sorted(staging.table.read()) == []
    staging.drop()
    assert not staging.table.exists()
