from datetime import date
from pathlib import Path

import pytest

from reelhouse.plans import daily, layout, lists, popular, registry
from reelhouse.session import run_concurrently
from reelhouse.sources import feeds, storage
from tests.builders import D1, D2, D3, at, data_files, land, make_page, collect_sorted

FAVORITES = layout.daily_files_spec(feeds.FAVORITE_MOVIES)


def load(lake, day, *pages):
    land(lake.landing.folder, "feed_pages", pages)
    lists.load_list(lake, feeds.FAVORITE_MOVIES, day)
    return collect_sorted(lake.table(FAVORITES).read(), "job_date", "owner_id", "id")


def write_registry(lake, text: str) -> None:
    path = Path(lake.table(layout.MOVIE_REGISTRY).path)
    path.parent.mkdir(parents=True)
    path.write_bytes(text.encode())


def test_daily_partition_is_semicolon_delimited_csv_with_header(lake):
    load(
        lake, D1, make_page(1, [{"id": 7, "original_title": "", "title": 'Ação; "2"'}])
    )
    (file,) = data_files(f"{lake.table(FAVORITES).path}/day=20250601")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "owner_id;id;original_title;title;job_date",
        '1;7;;"Ação; ""2""";2025-06-01',
    ]


def test_rerun_overwrites_only_matching_owner_and_day(lake):
    load(
        lake,
        None,
        make_page(1, [1]),
        make_page(1, [2], owner=2),
        make_page(1, [3], run=at(D2)),
    )
    rerun_pages = [
        make_page(1, [4], run=at(D1, 12)),
        make_page(1, [5], total=2, owner=2, run=at(D1, 12)),
    ]
    assert load(lake, D1, *rerun_pages) == [(D1, 1, 4), (D1, 2, 2), (D2, 1, 3)]
    rejected_df = lake.read_report("rejected_pulls/favorite_movies")
    assert collect_sorted(rejected_df, "owner_id", "failed_page", "problem") == [
        (2, 2, "missing")
    ]

    assert load(lake, D2, make_page(1, [], run=at(D2, 12))) == [(D1, 1, 4), (D1, 2, 2)]
    assert collect_sorted(registry.MOVIES.read(lake), "id") == [(1,), (2,), (3,), (4,)]


def test_registry_reads_legacy_file_with_byte_order_mark(lake):
    write_registry(
        lake,
        "\ufeffid;insertion_date;source_types\r\n"
        "1;2025-05-01 23:10:00-03:00;rated\r\n2;;favorites\r\n3;2025-07-01;upcoming,Odd\r\n",
    )
    load(lake, D1, make_page(1, [1, 2, 4, 4, {"id": None}]))
    assert collect_sorted(registry.MOVIES.read(lake)) == [
        (1, date(2025, 5, 1), "favorites,rated"),
        (2, None, "favorites"),
        (3, date(2025, 7, 1), "upcoming,Odd"),
        (4, D1, "favorites"),
    ]


# Both files are deliberately corrupted.
@pytest.mark.parametrize(
    "text", ["<html>\n", "id;insertion_date;source_types\nx;;rated\n"]
)
def test_corrupt_registry_raises_and_is_not_overwritten(lake, text):
    write_registry(lake, text)
    land(lake.landing.folder, "feed_pages", [make_page(1, [1])])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        registry.MOVIES.update(lake)
    assert Path(lake.table(layout.MOVIE_REGISTRY).path).read_text() == text


def test_concurrent_list_loads_preserve_all_tags(lake):
    tv_feeds = registry.SHOWS.feeds
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1], feed=feed.name) for feed in tv_feeds],
    )
    run_concurrently(
        lake.spark,
        *[lambda feed=feed: lists.load_list(lake, feed) for feed in tv_feeds],
    )
    assert collect_sorted(registry.SHOWS.read(lake)) == [
        (1, D1, "favorites_tv,rated_tv,watchlist_tv")
    ]
    assert collect_sorted(lists.read_snapshots(lake), "feed", "id") == [
        (feed.name, 1) for feed in tv_feeds
    ]


SHOW_JOBS = [f"bronze_{feed.name}" for feed in registry.SHOWS.feeds]


def test_run_rewrites_registry_once_and_keeps_other_tags_when_a_list_fails(lake):
    valid_pages = [
        make_page(1, [1], feed="favorite_tv"),
        make_page(1, [1, 2], feed="watchlist_tv"),
    ]
    land(
        lake.landing.folder,
        "feed_pages",
        [*valid_pages, make_page(feed="rated_tv", status=500)],
    )
    versions = lake.table(layout.TV_REGISTRY).versions
    with pytest.raises(daily.JobsFailed, match=r"failed \['bronze_rated_tv'\]"):
        daily.run_day(lake, D1, SHOW_JOBS)
    expected_tags = [(1, "favorites_tv,watchlist_tv"), (2, "watchlist_tv")]
    assert (
        collect_sorted(registry.SHOWS.read(lake), "id", "source_types") == expected_tags
    )
    assert versions.newest().number == 1

    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [3], feed="rated_tv", run=at(D1, 12))],
    )
    daily.run_day(lake, D1, SHOW_JOBS)
    registry.SHOWS.merge_noted(lake)
    assert collect_sorted(registry.SHOWS.read(lake), "id", "source_types") == [
        *expected_tags,
        (3, "rated_tv"),
    ]
    assert versions.newest().number == 2


def test_failed_registry_merge_is_retried_by_later_run(lake, monkeypatch):
    pages = [
        make_page(1, [1], feed="favorite_tv"),
        make_page(1, [1], feed="rated_tv", run=at(D2)),
    ]
    land(lake.landing.folder, "feed_pages", pages)
    with monkeypatch.context() as patch, pytest.raises(
        daily.JobsFailed, match="tv_registry"
    ):
        patch.setattr(registry, "merge_sightings", lambda *args: 1 / 0)
        daily.run_day(lake, D1, ["bronze_favorite_tv"])
    daily.run_day(lake, D2, ["bronze_rated_tv"])
    assert collect_sorted(registry.SHOWS.read(lake)) == [
        (1, D1, "favorites_tv,rated_tv")
    ]


def test_silver_is_partitioned_by_month(lake):
    load(
        lake,
        None,
        make_page(1, [1, 2], run=at(date(2025, 5, 31))),
        make_page(1, [2], run=at(D2)),
    )
    lists.rebuild_silver(lake, feeds.FAVORITE_MOVIES)
    assert lake.table(layout.SILVER_FAVORITES).partitions() == [
        "2025-05-01",
        "2025-06-01",
    ]


def test_chart_load_is_idempotent_and_gold_keeps_only_current_day(lake):
    chart_items = [
        {"id": "1.0", "popularity": "5"},
        *[{"id": 1, "popularity": n} for n in (5, 6)],
    ]
    land(lake.landing.folder, "feed_pages", [make_page(1, chart_items, feed="popular")])
    for _ in range(2):
        popular.load_charts(lake, D1)
    bronze = lake.table(layout.BRONZE_POPULAR)
    gold = lake.table(layout.GOLD_POPULAR)
    assert collect_sorted(bronze.read(), "id", "popularity") == [(1, 5.0), (1, 6.0)]

    popular.rebuild_silver(lake)
    popular.publish_today(lake, D1)
    assert collect_sorted(gold.read()) == [(1, 1, None, 6.0, D1)]
    popular.publish_today(lake, D3)
    assert collect_sorted(gold.read()) == []


def test_chart_load_rerun_recovers_from_partial_write(lake, monkeypatch, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "5"})
    land(lake.landing.folder, "feed_pages", [make_page(1, range(20), feed="popular")])
    side_effects = iter([storage.move, lambda *args: 1 / 0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *args: next(side_effects)(*args))
        popular.load_charts(lake, D1)
    bronze = lake.table(layout.BRONZE_POPULAR)
    assert 0 < bronze.read().count() < 20
    popular.load_charts(lake, D1)
    assert collect_sorted(bronze.read(), "id") == [
        (movie_id,) for movie_id in range(20)
    ]


def test_feed_outage_fails_only_its_job_chain_and_preserves_published_rows(lake):
    jobs = [
        *daily.get_dependency_chain("gold_popular_today"),
        *daily.get_dependency_chain("silver_favorites"),
    ]
    gold = lake.table(layout.GOLD_POPULAR)
    silver = lake.table(layout.SILVER_FAVORITES)
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1]), make_page(1, [1], feed="popular")],
    )
    daily.run_day(lake, D1, jobs)

    unauthorized_page = make_page(1, feed="popular", run=at(D2), status=401)
    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [1], run=at(D2)), unauthorized_page],
    )
    with pytest.raises(daily.JobsFailed, match=r"failed \['bronze_popular'\]"):
        daily.run_day(lake, D2, jobs)
    assert collect_sorted(gold.read(), "id", "job_date") == [(1, D1)]
    assert collect_sorted(silver.read(), "last_date") == [(D2,)]
    assert lake.read_report("rejected_pulls/popular").count() == 1

    land(
        lake.landing.folder,
        "feed_pages",
        [make_page(1, [2], feed="popular", run=at(D2, 12))],
    )
    daily.run_day(lake, D2, jobs)
    assert collect_sorted(gold.read(), "id", "job_date") == [(2, D2)]
