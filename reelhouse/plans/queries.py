"""Replay the batch jobs against an archive, each in a temporary lake, and return their output.

Every function takes a Spark session and an archive directory (see `sources.archive`), which
supplies both the historical data and the landed responses. The archive is never modified.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.analytics import dashboard
from reelhouse.functions.dates import timestamp_at_utc, utc_day, utc_datetime
from reelhouse.plans import (
    catalog,
    daily,
    details,
    extract,
    ids,
    layout,
    lists,
    popular,
    registry,
)
from reelhouse.plans.datasets import read_dataset
from reelhouse.plans.history import import_exports, import_history, list_history
from reelhouse.plans.lake import Lake
from reelhouse.plans.retirement import read_movie_states, retire_movies
from reelhouse.session import run_concurrently
from reelhouse.sources import documents, exports, feeds, schemas
from reelhouse.sources.archive import Archive, collect_distinct_dates
from reelhouse.sources.feeds import Feed
from reelhouse.sources.storage import Scratch, materialize, staged
from reelhouse.sources.tables import TableSpec
from reelhouse.sources.versions import open_table

# Default replay schedule.
FIRST_LOAD = datetime(2025, 5, 15, tzinfo=UTC)
LAST_HISTORY_DAY = date(2025, 5, 31)
FIRST_RUN_DAY = date(2025, 6, 1)
FACT_RUNS = (
    datetime(2025, 5, 30, 10, tzinfo=UTC),
    datetime(2025, 5, 31, 10, tzinfo=UTC),
    datetime(2025, 6, 1, 10, tzinfo=UTC),
)
FACT_HISTORY = tuple(
    datetime(2025, 4, 22, 10, tzinfo=UTC) + timedelta(days) for days in range(41)
)
MAINTENANCE_RUNS = (
    datetime(2025, 5, 30, tzinfo=UTC),
    datetime(2025, 5, 31, tzinfo=UTC),
)
REPORT_PERIOD = (date(2025, 5, 1), date(2025, 5, 31))


def bronze_favorite_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of favorite movies from the landed pulls.

    Returns one row per list entry and day. Also upserts IDs into the movie registry as 'favorites'.
    """
    return _run_bronze_list(spark, data_dir, feeds.FAVORITE_MOVIES)


def bronze_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of the movies now playing in each region.

    Returns one row per entry and day. Also upserts IDs into the movie registry as 'now_playing'.
    """
    return _run_bronze_list(spark, data_dir, feeds.NOW_PLAYING)


def bronze_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of each account's movie ratings.

    Returns one row per list entry and day. Also upserts IDs into the movie registry as 'rated'.
    """
    return _run_bronze_list(spark, data_dir, feeds.RATED_MOVIES)


def bronze_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of upcoming movies in each region.

    Deduplicates entries within each day. Also upserts IDs into the movie registry as 'upcoming'.
    """
    return _run_bronze_list(spark, data_dir, feeds.UPCOMING)


def bronze_watchlist_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of each account's movie watchlist. No registry is updated."""
    return _run_bronze_list(spark, data_dir, feeds.WATCHLIST_MOVIES)


def bronze_favorite_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily TV favorites snapshots and upsert IDs into the TV registry as 'favorites_tv'."""
    return _run_bronze_list(spark, data_dir, feeds.FAVORITE_TV)


def bronze_rated_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily TV rating snapshots and upsert IDs into the TV registry as 'rated_tv'."""
    return _run_bronze_list(spark, data_dir, feeds.RATED_TV)


def bronze_watchlist_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily TV watchlist snapshots and upsert IDs into the TV registry as 'watchlist_tv'."""
    return _run_bronze_list(spark, data_dir, feeds.WATCHLIST_TV)


def bronze_rated_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily snapshots of episode ratings. Invalid air dates are stored as null."""
    return _run_bronze_list(spark, data_dir, feeds.RATED_EPISODES)


def episode_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived episode CSV files as typed records, tagged with each file's account.

    These files came from other tools, so a failed cast nulls the field and keeps the record.
    """
    return list_history(Archive(spark, data_dir), feeds.RATED_EPISODES)


def movie_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie registry after merging all complete pulls of its four lists.

    Pulls whose snapshots were later overwritten still count, since their IDs were observed.
    """
    return _merge_registry(spark, data_dir, registry.MOVIES)


def tv_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TV registry after merging all complete pulls of its three lists."""
    return _merge_registry(spark, data_dir, registry.SHOWS)


def silver_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last seen dates per account, movie and title, even for removed favorites."""
    lake = _run_silver_list(spark, data_dir, feeds.FAVORITE_MOVIES)
    return lake.table(layout.SILVER_FAVORITES).read()


def silver_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region and movie ever shown there, with its latest titles."""
    return (
        _run_silver_list(spark, data_dir, feeds.NOW_PLAYING)
        .table(layout.SILVER_NOW_PLAYING)
        .read()
    )


def silver_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest distinct rating per account and movie, ranked and dated by first seen."""
    return (
        _run_silver_list(spark, data_dir, feeds.RATED_MOVIES)
        .table(layout.SILVER_RATED)
        .read()
    )


def silver_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and movie ever on its watchlist, with the latest title."""
    lake = _run_silver_list(spark, data_dir, feeds.WATCHLIST_MOVIES)
    return lake.table(layout.SILVER_WATCHLIST).read()


def gold_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver watchlist to gold for the dashboard, renaming `title` to `titulo`."""
    lake = _run_silver_list(spark, data_dir, feeds.WATCHLIST_MOVIES)
    lists.publish_watchlist(lake)
    return lake.table(layout.GOLD_WATCHLIST).read()


def favorites_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver favorites after importing history and replaying each landed day."""
    return _run_list_chain(spark, data_dir, feeds.FAVORITE_MOVIES, "silver_favorites")


def now_playing_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver now-playing table after importing history and replaying each landed day."""
    return _run_list_chain(spark, data_dir, feeds.NOW_PLAYING, "silver_now_playing")


def rated_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver ratings after importing history and replaying each landed day."""
    return _run_list_chain(spark, data_dir, feeds.RATED_MOVIES, "silver_rated")


def watchlist_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold watchlist after importing history and replaying each landed day."""
    return _run_list_chain(spark, data_dir, feeds.WATCHLIST_MOVIES, "gold_watchlist")


def bronze_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived popularity history plus deduplicated rows from each valid chart pull."""
    lake = _lake(spark, data_dir, layout.BRONZE_POPULAR)
    popular.load_charts(lake)
    return lake.table(layout.BRONZE_POPULAR).read()


def silver_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity rows with a non-null `job_date`, using Portuguese reporting columns."""
    lake = _lake(spark, data_dir)
    popular.rebuild_silver(lake, lake.landing.read("popular_history"))
    return lake.table(layout.SILVER_POPULAR).read()


def gold_popular_today(
    spark: SparkSession, data_dir: str, today: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Return the latest record for each region and movie on the chart for `today`."""
    lake = _lake(spark, data_dir)
    popular.publish_today(
        lake, today, popular.to_silver(lake.landing.read("popular_history"))
    )
    return lake.table(layout.GOLD_POPULAR).read()


def popular_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each landed day from bronze to gold and return the last day's gold chart."""
    lake = _lake(spark, data_dir)
    _replay_charts(lake)
    return lake.table(layout.GOLD_POPULAR).read_or_empty()


def bronze_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into the ID table. Each new ID gets the date of its first valid export."""
    lake = _lake(spark, data_dir)
    _import_with_exports(lake, [layout.BRONZE_IDS])
    ids.load_exports(lake, exports.list_export_days(spark, lake.exports_dir))
    return lake.table(layout.BRONZE_IDS).read()


def export_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the staging table from each export via CSV, leaving only the last export's IDs."""
    lake = _lake(spark, data_dir)
    lines = lake.landing.read("export_lines")
    staging = ids.IdStaging(lake)
    for day in collect_distinct_dates(lines, F.col("export_date")):
        staging.drop()
        staging.load(lines.where(F.col("export_date") == F.lit(day)))
    return staging.table.read_or_empty()


def change_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-adult movie IDs from complete change feed pulls, deduplicated per day."""
    return details.read_changes(_lake(spark, data_dir), None, Scratch(spark, "changes"))


def pending_detail_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pending request per known ID without details, in batches of 100."""
    archive = Archive(spark, data_dir)
    pending = details.get_pending_ids(
        archive.read("known_ids"), archive.read("movie_details")
    )
    return extract.plan_batches(pending)


def detail_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each movie's daily request as ok, not_found, invalid, adult or failed."""
    responses = read_dataset(spark, data_dir, "detail_responses")
    return documents.classify_requests(responses).drop("movie")


def detail_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into bronze columns, adding each day's run timestamp."""
    classified = documents.classify_requests(
        read_dataset(spark, data_dir, "detail_responses")
    )
    movies = documents.movies(
        classified, timestamp_at_utc(F.col("run_date"), details.RUN_TIME)
    )
    return movies.select(*schemas.MOVIE).drop("job_date")


def bronze_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze movie table after upserting new and changed movies for each landed day."""
    lake = _lake(spark, data_dir, layout.BRONZE_IDS, layout.BRONZE_DETAILS)
    for run_ts in _detail_run_timestamps(lake):
        details.load_details(lake, run_ts)
    return lake.table(layout.BRONZE_DETAILS).read().select(*schemas.MOVIE)


def details_backfill_resume(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Backfill missing details over the landed days and return the progress for each movie.

    The first day's run stops after half of its `batches` and is then restarted, simulating a large
    backlog that exceeds the job's run window.
    """
    lake = _lake(spark, data_dir, layout.BRONZE_IDS, layout.BRONZE_DETAILS)
    runs = _detail_run_timestamps(lake)
    if runs:
        details.backfill(lake, runs[0], batches, stop_after=batches // 2)
    for run_ts in runs:
        details.backfill(lake, run_ts, batches)
    archive = lake.landing
    backlog = details.get_pending_ids(
        archive.read("known_ids"), archive.read("movie_details")
    )
    return details.get_backfill_progress(lake, backlog)


def silver_details(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Return silver after two incremental loads: rows landed before `first_load`, then the rest."""
    lake = _lake(spark, data_dir)
    bronze = lake.landing.read("movie_details")
    catalog.refresh_silver(lake, first_load.date(), _landed_before(bronze, first_load))
    catalog.refresh_silver(lake, None, bronze)
    return lake.table(layout.SILVER_DETAILS).read()


def silver_maintenance_run(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MAINTENANCE_RUNS
) -> DataFrame:
    """Return the silver snapshots seen by readers that stay open across the next maintenance run.

    Each of the `runs` merges the rows landed so far, compacts and cleans up; a final run loads the
    rest. `run_number` identifies the run after which each snapshot was opened.
    """
    lake = _lake(spark, data_dir)
    bronze = lake.landing.read("movie_details")
    cols = [
        "titulo",
        "orcamento",
        "receita",
        "votos",
        "popularidade",
        "job_date",
        "updated_date",
    ]
    snapshots = []
    for run_number, landed in enumerate(
        [*(_landed_before(bronze, ts) for ts in runs), bronze], 1
    ):
        catalog.refresh_silver(lake, None, landed, compact_from=2)
        if snapshots:
            snapshots[-1] = materialize(snapshots[-1])
        snapshot = open_table(spark, lake.root, layout.SILVER_DETAILS.name)
        snapshots.append(
            snapshot.select(F.lit(run_number).alias("run_number"), "id", *cols)
        )
    return reduce(DataFrame.union, snapshots)


def gold_dim_movie(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD
) -> DataFrame:
    """Return the dimension after upserting the catalog as of `first_load`, then in full."""
    lake = _lake(spark, data_dir)
    bronze = lake.landing.read("movie_details")
    for snapshot in (_landed_before(bronze, first_load), bronze):
        _upsert_dimension(lake, snapshot)
    return lake.table(layout.GOLD_DIM_MOVIE).read()


def catalog_retire_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's state (published or retired) after processing all landed requests.

    The dimension is then reloaded from silver, which must not reinsert any retired movie.
    """
    lake = _lake(spark, data_dir)
    with staged(
        catalog.to_silver(lake.landing.read("movie_details"), lake.links)
    ) as silver:
        catalog.refresh_dimension(lake, silver)
        for run_ts in _detail_run_timestamps(lake):
            retire_movies(lake, run_ts.date())
        catalog.refresh_dimension(lake, silver)
    states = read_movie_states(lake)
    return states.select(
        "id", "titulo", "updated_date", "state", "reason", "retired_on"
    )


def gold_fact_movie(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = (*FACT_RUNS, FACT_RUNS[-1]),
) -> DataFrame:
    """Return each movie's votes and popularity as of each run. Reruns are idempotent."""
    lake = _lake(spark, data_dir)
    bronze = lake.landing.read("movie_details")
    for run_ts in runs:
        catalog.append_facts(
            lake, run_ts, catalog.to_silver(_landed_before(bronze, run_ts))
        )
    return lake.table(layout.GOLD_FACT_MOVIE).read()


def catalog_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each landed day from export to gold and join the facts to the final dimension."""
    lake = _lake(spark, data_dir)
    _replay_catalog(lake)
    facts = lake.table(layout.GOLD_FACT_MOVIE).read_or_empty()
    movies = lake.table(layout.GOLD_DIM_MOVIE).read_or_empty()
    return facts.select("id", "job_date", "votos", "media_votos", "popularidade").join(
        movies.select("id", "titulo", "orcamento", "receita", "updated_date"),
        "id",
        "left",
    )


def all_jobs_daily_run(
    spark: SparkSession, data_dir: str, day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Import all history, run every job for `day` and return each job's output row count."""
    lake = _lake(spark, data_dir)
    _import_with_exports(lake, None)
    daily.run_day(lake, day)
    return daily.count_output_rows(lake)


def dashboard_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard dataset after replaying the catalog, chart and watchlist pipelines."""
    lake = _lake(spark, data_dir)
    run_concurrently(
        spark,
        lambda: _replay_catalog(lake),
        lambda: _replay_charts(lake),
        lambda: _replay_list(lake, feeds.WATCHLIST_MOVIES, "gold_watchlist"),
    )
    return dashboard.build_dataset(lake)


def fact_period_report(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = REPORT_PERIOD,
    runs: Sequence[datetime] = FACT_HISTORY,
) -> DataFrame:
    """Backfill facts for all `runs` and report each movie's votes and popularity over `period`."""
    lake = _lake(spark, data_dir)
    bronze = lake.landing.read("movie_details")
    run_concurrently(
        spark,
        lambda: _upsert_dimension(lake, bronze),
        lambda: catalog.backfill_facts(lake, bronze, runs),
    )
    return dashboard.build_period_report(lake, *period)


def _lake(spark: SparkSession, data_dir: str, *history_specs: TableSpec) -> Lake:
    """Create a temporary lake with the archive as its landing zone and import the given tables."""
    lake = Lake.trial(spark, data_dir)
    import_history(lake, lake.landing, history_specs)
    return lake


def _import_with_exports(lake: Lake, history_specs: list[TableSpec] | None) -> None:
    run_concurrently(
        lake.spark,
        lambda: import_history(lake, lake.landing, history_specs),
        lambda: import_exports(lake, lake.landing),
    )


def _replay_catalog(lake: Lake) -> None:
    _import_with_exports(lake, [layout.BRONZE_IDS, layout.BRONZE_DETAILS])
    for run_ts in _detail_run_timestamps(lake):
        catalog.run_catalog(lake, run_ts)


def _replay_charts(lake: Lake) -> None:
    import_history(lake, lake.landing, [layout.BRONZE_POPULAR])
    daily.run_days(
        lake,
        _page_days(lake, feeds.POPULAR),
        daily.get_dependency_chain("gold_popular_today"),
    )


def _replay_list(lake: Lake, feed: Feed, target_job: str) -> None:
    import_history(
        lake, lake.landing, [layout.daily_files_spec(feed), *_registry_specs(feed)]
    )
    # If no pages have landed, run once anyway to build the downstream layers from history.
    daily.run_days(
        lake,
        _page_days(lake, feed) or [FIRST_RUN_DAY],
        daily.get_dependency_chain(target_job),
    )


def _upsert_dimension(lake: Lake, bronze: DataFrame) -> None:
    with staged(catalog.to_silver(bronze, lake.links)) as silver:
        catalog.refresh_dimension(lake, silver)


def _registry_specs(feed: Feed) -> list[TableSpec]:
    feed_registry = registry.get_registry(feed)
    return [feed_registry.spec] if feed_registry else []


def _run_bronze_list(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = _lake(spark, data_dir, *_registry_specs(feed))
    lists.load_list(lake, feed)
    return lake.table(layout.daily_files_spec(feed)).read()


def _merge_registry(
    spark: SparkSession, data_dir: str, target: registry.Registry
) -> DataFrame:
    lake = _lake(spark, data_dir, target.spec)
    target.update(lake)
    return target.read(lake)


def _run_silver_list(spark: SparkSession, data_dir: str, feed: Feed) -> Lake:
    lake = _lake(spark, data_dir)
    lists.rebuild_silver(lake, feed, list_history(lake.landing, feed))
    return lake


def _run_list_chain(
    spark: SparkSession, data_dir: str, feed: Feed, target_job: str
) -> DataFrame:
    lake = _lake(spark, data_dir)
    _replay_list(lake, feed, target_job)
    return lake.table(daily.JOBS[target_job].output).read()


def _page_days(lake: Lake, feed: Feed) -> list[date]:
    return collect_distinct_dates(lake.pages([feed]), utc_day(F.col("run_ts")))


def _detail_run_timestamps(lake: Lake) -> list[datetime]:
    days = collect_distinct_dates(
        lake.landing.read("detail_responses"), F.col("run_date")
    )
    return [utc_datetime(day, details.RUN_TIME) for day in days]


def _landed_before(bronze: DataFrame, cutoff_ts: datetime) -> DataFrame:
    return bronze.where(F.col("landed_at") < F.lit(cutoff_ts))
