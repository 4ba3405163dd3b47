"""Load the bronze movie table: fetch new movies, refresh changed ones and run backfills."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_date, utc_day
from reelhouse.operators.history import latest_per_key
from reelhouse.operators.joins import anti_join, semi_join, with_match_flag
from reelhouse.plans import extract, layout
from reelhouse.plans.lake import Lake
from reelhouse.session import run_concurrently
from reelhouse.sources import documents, pages
from reelhouse.sources.feeds import CHANGES
from reelhouse.sources.storage import Scratch, materialize
from reelhouse.sources.tables import TableSpec, by_date

RUN_TIME = time(9, 30)
# The daily merge compacts a partition once it has this many small files.
COMPACTION_THRESHOLD = 16

BACKFILL_MISSES = TableSpec(
    "bronze/backfill_misses",
    {
        "movie_id": "bigint",
        "run_date": "date",
        "outcome": "string",
        "http_status": "int",
    },
    by_date("run_date"),
)


def get_pending_ids(known_ids: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the known ids that have no details in bronze."""
    return anti_join(known_ids.select("id"), bronze, ["id"])


def fetch_pending(lake: Lake, pending: DataFrame, day: date) -> DataFrame:
    """Fetch and land documents for the `pending` ids, and return the ids that yielded no movie."""
    responses = extract.detail_responses(lake, pending.toDF("movie_id"), day)
    succeeded = documents.classify_requests(responses).where(
        F.col("outcome") == documents.OK
    )
    missing = materialize(
        anti_join(pending, succeeded.withColumnRenamed("movie_id", "id"), ["id"])
    )
    extract.finish_fetch(lake, day)
    return missing


def extract_change_events(change_pages: DataFrame) -> DataFrame:
    """Return (`run_date`, `id`) for each event in parsed change pages, excluding adult movies."""
    events = pages.items(change_pages)
    is_eligible = F.col("id").isNotNull() & ~F.col("adult").eqNullSafe(True)
    return events.where(is_eligible).select("run_date", "id")


def get_changed_ids(pulls: DataFrame) -> DataFrame:
    """Return the ids to refetch per day, with the change window's start date and event count."""
    events = extract_change_events(pages.get_accepted_pages(pulls))
    return events.groupBy("run_date", "id").agg(
        F.date_sub("run_date", 1).alias("start_date"), F.count("*").alias("mentions")
    )


def read_changes(lake: Lake, day: date | None, scratch: Scratch) -> DataFrame:
    """Return `get_changed_ids` for one day or all days, and report incomplete pulls."""
    with extract.landed_pulls(lake, CHANGES, day, optional=True) as pulls:
        return scratch.keep(get_changed_ids(pulls))


def get_ids_to_fetch(
    known_ids: DataFrame, changed_ids: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return each distinct `movie_id` that changed or has no details, with a `stored` flag."""
    candidates = (
        known_ids.select("id", F.lit(False).alias("changed"))
        .union(changed_ids.select("id", F.lit(True)))
        .groupBy("id")
        .agg(F.bool_or("changed").alias("changed"))
    )
    to_fetch = with_match_flag(candidates, bronze, ["id"], "stored").where(
        "changed OR NOT stored"
    )
    return to_fetch.select(F.col("id").alias("movie_id"), "stored")


def load_details(lake: Lake, run_ts: datetime, finish: bool = True) -> None:
    """Upsert movie details: insert missing movies and update those in the change feed.

    Each id is fetched once. Updates preserve `job_date`, the initial load time. Ids that yield no
    movie are reported and leave the table unchanged, so the next run retries any missing movie.
    If `finish` is false, the fetch run stays open and the next call resumes it instead.
    """
    day = utc_date(run_ts)
    bronze = lake.table(layout.BRONZE_DETAILS).open()
    known_ids = lake.table(layout.BRONZE_IDS).read()
    with (
        Scratch(lake.spark, "details") as scratch,
        extract.landed_pulls(lake, CHANGES, day, optional=True) as pulls,
    ):
        to_fetch = get_ids_to_fetch(
            known_ids,
            extract_change_events(pages.get_accepted_pages(pulls)),
            bronze.read(),
        )
        fetched = scratch.keep(
            _with_fetch_outcomes(
                to_fetch, extract.detail_responses(lake, to_fetch, day), day
            )
        )

        def upsert_movies() -> None:
            updates = documents.movies(fetched.where("stored"), F.lit(run_ts))
            inserts = _build_bronze_rows(fetched.where("NOT stored"), run_ts)
            with bronze.revision():
                bronze.update(updates.drop("job_date"), ["id"], new=inserts)
                bronze.compact(COMPACTION_THRESHOLD)

        run_concurrently(
            lake.spark,
            upsert_movies,
            lambda: lake.report("unloaded_ids", day, _select_misses(fetched)),
        )
    if finish:
        extract.finish_fetch(lake, day)


def backfill(
    lake: Lake, run_ts: datetime, batches: int, stop_after: int | None = None
) -> None:
    """Backfill missing details in the given number of `batches`, attempting each id once per day.

    A restart skips ids that are already loaded or were attempted that day. `stop_after` limits the
    number of batches processed, so that a large backlog can fit into a time window.
    """
    day = utc_date(run_ts)
    bronze = lake.table(layout.BRONZE_DETAILS).open()
    misses = lake.table(BACKFILL_MISSES).open()
    pending = get_pending_ids(lake.table(layout.BRONZE_IDS).read(), bronze.read())
    to_fetch = anti_join(
        pending.toDF("movie_id"), misses.read([day.isoformat()]), ["movie_id"]
    )
    with Scratch(lake.spark, "backfill") as scratch:
        backlog = scratch.keep(
            to_fetch.withColumn("batch", F.pmod(F.xxhash64("movie_id"), F.lit(batches)))
        )
        pending_batches = sorted(
            row.batch for row in backlog.select("batch").distinct().collect()
        )
        for batch in pending_batches[:stop_after]:
            ids = backlog.where(F.col("batch") == batch)
            responses = semi_join(
                extract.detail_responses(lake, ids, day), ids, ["movie_id"]
            )
            fetched = scratch.keep(_with_fetch_outcomes(ids, responses, day))
            if not (movies := _build_bronze_rows(fetched, run_ts)).isEmpty():
                bronze.append(movies, partitions=1)
            misses.append(_select_misses(fetched), partitions=1)
    if pending_batches[:stop_after] == pending_batches:
        extract.finish_fetch(lake, day)


def get_backfill_progress(lake: Lake, backlog: DataFrame) -> DataFrame:
    """Return the load date (if any), number of days attempted and title for each backlog `id`."""
    loaded = latest_per_key(
        lake.table(layout.BRONZE_DETAILS).read(), ["id"], ["updated_date"]
    )
    loaded = loaded.select("id", utc_day(F.col("job_date")).alias("loaded_on"), "title")
    misses = lake.table(BACKFILL_MISSES).read_or_empty()
    miss_counts = misses.groupBy(F.col("movie_id").alias("id")).agg(
        F.count("*").alias("missed")
    )
    days_tried = F.coalesce("missed", F.lit(0)) + F.col("loaded_on").isNotNull().cast(
        "int"
    )
    return (
        backlog.join(loaded, "id", "left")
        .join(miss_counts, "id", "left")
        .select("id", "loaded_on", days_tried.alias("days_tried"), "title")
    )


def _with_fetch_outcomes(
    requested_ids: DataFrame, responses: DataFrame, day: date
) -> DataFrame:
    """Join each requested `movie_id` to its fetch outcome. Missing responses count as failures."""
    outcomes = documents.classify_requests(responses).drop("run_date")
    return requested_ids.join(outcomes, "movie_id", "left").withColumns(
        {
            "run_date": F.lit(day),
            "outcome": F.coalesce("outcome", F.lit(documents.FAILED)),
        }
    )


def _select_misses(fetched: DataFrame) -> DataFrame:
    return fetched.where(F.col("outcome") != documents.OK).select(
        *BACKFILL_MISSES.columns
    )


def _build_bronze_rows(fetched: DataFrame, run_ts: datetime) -> DataFrame:
    return documents.movies(fetched, F.lit(run_ts)).withColumn("row_id", F.lit(None))
