"""Extraction: call the live API and land the raw responses for all downstream jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_date
from reelhouse.operators.joins import anti_join
from reelhouse.operators.ordered import with_batch
from reelhouse.plans.lake import Lake
from reelhouse.session import in_background
from reelhouse.sources import api, exports, fetch_runs, pages
from reelhouse.sources.client import Api
from reelhouse.sources.feeds import Feed
from reelhouse.sources.storage import Scratch, staged

BATCH_SIZE = 100


class ExtractionFailed(RuntimeError):
    """Raised when a feed has no complete pull, e.g. if the API is down or rejects the token."""


def land_pages(lake: Lake, subscriptions: DataFrame, run_ts: datetime) -> None:
    """Pull each (`owner_id`, `feed`, `region`) subscription and land all pages, valid or not.

    Pulls already landed for this `run_ts` are skipped; use a later timestamp to refetch them.
    After landing everything, raises `ExtractionFailed` if any feed has no complete pull.
    """

    def read_run_pages() -> DataFrame:
        return lake.landing.pages_on(utc_date(run_ts)).where(
            F.col("run_ts") == F.lit(run_ts)
        )

    if lake.landing.has("feed_pages"):
        subscriptions = anti_join(subscriptions, read_run_pages(), ["owner_id", "feed"])
    with Scratch(lake.spark, "extract") as scratch:
        lake.landing.land(
            "feed_pages", api.fetch_pages(subscriptions, lake.api, run_ts, scratch)
        )

    pulls = pages.validate_pulls(pages.parse_pages(read_run_pages(), pages.ANY_ITEM))
    feed_statuses = pulls.groupBy("feed").agg(F.bool_or("accepted")).collect()
    if failed_feeds := sorted(feed for feed, accepted in feed_statuses if not accepted):
        raise ExtractionFailed(
            f"No whole pull of {', '.join(failed_feeds)} at {run_ts}"
        )


@contextmanager
def landed_pulls(
    lake: Lake, feed: Feed, day: date | None, optional: bool = False
) -> Iterator[DataFrame]:
    """Yield a feed's pulls for one day or all days, parsed once, and report incomplete pulls.

    If `lake.require_pulls` is set and no pull is complete, raises `ExtractionFailed` before the
    `with` block can modify a table. An `optional` feed is allowed to have no pulls at all.
    """
    counts = Observation()
    pulls = pages.read_pulls(lake.pages([feed], day), feed.item).observe(
        counts, F.count("*").alias("landed"), F.count_if("accepted").alias("accepted")
    )
    with staged(pulls) as pulls:
        rejected = pages.get_rejected_pulls(pulls)
        with in_background(
            lake.spark, lake.report, f"rejected_pulls/{feed.name}", day, rejected
        ):
            pull_required = lake.require_pulls and (
                counts.get["landed"] or not optional
            )
            if pull_required and not counts.get["accepted"]:
                raise ExtractionFailed(
                    f"No whole pull of {feed.name} on {day or 'any day'}"
                )
            yield pulls


def plan_batches(
    pending: DataFrame, batch_size: int = BATCH_SIZE, language: str = Api.language
) -> DataFrame:
    """Add a `request_path` and `batch` number to each distinct `id`, `batch_size` ids per batch."""
    requests = pending.withColumn(
        "request_path", api.detail_path(F.col("id"), language)
    )
    return with_batch(requests, "id", batch_size).select(*requests.columns, "batch")


def land_details(
    lake: Lake, ids: DataFrame, day: date, stop_after: int | None = None
) -> None:
    """Fetch and land documents for `ids` (movie_id), resuming the day's unfinished run if any.

    Responses land in batches, so an interruption loses only the in-flight batch, and a resumed run
    lands the same data as an uninterrupted one. `stop_after` limits the number of batches.
    Once a run has finished, the next run retries the failed requests.
    """
    if _land_in_batches(lake, ids, day, stop_after):
        finish_fetch(lake, day)


def detail_responses(lake: Lake, ids: DataFrame, day: date) -> DataFrame:
    """Return `read_landed_details` for a day, fetching `ids` first if the lake has an API.

    The run stays open for more ids. Call `finish_fetch` after processing all fetched responses.
    """
    if lake.api:
        _land_in_batches(lake, ids, day)
    return read_landed_details(lake, day)


def finish_fetch(lake: Lake, day: date) -> None:
    """Finish the day's fetch run. No-op for a lake without an API, which only reads landed data."""
    if lake.api:
        fetch_runs.finish_run(lake.landing, day)


def read_landed_details(lake: Lake, day: date | None = None) -> DataFrame:
    """Read responses to each movie's latest request on `day` (or each day), as attempts 1 and 2."""
    # When responses are landed externally, missing data means a wrong path, not an empty day.
    required = bool(lake.landing_dir and not lake.api)
    return fetch_runs.read_latest_responses(lake.landing, day, required)


def land_export(lake: Lake, urls: Sequence[str], day: date) -> None:
    """Download a day's id export into the lake. In `urls`, {label} is the date as MM_dd_yyyy.

    The export is stored as gzip files for batch loads and as landed lines for audits and streams.
    """
    with Scratch(lake.spark, "extract") as scratch:
        lines = api.fetch_export(lake.spark, urls, day, scratch)
        exports.write_exports(lines, lake.exports_dir)
        lake.landing.land("export_lines", lines)


def _land_in_batches(
    lake: Lake, ids: DataFrame, day: date, stop_after: int | None = None
) -> bool:
    """Fetch and land the `ids` remaining in the day's run. Return whether all batches ran."""
    run = fetch_runs.start_or_resume_run(lake.landing, day)
    with Scratch(lake.spark, "extract") as scratch:
        pending = scratch.keep(
            fetch_runs.get_remaining_ids(lake.landing, run, ids).toDF("id")
        )
        batches = range(1, -(-pending.count() // lake.api.ids_per_step) + 1)
        if not batches:
            return True
        planned = plan_batches(pending, lake.api.ids_per_step, lake.api.language)
        requests = scratch.keep(
            planned.withColumn("first_attempt", F.lit(run.first_attempt))
        )
        for batch in batches[:stop_after]:
            batch_df = requests.where(F.col("batch") == batch).withColumnRenamed(
                "id", "movie_id"
            )
            lake.landing.land(
                "detail_responses", api.fetch_details(batch_df, lake.api, day, scratch)
            )
        return batches[:stop_after] == batches
