"""Run the daily list and chart job chains and report the status of each."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import daily
from reelhouse.plans.extract import ExtractionFailed
from reelhouse.plans.lake import Lake
from reelhouse.sources import feeds, pages
from reelhouse.sources.storage import materialize

# Maps each chain to its source feed and final job.
CHAINS = {
    "favorites_daily_run": (feeds.FAVORITE_MOVIES, "silver_favorites"),
    "now_playing_daily_run": (feeds.NOW_PLAYING, "silver_now_playing"),
    "rated_daily_run": (feeds.RATED_MOVIES, "silver_rated"),
    "watchlist_daily_run": (feeds.WATCHLIST_MOVIES, "gold_watchlist"),
    "popular_daily_run": (feeds.POPULAR, "gold_popular_today"),
}
_DATE_COLUMNS = {"last_date", "rated_date", "job_date"}


def run_chains(lake: Lake, day: date) -> DataFrame:
    """Run all `CHAINS` for a day, reporting feed outages for monitoring instead of raising.

    Returns each chain's `status` ('failed' if its feed had no complete pull), its `accepted_pulls`,
    and the `row_count` and `newest_date` of its final table after the run. Any other failure
    propagates from `daily.run_day`, which raises all failures together.
    """
    errors = {}
    try:
        daily.run_day(
            lake,
            day,
            [
                job
                for _, final_job in CHAINS.values()
                for job in daily.get_dependency_chain(final_job)
            ],
        )
    except daily.JobsFailed as exc:
        errors = exc.errors
        if not all(isinstance(error, ExtractionFailed) for error in errors.values()):
            raise

    raw_pages = lake.pages([feed for feed, _ in CHAINS.values()], day)
    pulls = pages.validate_pulls(pages.parse_pages(raw_pages, pages.ANY_ITEM))
    accepted_counts = dict(pulls.where("accepted").groupBy("feed").count().collect())

    def summarize_chain(chain: str) -> DataFrame:
        feed, final_job = CHAINS[chain]
        output = lake.table(daily.JOBS[final_job].output).read_or_empty()
        (date_col,) = _DATE_COLUMNS.intersection(output.columns)
        return output.agg(
            F.lit(chain).alias("chain"),
            F.lit(
                "failed"
                if errors.keys() & daily.get_dependency_chain(final_job)
                else "ok"
            ).alias("status"),
            F.lit(accepted_counts.get(feed.name, 0))
            .cast("long")
            .alias("accepted_pulls"),
            F.count("*").alias("row_count"),
            F.max(date_col).alias("newest_date"),
        )

    return materialize(reduce(DataFrame.union, map(summarize_chain, CHAINS)))
