"""Popularity time series: chart pulls in bronze, renamed columns in silver, daily chart in gold."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import finite_number, whole_number
from reelhouse.functions.dates import is_on_utc_day
from reelhouse.operators.history import latest_per_key
from reelhouse.operators.joins import anti_join
from reelhouse.plans import layout
from reelhouse.plans.extract import landed_pulls
from reelhouse.plans.lake import Lake
from reelhouse.sources import pages
from reelhouse.sources.feeds import POPULAR


def extract_chart_entries(pulls: DataFrame) -> DataFrame:
    """Extract entries from accepted chart pulls, casting numeric columns and keeping duplicates."""
    return pages.items(pages.get_accepted_pages(pulls)).select(
        "owner_id",
        whole_number(F.col("id")).alias("id"),
        "title",
        finite_number(F.col("popularity")).alias("popularity"),
        F.col("run_ts").alias("job_date"),
        "page",
        "place",
    )


def load_charts(lake: Lake, day: date | None = None) -> None:
    """Append deduplicated rows from new chart pulls to bronze, for `day` or for all days.

    A pull with an unparseable page is reported and rejected entirely. Accepted pulls are written
    all-or-nothing, because a rerun skips any pull that already has a row in bronze.
    """
    bronze = lake.table(layout.BRONZE_POPULAR).open()
    with landed_pulls(lake, POPULAR, day) as pulls:
        entries = extract_chart_entries(pulls).drop("page", "place").distinct()
        runs = pulls.select(F.col("run_ts").alias("job_date"))
        partitions = [day.isoformat()] if day else bronze.partitions_of(runs)
        new_entries = anti_join(
            entries, bronze.read(partitions), ["owner_id", "job_date"]
        )
        bronze.append_whole(new_entries, len(partitions))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null `job_date` and rename columns to match the reporting schema."""
    valid_rows = bronze.where(F.col("job_date").isNotNull())
    return valid_rows.withColumnsRenamed(
        {"title": "titulo", "popularity": "popularidade"}
    )


def get_daily_chart(silver: DataFrame, day: date) -> DataFrame:
    """Return the latest record for each region and movie on `day`."""
    daily_rows = silver.where(is_on_utc_day(F.col("job_date"), day))
    latest = latest_per_key(
        daily_rows, ["owner_id", "id"], ["job_date", "popularidade", "titulo"]
    )
    return latest.withColumn("job_date", F.lit(day))


def rebuild_silver(lake: Lake, bronze: DataFrame | None = None) -> None:
    """Overwrite the silver table from `bronze`, which defaults to the stored bronze table."""
    silver = lake.table(layout.SILVER_POPULAR)
    if bronze is None:
        silver.replace(
            to_silver(lake.table(layout.BRONZE_POPULAR).read()), shuffle=False
        )
    else:
        silver.replace(to_silver(bronze))


def publish_today(lake: Lake, today: date, silver: DataFrame | None = None) -> None:
    """Overwrite gold with today's chart from `silver`, which defaults to that day's partition."""
    if silver is None:
        silver = lake.table(layout.SILVER_POPULAR).read([today.isoformat()])
    lake.table(layout.GOLD_POPULAR).replace(
        get_daily_chart(silver, today), partitions=1
    )
