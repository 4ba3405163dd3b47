"""Chart streaming job: aggregates each movie's daily popularity across regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.charts import filter_complete_rows
from reelhouse.plans.lake import Lake
from reelhouse.sources.tables import TableSpec, by_date
from reelhouse.streaming.runner import StreamJob

_KEY = ["id", "chart_date"]

# Incrementing totals is not idempotent, so each row stores the last batch id applied to it. The
# table must therefore stay in sync with the job's checkpoint, which assigns the batch ids.
DAILY_POPULARITY = TableSpec(
    "live/daily_popularity",
    {
        "id": "bigint",
        "chart_date": "date",
        "readings": "bigint",
        "mean_popularity": "double",
        "max_popularity": "double",
        "total": "double",
        "batch": "bigint",
    },
    by_date("chart_date"),
    versioned=True,
)


def _merge_readings(lake: Lake, readings: DataFrame, batch: int) -> None:
    table = lake.table(DAILY_POPULARITY).open()
    existing_df = table.read(table.partitions_of(readings))
    processed_keys_df = existing_df.where(F.col("batch") == batch).select(*_KEY)
    increments_df = (
        readings.groupBy(*_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max("popularity").alias("max_popularity"),
            F.sum("popularity").alias("total"),
            F.lit(batch).alias("batch"),
        )
        .join(processed_keys_df, _KEY, "left_anti")
    )
    table.replace_partitions(
        existing_df.unionByName(increments_df, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_popularity"),
            F.max("max_popularity").alias("max_popularity"),
            F.sum("total").alias("total"),
            F.max("batch").alias("batch"),
        )
    )


POPULARITY_DAILY = StreamJob(
    "popularity_daily",
    ["popular_history"],
    prepare=lambda charts_df: filter_complete_rows(charts_df).select(
        *_KEY, "popularity"
    ),
    merge=_merge_readings,
    result=lambda lake: lake.table(DAILY_POPULARITY)
    .read_or_empty()
    .drop("total", "batch"),
)
"""Maintains the count, mean and maximum of popularity readings per movie and day."""
