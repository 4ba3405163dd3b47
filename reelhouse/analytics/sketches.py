"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import utc_day, week_start

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# Bounds the quantile rank error to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Keeps the count error below 3.5/10,000 of the feed's row count.
_MAX_TRACKED_IDS = 10_000


def estimate_list_cardinality(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct titles and list entries per feed, weekly and overall (null week)."""

    def build_sketch(column: Column) -> Column:
        return F.hll_sketch_agg(column, _HLL_BITS)

    weekly_sketches = (
        snapshots.where(F.col("id").isNotNull())
        .groupBy("feed", week_start(F.col("job_date")).alias("week_start"))
        .agg(
            build_sketch(F.col("id")).alias("titles"),
            build_sketch(F.xxhash64("owner_id", "id")).alias("entries"),
        )
    )
    # Merge the weekly sketches for the overall estimates so the snapshots are scanned only once.
    return weekly_sketches.groupingSets(
        [["feed", "week_start"], ["feed"]], "feed", "week_start"
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("titles"),
        F.hll_sketch_estimate(F.hll_union_agg("entries")).alias("entries"),
    )


def estimate_popularity_quantiles(charts: DataFrame) -> DataFrame:
    """Return the chart row count and approximate popularity `QUANTILES` for each day."""
    percentiles = F.percentile_approx(
        "popularity", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        charts.where(F.col("popularity").isNotNull() & F.col("job_date").isNotNull())
        .groupBy(utc_day(F.col("job_date")).alias("chart_date"))
        .agg(
            F.count("*").alias("readings"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_frequent_ids(snapshots: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return ids whose estimated count (`list_days`) is at least `min_share` of the feed's rows."""
    if min_share * _MAX_TRACKED_IDS < 10:
        raise ValueError(f"A share of {min_share} would drown in the sketch's error")
    # At most 1/min_share ids can meet the threshold; double that to allow for overestimates.
    top_k = F.expr(f"approx_top_k(id, {int(2 / min_share)}, {_MAX_TRACKED_IDS})")
    return (
        snapshots.where(F.col("id").isNotNull())
        .groupBy("feed")
        .agg(top_k.alias("frequent"), F.count("*").alias("feed_rows"))
        .select("feed", F.inline("frequent").alias("id", "list_days"), "feed_rows")
        .where(F.col("list_days") >= F.col("feed_rows") * min_share)
    )
