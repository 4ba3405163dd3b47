"""Running totals, ranks and as-of joins that avoid sorting all rows of a key in one task.

A plain window sends all rows of a key to one task. Here they are split into ordered range buckets
(`_section`), such as the minutes of a timestamp. One window runs within each bucket, and a second,
over one summary row per bucket, carries forward the aggregates of the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import epoch_minute
from reelhouse.operators.joins import lookup_join

_HASH_BUCKETS = 4_096
# Buckets per unit of asinh(score): a bucket's width is about 0.1% of its scores' magnitude.
_SCORE_RESOLUTION = 1024
_KEY_BUCKET_BITS = 18


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    bucket: Column,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    `totals` are sums over those rows (0 for the first row), and `previous` are their last non-null
    values. Rows are ordered by (`bucket`, `order_by`), which must be unique within a key. Buckets
    must be numeric. Keys, buckets and summed values must not be null.
    """
    totals, previous = totals or {}, previous or {}
    # A non-nullable bucket needs no null filter, so both reads of `df` can reuse upstream shuffles.
    df = df.withColumns({"_section": F.coalesce(bucket, F.lit(0)), "_order": order_by})
    preceding = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, "_section").orderBy("_order").rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy(*keys).orderBy("_section").rowsBetween(*preceding)
    )

    bucket_aggs, carry_exprs, results = [], {}, {}
    for name, value in totals.items():
        carry_col = f"_carried_{name}"
        bucket_aggs.append(F.sum(value).alias(carry_col))
        carry_exprs[carry_col] = F.coalesce(
            F.sum(carry_col).over(bucket_window), F.lit(0)
        )
        results[name] = F.coalesce(F.sum(value).over(row_window), F.lit(0)) + F.col(
            carry_col
        )
    for name, value in previous.items():
        carry_col = f"_carried_{name}"
        bucket_aggs.append(
            F.max_by(value, F.when(value.isNotNull(), F.col("_order"))).alias(carry_col)
        )
        carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(bucket_window)
        results[name] = F.coalesce(
            F.last(value, ignorenulls=True).over(row_window), F.col(carry_col)
        )

    buckets = df.groupBy(*keys, "_section").agg(*bucket_aggs).withColumns(carry_exprs)
    return (
        df.join(buckets, [*keys, "_section"])
        .withColumns(results)
        .drop("_section", "_order", *carry_exprs)
    )


def with_batch(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add `batch`, numbered consecutively from 1, with `batch_size` rows in all but the last batch.

    `key` must be unique. Rows are ordered by its hash, so batches are deterministic across runs.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    numbered = with_running_values(
        df, [], F.col(key), bucket, totals={"_before": F.lit(1)}
    )
    return numbered.withColumn("batch", F.expr(f"_before div {batch_size:d} + 1")).drop(
        "_before"
    )


def with_rank(df: DataFrame, keys: Sequence[str], score: str, name: str) -> DataFrame:
    """Add the column `name`: the SQL RANK within each key, by descending (non-null) `score`.

    Rows are counted per score first, so a tie of any size is ranked as a single row.
    """
    counts = df.groupBy(*keys, score).agg(F.count("*").alias("_tied"))
    descending = -F.col(score)
    bucket = F.floor(
        F.signum(descending) * F.asinh(F.abs(descending)) * _SCORE_RESOLUTION
    )
    ranks = with_running_values(
        counts, keys, descending, bucket, totals={"_ahead": F.col("_tied")}
    )
    ranks = ranks.select(*keys, score, (F.col("_ahead") + 1).alias(name))
    return lookup_join(df, ranks, [*keys, score], "inner")


def with_row_number(df: DataFrame, score: str, key: str, name: str) -> DataFrame:
    """Add the column `name`: the row number by descending `score`, then ascending integer `key`."""
    bucket = F.shiftright(key, _KEY_BUCKET_BITS)
    ranked = with_rank(df, [], score, name)
    numbered = with_running_values(
        ranked, [score], F.col(key), bucket, totals={"_tied_before": F.lit(1)}
    )
    return numbered.withColumn(name, F.col(name) + F.col("_tied_before")).drop(
        "_tied_before"
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest version of its key at or before its `ts_col`.

    `version_order` lists the version timestamp column, followed by the tie-breaker columns.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, *version_order)
    ]
    changes = versions.select(
        *keys,
        F.col(version_order[0]).alias(ts_col),
        F.struct(*version_order, *value_cols).alias("_version"),
    )
    timeline = (
        changes.unionByName(df.select(*keys, ts_col), allowMissingColumns=True)
        .dropna(subset=[*keys, ts_col])
        .groupBy(*keys, ts_col)
        .agg(F.max("_version").alias("_version"))
    )
    timestamp = F.col(ts_col)
    effective_versions = with_running_values(
        timeline,
        keys,
        timestamp,
        epoch_minute(timestamp),
        previous={"_earlier": F.col("_version")},
    ).select(*keys, ts_col, F.coalesce("_version", "_earlier").alias("_version"))
    return lookup_join(df, effective_versions, [*keys, ts_col]).select(
        *df.columns, "_version.*"
    )
