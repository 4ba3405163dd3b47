"""Derive current state from a history of versions or daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import coalesce_to_epoch


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark turns the filter into a window group limit that also runs before the
    shuffle. Each task then shuffles at most `n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by `order_by` descending, nulls last. Null keys are included."""
    descending = [F.col(name).desc_nulls_last() for name in order_by]
    return top_n_per_key(df, keys, descending, 1, "_rank").drop("_rank")


def first_last_seen(
    df: DataFrame, keys: Sequence[str], date_col: str, first_col: str, last_col: str
) -> DataFrame:
    """Return the earliest and latest `date_col` per key, as `first_col` and `last_col`."""
    return df.groupBy(*keys).agg(
        F.min(date_col).alias(first_col), F.max(date_col).alias(last_col)
    )


def first_seen(
    df: DataFrame, keys: Sequence[str], date_col: str, name: str
) -> DataFrame:
    """Return the earliest `date_col` per key, as the column `name`."""
    return df.groupBy(*keys).agg(F.min(date_col).alias(name))


def latest_value(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    date_col: str,
    name: str,
) -> DataFrame:
    """Return each key's latest `value_cols`, with their date as `name`. The greatest wins ties.

    Snapshots mostly repeat the same values, so they are deduplicated before sorting.
    """
    last_seen = df.groupBy(*keys, *value_cols).agg(F.max(date_col).alias(name))
    return latest_per_key(last_seen, keys, [name, *value_cols])


def latest_new_value(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    date_col: str,
    name: str,
) -> DataFrame:
    """Return each key's `value_cols` with the latest first-seen date, and that date as `name`.

    Recurring values keep their first-seen date: 7, 9, 7 on three days gives 9 and the second day.
    """
    return latest_per_key(
        first_seen(df, [*keys, *value_cols], date_col, name), keys, [name, *value_cols]
    )


def since_high_watermark(
    source: DataFrame, target: DataFrame, ts_col: str
) -> DataFrame:
    """Return the source rows at or after the target's maximum `ts_col` (the epoch if it is empty).

    The watermark is collected eagerly and applied as a literal, so the scan can skip older files.
    """
    watermark = target.agg(F.unix_micros(coalesce_to_epoch(F.max(ts_col)))).first()[0]
    return source.where(F.col(ts_col) >= F.timestamp_micros(F.lit(watermark)))
