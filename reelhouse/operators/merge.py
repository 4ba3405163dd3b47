"""Helpers for merging by key. `sources.tables.Table` applies them to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source keys. Evaluation fails on duplicates, which make a merge ambiguous."""
    message = F.concat(
        F.lit("The merge source repeats the key "), F.to_json(F.struct(*keys))
    )
    key_counts = source.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts.where(F.assert_true(F.col("_rows") == 1, message).isNull()).drop(
        "_rows"
    )


def update_matched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that match a source key, updated with the source values.

    Nulls overwrite too. Target-only columns are preserved, and unmatched source rows are ignored.
    """
    preserved = target.drop(*[name for name in source.columns if name not in keys])
    return lookup_join(preserved, source, keys, "inner").select(*target.columns)


def find_changed_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of the source rows that are new or differ from the target.

    Only keys and a 64-bit row hash are shuffled. Spark's hash skips nulls, so a null indicator for
    each column is hashed too.
    """
    row_hash = F.xxhash64(*target.columns, *[F.isnull(name) for name in target.columns])
    incoming, existing = (
        df.select(*keys, row_hash.alias("_digest")) for df in (source, target)
    )
    return incoming.join(existing, incoming.columns, "left_anti").select(*keys)
