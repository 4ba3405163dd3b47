"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts `lookup` if its runtime size allows, and otherwise splits
    the skewed partitions of `df`. Skew join optimization requires both sides to come directly from
    a shuffle, which is not the case when `lookup` was just aggregated by the same keys. The
    null-safe join partitions differently from that aggregation, so the optimization still applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`. Tolerates skew on both sides."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`. Unlike NOT IN, nulls in `other` are ignored.

    Tolerates skew in `other` but not in `df`, which lets each side be shuffled just once.
    """
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti").select(
        *df.columns
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the boolean column `name`: whether the key is in `other`, matched as in `anti_join`."""
    flagged_keys = other.select(*keys).distinct().withColumn(name, F.lit(True))
    joined = df.join(flagged_keys, list(keys), "left")
    return joined.select(*df.columns, F.col(name).isNotNull().alias(name))
