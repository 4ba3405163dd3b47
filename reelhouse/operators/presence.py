"""Presence intervals and membership changes, derived from full daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join


def find_presence_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    member: str,
    date_col: str,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return each member's intervals of consecutive snapshot days in a set (gaps and islands).

    `keys` identify the set; without keys there is one set. Its snapshot days are those in `days`,
    by default those on which it has any row, so a missing snapshot does not end an interval. An
    interval has `first_date`, `last_date`, its number of `snapshots`, and the adjacent snapshot
    days, `day_before` and `day_after`, which are null at the boundaries of the history.

    Intermediate arrays hold at most one element per day.
    """
    members = _collect_distinct_days(
        snapshots.where(F.col(member).isNotNull()), [*keys, member], date_col, "_days"
    )
    calendars = _collect_distinct_days(
        snapshots if days is None else days, keys, date_col, "_calendar"
    )
    if keys:
        members = lookup_join(members, calendars, keys, "inner")
    else:
        members = members.withColumn("_calendar", calendars.scalar())

    calendar = F.col("_calendar")
    boundaries = F.col("_fences")
    left = F.col("_fence")
    right = F.get(boundaries, F.col("_index") + 1)

    def date_at(index: Column) -> Column:
        return F.date_from_unix_date(F.get(calendar, index))

    return (
        members.withColumn("_fences", _interval_boundaries(F.col("_days"), calendar))
        .select("*", F.posexplode_outer(boundaries).alias("_index", "_fence"))
        .where(right - left > 1)
        .select(
            *keys,
            member,
            date_at(left + 1).alias("first_date"),
            date_at(right - 1).alias("last_date"),
            (right - left - 1).cast("bigint").alias("snapshots"),
            date_at(left).alias("day_before"),
            date_at(right).alias("day_after"),
        )
    )


def get_membership_changes(intervals: DataFrame, date_col: str) -> DataFrame:
    """Convert presence intervals to 'added'/'removed' events from `previous_date` to `date_col`."""

    def build_event(kind: str, to_col: str, from_col: str) -> Column:
        return F.struct(
            F.col(to_col).alias(date_col),
            F.col(from_col).alias("previous_date"),
            F.lit(kind).alias("movement"),
        )

    events = F.array(
        build_event("added", "first_date", "day_before"),
        build_event("removed", "day_after", "last_date"),
    )
    return (
        intervals.select("*", F.inline(events))
        .drop("first_date", "last_date", "snapshots", "day_before", "day_after")
        .dropna(subset=[date_col, "previous_date"])
    )


def _collect_distinct_days(
    df: DataFrame, keys: Sequence[str], date_col: str, name: str
) -> DataFrame:
    """Collect each key's distinct dates into an ascending array of days since the epoch.

    Collecting them directly would sort all rows. Aggregating them into 64-day bitmaps needs no sort
    and leaves only the bitmaps to collect.
    """
    bitmaps = (
        df.withColumn("_day", F.unix_date(date_col))
        .groupBy(*keys, F.floor(F.col("_day") / 64))
        .agg(
            F.min("_day").alias("first"),
            F.max("_day").alias("last"),
            F.bit_or(F.expr("shiftleft(1L, pmod(_day, 64))")).alias("bits"),
        )
    )

    def decode_days(bitmap: Column) -> Column:
        day_range = F.sequence(bitmap["first"], bitmap["last"])
        return F.filter(
            day_range, lambda day: F.bit_get(bitmap["bits"], F.pmod(day, 64)) == 1
        )

    sorted_bitmaps = F.sort_array(F.collect_list(F.struct("first", "last", "bits")))
    return bitmaps.groupBy(*keys).agg(
        F.flatten(F.transform(sorted_bitmaps, decode_days)).alias(name)
    )


def _interval_boundaries(days: Column, calendar: Column) -> Column:
    """Return the exclusive bounds of a member's presence intervals, as ascending calendar indexes.

    These are the index before its first day, the indexes of the days it was absent, and the index
    after its last day.
    """

    def index_of(day: Column) -> Column:
        return F.array_position(calendar, day).cast("int") - 1

    first = index_of(F.array_min(days))
    last = index_of(F.array_max(days))
    absent_days = F.array_except(F.slice(calendar, first + 1, last - first + 1), days)
    return F.concat(
        F.array(first - 1), F.transform(absent_days, index_of), F.array(last + 1)
    )
