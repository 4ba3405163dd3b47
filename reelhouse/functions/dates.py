"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_datetime(day: date, time_of_day: time = time.min) -> datetime:
    """Combine `day` and `time_of_day` into a Python datetime in UTC."""
    return datetime.combine(day, time_of_day, tzinfo=UTC)


def utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(UTC).date()


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_minute(timestamp: Column) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def timestamp_at_utc(day: Column, time_of_day: time) -> Column:
    """Combine a date column and a UTC time of day into a timestamp."""
    seconds = time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY + seconds
    )


def is_on_utc_day(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on `day` in UTC, using a range for predicate pushdown."""
    start = utc_datetime(day)
    return (timestamp >= F.lit(start)) & (timestamp < F.lit(start + timedelta(days=1)))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def compact_date(day: Column) -> Column:
    """Encode a date as a yyyyMMdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def coalesce_to_epoch(timestamp: Column) -> Column:
    """Replace null timestamps with the Unix epoch (1970-01-01)."""
    return F.coalesce(timestamp, F.timestamp_seconds(F.lit(0)))


def earliest_date(existing_date: Column, new_date: Column) -> Column:
    """Return the earlier of two dates, or null if `existing_date` is null."""
    return F.when(existing_date.isNotNull(), F.least(existing_date, new_date))
