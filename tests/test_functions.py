from datetime import UTC, date, datetime, time, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import casts, dates, text
from tests.builders import D1, D2, at, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = make_df(
            spark, {"value": data_type}, [(value,) for value in expected]
        )
        results = input_df.select("value", column_fn(F.col("value"))).toArrow()
        assert (
            dict(zip(*[column.to_pylist() for column in results.columns])) == expected
        )

    return assert_mapping


def test_whole_number_preserves_precision_and_rejects_fractions(check):
    accepted = {"12": 12, "12.0": 12, "-1.2e1": -12, "3.000004538E9": 3_000_004_538}
    rejected = dict.fromkeys([None, "", "x", "NaN", "1.5", "1e-30", "1e30", str(2**63)])
    check(casts.whole_number, {**accepted, f"{2**53 + 1}.0": 2**53 + 1, **rejected})


def test_finite_number_accepts_only_decimal_strings(check):
    rejected = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "n/a"]
    )
    check(casts.finite_number, {"7": 7.0, "-.5": -0.5, "1e2": 100.0, **rejected})


def test_iso_date_requires_exact_format_and_valid_date(check):
    rejected = [
        "2023-02-29",
        "2024",
        "2024-1-2",
        "2024-01-02 ",
        "2024-01-02\n",
        "0000-01-01",
        "",
    ]
    accepted = {"2024-02-29": date(2024, 2, 29), "1500-03-01": date(1500, 3, 1)}
    check(casts.iso_date, {**accepted, **dict.fromkeys(rejected)})


def test_leading_date_preserves_local_date(check):
    check(
        casts.leading_date,
        {"2025-06-01 23:10:00-03:00": D1, "2025-06-02T01:20+09:00": D2},
    )


def test_utc_day_ignores_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    expected = {
        at(D1, 0): D1,
        at(D1, 23, 59): D1,
        before_epoch: date(1969, 12, 31),
        None: None,
    }
    check(dates.utc_day, expected, "timestamp")


def test_is_on_utc_day_includes_start_and_excludes_end(check):
    expected = {
        at(D1, 0) - timedelta(microseconds=1): False,
        at(D1, 0): True,
        at(D2, 0): False,
    }
    check(lambda value: dates.is_on_utc_day(value, D1), expected, "timestamp")


def test_calendar_buckets(check):
    check(
        lambda day: dates.timestamp_at_utc(day, time(9, 30)),
        {D1: at(D1, 9, 30)},
        "date",
    )
    check(dates.week_start, {D1: date(2025, 5, 26), D2: D2}, "date")
    check(dates.month_start, {D2: D1}, "date")


def test_earliest_date_preserves_null(check):
    check(
        lambda day: dates.earliest_date(day, F.lit(D1)),
        {D2: D1, D1: D1, None: None},
        "date",
    )


def test_utc_date_rejects_naive_datetime():
    assert (
        dates.utc_date(datetime(2025, 6, 1, 23, tzinfo=timezone(timedelta(hours=-3))))
        == D2
    )
    with pytest.raises(ValueError, match="no time zone"):
        dates.utc_date(datetime(2025, 6, 1))


def test_add_prefix_distinguishes_null_from_empty_string(check):
    check(lambda path: text.add_prefix("p", path), {None: None, "": "p", "/x": "p/x"})


def test_add_tags_sorts_by_code_point_without_trimming(check):
    expected = {None: "b", "": "b", "c,a,c": "a,b,c", "b": "b", "B, b": " b,B,b"}
    check(lambda tags: text.add_tags(tags, F.lit(["b"])), expected)


def test_genre_parsing(check):
    check(
        text.split_genres, {"A, B, A, ": ["A", "B"], "A,B": ["A,B"], "": [], None: None}
    )
    check(text.main_genre, {"A, B": "A", "A,B": "A,B", ", B": None, "": None})
