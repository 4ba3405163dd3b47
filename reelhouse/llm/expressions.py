"""Column expressions shared by the operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return column `name` with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit(""))


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of `pattern` in `text`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and apply `body` to the result.

    Without this, the optimizer may inline the expression into a lambda, where it runs per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` / `denominator`, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan. `rows` must be non-empty."""
    records = [
        F.struct(*[F.lit(value).alias(name) for name, value in r.items()]) for r in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))
