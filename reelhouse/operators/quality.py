"""Integrity checks and column profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row count as `qtd`. Null keys are included."""
    return df.groupBy(*keys).agg(F.count("*").alias("qtd")).where(F.col("qtd") > 1)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column (`field`) with its row, null, blank and exact distinct counts.

    Empty strings and zeros count as blank. The distinct count excludes nulls and blanks.
    """
    cells = F.array(*[_profile_cell(df.schema[name]) for name in columns])
    value_counts = df.select(F.inline(cells)).groupBy("field", "value", "blank").count()
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("field"), F.lit(0).alias("count")
    )
    count = F.col("count")
    is_null = F.col("value").isNull()
    is_blank = F.col("blank")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_blank, count).otherwise(0)).alias("blank_count"),
            F.count_if(~is_null & ~is_blank).alias("distinct_count"),
        )
    )


def _profile_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        is_blank = value == ""
    elif isinstance(field.dataType, NumericType):
        is_blank = value == 0
    else:
        is_blank = F.lit(False)
    return F.struct(
        F.lit(field.name).alias("field"),
        value.cast("string").alias("value"),
        is_blank.alias("blank"),
    )
