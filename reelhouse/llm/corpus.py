"""Helpers for reading corpus tables and joining narrow per-document results back to wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.sources import storage

# Row limit for broadcasting a narrow DataFrame, which amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Files below this size often have a single row group, which limits processing to one task.
_SMALL_TABLE_BYTES = 24 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is small so that all cores are used."""
    docs_df = read_table(spark, corpus_dir, "documents")
    if storage.size(spark, f"{corpus_dir}/documents.parquet") < _SMALL_TABLE_BYTES:
        return docs_df.repartition(spark.sparkContext.defaultParallelism)
    return docs_df


def join_narrow(
    docs_df: DataFrame, narrow_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join wide `docs_df` to a DataFrame with a few small columns and unique `join_keys`.

    `narrow_df` is counted first. If it is small, it is broadcast to avoid shuffling the document
    text. Otherwise both sides are shuffled.
    """
    narrow_df = storage.materialize(narrow_df)
    should_broadcast = narrow_df.count() <= MAX_BROADCAST_ROWS
    return lookup_join(
        docs_df,
        F.broadcast(narrow_df) if should_broadcast else narrow_df,
        join_keys,
        how,
    )
