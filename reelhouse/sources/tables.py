"""Parquet and CSV tables with a declared schema and storage layout.

This module holds the shared base class. Append-only tables are plain directories (`folder_tables`);
tables that support overwrites and merges are versioned (`versioned_tables`).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import compact_date, month_start, utc_day
from reelhouse.operators.joins import lookup_join, anti_join
from reelhouse.session import batched_listing
from reelhouse.sources import csv_files, storage
from reelhouse.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    empty_dataframe,
)

# Spark's partition directory value for nulls.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MIN_WRITE_TASKS = 32
# Broadcast up to this many merge keys to avoid shuffling the existing rows.
_MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
SEMICOLON_CSV = FileFormat("csv", csv_files.READ_OPTIONS, csv_files.WRITE_OPTIONS)


@dataclass(frozen=True)
class Partitioning:
    """Partition directories named `<name>=<label>`, with labels derived from the `source` column."""

    name: str
    source: str
    derive: Callable[[Column], Column] = lambda value: value
    kind: str = "date"

    def value(self) -> Column:
        """Return the partition column, of type `kind` and aliased to `name`."""
        return self.derive(F.col(self.source)).alias(self.name)

    def label(self) -> Column:
        """Return the partition column as the string used in directory names, aliased to `label`."""
        return F.coalesce(
            F.col(self.name).cast("string"), F.lit(_NULL_PARTITION_VALUE)
        ).alias("label")


def by_utc_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column, formatted as yyyy-MM-dd."""
    return Partitioning("day", timestamp_col, utc_day)


def by_date(date_col: str) -> Partitioning:
    """Partition by a date column, formatted as yyyy-MM-dd."""
    return Partitioning("day", date_col)


def by_compact_date(date_col: str) -> Partitioning:
    """Partition by a date column, formatted as yyyyMMdd."""
    return Partitioning("day", date_col, compact_date, "int")


def by_month(date_col: str) -> Partitioning:
    """Partition by the month of a date column, labelled with the first day of the month."""
    return Partitioning("month", date_col, month_start)


@dataclass(frozen=True)
class TableSpec:
    """A table's directory relative to the storage root, its schema and its layout.

    Every file is sorted by `cluster_by`. For Parquet, which supports file skipping, the files that
    one load adds to a partition also cover disjoint ranges; files written by a merge may overlap.
    Only `versioned` tables support full overwrites, merges and compaction. In a `recurring` table,
    such as a daily snapshot table, most rows repeat across partitions.
    """

    name: str
    columns: Columns
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()
    format: FileFormat = PARQUET
    versioned: bool = False
    recurring: bool = False


class Table(ABC):
    """Base class for a table defined by a `TableSpec` and stored under a root path."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._folders = [spec.partitioning.name] if spec.partitioning else []

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(self.spark, self.path)

    def open(self) -> Self:
        """Prepare the table for writing, creating it if it does not exist."""
        if not self.exists():
            storage.make_folder(self.spark, self.path)
        return self

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_dataframe(self.spark, self.spec.columns)

    @abstractmethod
    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the partitions in `labels` without listing the others."""

    def read_or_empty(self) -> DataFrame:
        """Read all rows, treating a missing table as empty. An unreadable table still raises."""
        return self.read() if self.exists() else self.empty()

    def view(self) -> DataFrame:
        """Like `read_or_empty`, but include the partition column to allow partition pruning."""
        if not (partitioning := self.spec.partitioning):
            return self.read_or_empty()
        columns = {**self.spec.columns, partitioning.name: partitioning.kind}
        if not self.exists():
            return empty_dataframe(self.spark, columns)
        return self._with_partition_column(columns)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read a day-partitioned table from `start_date` to `end_date`, inclusive."""
        bounds = [F.lit(start_date), F.lit(end_date)]
        if self.spec.partitioning.kind != "date":
            bounds = map(self.spec.partitioning.derive, bounds)
        return self.view().where(F.col("day").between(*bounds)).drop("day")

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream rows from every file added to the table. Rewritten rows are emitted again."""
        return self._watch(self.open().path, files_per_batch)

    @abstractmethod
    def partitions(self) -> list[str]:
        """Return the labels of the existing partitions in ascending order."""

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in `df`."""
        values_df = df.select(self.spec.partitioning.value()).distinct()
        return [
            row.label
            for row in values_df.select(self.spec.partitioning.label()).collect()
        ]

    @abstractmethod
    def append(self, df: DataFrame, partitions: int | None = None) -> None:
        """Append rows. Pass the number of target `partitions` to better balance the write tasks."""

    @abstractmethod
    def append_whole(self, df: DataFrame, partitions: int | None = None) -> None:
        """Append rows atomically, as observed after the next `open`."""

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], labels: Collection[str] | None = None
    ) -> None:
        """Insert rows whose key is not in the table yet, making replays idempotent.

        Pass the `labels` of the partitions that could contain those keys to skip reading the rest.
        """
        self.append(
            anti_join(df, self.read(labels), keys), len(labels) if labels else None
        )

    @abstractmethod
    def replace_partitions(self, df: DataFrame, partitions: int | None = None) -> None:
        """Overwrite the partitions present in `df`, which may be derived from those partitions."""

    @abstractmethod
    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching the distinct `keys_df` with `df`, which may omit some keys."""

    @abstractmethod
    def _with_partition_column(self, columns: Columns) -> DataFrame:
        """Read all rows, taking the last of `columns` from the partition directory names."""

    def _load(
        self, paths: list[str], columns: Columns | None = None, **options: str
    ) -> DataFrame:
        file_format = self.spec.format
        columns = columns or self.spec.columns
        reader = self.spark.read.format(file_format.name).options(
            **file_format.read_options, **options
        )
        with batched_listing(self.spark):
            return reader.schema(to_ddl(columns)).load(paths).select(*columns)

    def _watch(self, folder: str, files_per_batch: int) -> DataFrame:
        file_format = self.spec.format
        storage.make_folder(self.spark, folder)
        reader = storage.file_stream_reader(self.spark, files_per_batch).option(
            "ignoreMissingFiles", True
        )
        reader = reader.format(file_format.name).options(**file_format.read_options)
        return reader.schema(to_ddl(self.spec.columns)).load(folder)

    def _merged(
        self,
        small_files_df: DataFrame,
        large_files_df: DataFrame,
        keys_df: DataFrame,
        key_count: int,
        source_df: DataFrame,
        partitions: int,
        is_small_merge: bool = False,
    ) -> DataFrame:
        """Union `source_df` with the existing rows not matching `keys_df`, partitioned for writing.

        Rows retained from large files are rewritten without a shuffle. Rows retained from small
        files are shuffled with the new rows, otherwise every merge would add more small files.
        That shuffle is by partition column rather than by range, because range sampling would
        compute its input twice. Large partitions are split, which is unnecessary if `is_small_merge`.
        """
        small_files_df, large_files_df = (
            lookup_join(
                existing_df,
                broadcast_if_small(keys_df, key_count),
                keys_df.columns,
                "left_anti",
            )
            for existing_df in (small_files_df, large_files_df)
        )
        shuffled_df = small_files_df.union(
            conform_to_schema(source_df, self.spec.columns)
        )
        if key_count > _MAX_BROADCAST_KEYS:
            # The join shuffled the retained rows by key, so each task would write to every partition.
            return self._arranged(shuffled_df.union(large_files_df), partitions)
        shuffled_df = self._arranged(shuffled_df, shuffle=False)
        if is_small_merge and self._folders:
            shuffled_df = shuffled_df.repartition(
                _get_shuffle_partitions(self.spark), *self._folders
            )
        elif self._folders:
            shuffled_df = _rebalance(
                shuffled_df, self.spec.partitioning.name, partitions
            )
        return shuffled_df.union(self._arranged(large_files_df, shuffle=False))

    def _format(self, writer: DataFrameWriter) -> DataFrameWriter:
        options = {**self.spec.format.write_options, **_SUCCESS_MARKER_OPTIONS}
        return writer.format(self.spec.format.name).options(**options)

    def _arranged(
        self, df: DataFrame, partitions: int | None = None, shuffle: bool = True
    ) -> DataFrame:
        """Conform `df` to the schema, add any partition column and optionally repartition it."""
        spec = self.spec
        df = conform_to_schema(df, spec.columns)
        if spec.partitioning is None:
            return df
        df = df.select("*", spec.partitioning.value())
        if not shuffle:
            return df
        if spec.cluster_by and spec.format is PARQUET:
            return _repartition_by_range(
                df, [spec.partitioning.name, *spec.cluster_by], partitions
            )
        return _rebalance(df, spec.partitioning.name, partitions)

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        if sort_cols := [*self._folders, *self.spec.cluster_by]:
            prepared_df = prepared_df.sortWithinPartitions(*sort_cols)
        return self._format(prepared_df.write).partitionBy(*self._folders)


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Broadcast the merge keys if `key_count` is within the limit; otherwise deduplicate them."""
    return (
        F.broadcast(keys_df) if key_count <= _MAX_BROADCAST_KEYS else keys_df.distinct()
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_range(
    df: DataFrame, sort_cols: Sequence[str], partitions: int | None
) -> DataFrame:
    """Range-partition by `sort_cols`, followed by a row hash to split hot keys.

    Spark coalesces small shuffle partitions. A fixed task count prevents that when there are many
    table partitions to write.
    """
    range_cols = [*sort_cols, F.xxhash64(*df.columns)]
    num_tasks = _get_shuffle_partitions(df.sparkSession)
    if partitions and partitions >= num_tasks:
        return df.repartitionByRange(num_tasks, *range_cols)
    return df.repartitionByRange(*range_cols)


def _rebalance(df: DataFrame, partition_col: str, partitions: int | None) -> DataFrame:
    """Rebalance rows so that small partitions share a task and large ones are split across tasks.

    Spark only splits partitions above its advisory size. With few target `partitions`, the rows are
    also salted, otherwise a single task would write most of a day's data.
    """
    num_salts = _MIN_WRITE_TASKS // partitions if partitions else 1
    if num_salts <= 1:
        return df.hint("rebalance", partition_col)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    )
    return salted_df.hint("rebalance", partition_col, "_salt").drop("_salt")
