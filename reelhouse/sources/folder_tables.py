"""Tables stored as plain directories that any tool can read, written by append or by whole day.

A large append to a `recurring` table is hash-partitioned into *bundles*, which colocate repeated
rows. One task writes each bundle, so its files have the same part number in every table partition.
"""

import logging
import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.sources import storage
from reelhouse.sources.schemas import Columns
from reelhouse.sources.tables import Table, broadcast_if_small

# Prefix of Spark's staging directory for dynamic partition overwrites.
_SWAP_FOLDER = ".spark-staging-"
_ADDITION_FOLDER = ".addition"
# Target rows per bundle, sized for an in-memory sort. Exceeded only to avoid small files.
_BUNDLE_ROWS, _LEAST_FILE_ROWS = 1_000_000, 10_000
# Each scan reads about one bundle. Past the per-plan scan limit, each reads several in more tasks.
_SCAN_BYTES = 64 << 20
_MAX_SCANS = 64
_TASK_BYTES = 128 << 20

log = logging.getLogger(__name__)


class FolderTable(Table):
    """A table backed by all files in its directory. Concurrent writers are not supported."""

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        if labels is None:
            return self._load([self.path])
        matched = sorted(set(labels) & set(self.partitions()))
        return (
            self._load([self._folder(label) for label in matched])
            if matched
            else self.empty()
        )

    def read_bundled(self) -> DataFrame:
        """Read all rows so that each task gets a few bundles across many partitions.

        Partial aggregation then combines most repeated rows before the shuffle. With `read`, tasks
        see fewer partitions as partitions grow, until every row is shuffled. Unbundled files are
        still read correctly, but do not benefit.
        """
        df = self.read()
        files = storage.list_data_files(self.spark, self.path, ".")
        num_scans = min(math.ceil(sum(files.values()) / _SCAN_BYTES), _MAX_SCANS)
        if num_scans <= 1:
            return df
        # Spark names files part-<five digits>-..., where the digits identify the writing task.
        scan_sizes = [0] * num_scans
        for path, size in files.items():
            digits = path.rpartition("/")[2][5:10]
            scan_sizes[int(digits) % num_scans if digits.isdecimal() else 0] += size
        part_number = F.zeroifnull(
            F.substring("_metadata.file_name", 6, 5).try_cast("int")
        )
        # Use at least two tasks per scan: Spark would run a union of single partitions as one task.
        scan_dfs = [
            df.where(F.pmod(part_number, num_scans) == i).coalesce(
                max(size // _TASK_BYTES + 1, 2)
            )
            for i, size in enumerate(scan_sizes)
        ]
        return reduce(DataFrame.union, scan_dfs)

    def partitions(self) -> list[str]:
        prefix = f"{self.spec.partitioning.name}="
        names = storage.list_children(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def open(self) -> "FolderTable":
        """Prepare the table for writing: create it if missing, or recover interrupted commits.

        Partition overwrites and `append_whole` write their full output to a staging directory
        first. If an application was killed while moving that output into place, finish the move.
        """
        super().open()
        for staging_dir in storage.list_committed_outputs(
            self.spark, f"{self.path}/{_SWAP_FOLDER}"
        ):
            skip_names = {
                *storage.list_children(self.spark, self.path),
                storage.FINISHED,
            }
            for name in (
                set(storage.list_children(self.spark, staging_dir)) - skip_names
            ):
                log.warning("Restoring %s of %s from %s", name, self.path, staging_dir)
                storage.move(self.spark, f"{staging_dir}/{name}", f"{self.path}/{name}")
        for append_dir in storage.list_committed_outputs(
            self.spark, f"{self.path}/{_ADDITION_FOLDER}"
        ):
            self._move_in(append_dir)
        return self

    def append(self, df: DataFrame, partitions: int | None = None) -> None:
        storage.with_append_mode(self._writer(self._arranged(df, partitions))).save(
            self.path
        )

    def append_whole(self, df: DataFrame, partitions: int | None = None) -> None:
        is_new = not self.exists()
        prefix = f"{self.path}.new" if is_new else f"{self.path}/{_ADDITION_FOLDER}"
        staging_dir = storage.RunDirectory(self.spark, prefix)
        try:
            self._writer(self._in_bundles(df, partitions)).save(staging_dir.path)
        except Exception:
            staging_dir.drop()
            raise
        if is_new:
            storage.move(self.spark, staging_dir.path, self.path)
        else:
            self._move_in(staging_dir.path)
            staging_dir.drop()

    def replace_partitions(self, df: DataFrame, partitions: int | None = None) -> None:
        self._swap(self._arranged(df, partitions))

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace the rows matching `keys_df`, which must include the partitioning column."""
        labels = set(self.partitions_of(keys_df))
        if labels.isdisjoint(self.partitions()):
            self.replace_partitions(updates_df, len(labels))
            return
        num_keys = keys_df.count()
        changes = self._effects(
            self.read(labels), broadcast_if_small(keys_df, num_keys), updates_df
        )
        if retained_labels := [change.label for change in changes if change.keeps]:
            existing_df = self.read(retained_labels)
            is_small_file = F.col("_metadata.file_size") < storage.get_open_cost_bytes(
                self.spark
            )
            split_dfs = existing_df.where(is_small_file), existing_df.where(
                ~is_small_file
            )
            self._swap(
                self._merged(*split_dfs, keys_df, num_keys, updates_df, len(changes))
            )
        elif any(change.gains for change in changes):
            self.replace_partitions(updates_df, len(changes))
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for change in changes:
            if not (change.keeps or change.gains):
                self._format(self.empty().write).mode("overwrite").save(
                    self._folder(change.label)
                )

    def _in_bundles(self, df: DataFrame, partitions: int | None) -> DataFrame:
        """Repartition for writing, by bundle if the table is `recurring` and `df` needs several."""
        if self.spec.recurring:
            prepared_df = self._arranged(df, shuffle=False)
            num_rows, num_dirs = prepared_df.agg(
                F.count("*"), F.count_distinct(*self._folders)
            ).first()
            num_bundles = math.ceil(
                num_rows / max(_BUNDLE_ROWS, num_dirs * _LEAST_FILE_ROWS)
            )
            if num_bundles > 1:
                hash_cols = prepared_df.drop(
                    self.spec.partitioning.source, *self._folders
                ).columns
                return prepared_df.repartition(num_bundles, *hash_cols)
        return self._arranged(df, partitions)

    def _effects(
        self, existing_df: DataFrame, keys_df: DataFrame, updates_df: DataFrame
    ) -> list[Row]:
        """Return each changed partition's `label` and whether it `keeps` or `gains` any rows."""
        partitioning = self.spec.partitioning
        is_replaced = F.col("_replaced").isNotNull()
        joined_df = lookup_join(
            existing_df, keys_df.withColumn("_replaced", F.lit(True)), keys_df.columns
        )
        flags_df = joined_df.select(
            partitioning.value(), is_replaced, ~is_replaced, F.lit(False)
        ).union(
            updates_df.select(
                partitioning.value(), F.lit(False), F.lit(False), F.lit(True)
            )
        )
        flags = ["loses", "keeps", "gains"]
        return (
            flags_df.toDF(partitioning.name, *flags)
            .groupBy(partitioning.name)
            .agg(*[F.bool_or(flag).alias(flag) for flag in flags])
            .where("loses OR gains")
            .select(partitioning.label(), "keeps", "gains")
            .collect()
        )

    def _with_partition_column(self, columns: Columns) -> DataFrame:
        return self._load([self.path], columns)

    def _folder(self, label: str) -> str:
        return f"{self.path}/{self.spec.partitioning.name}={label}"

    def _move_in(self, staging_dir: str) -> None:
        for path in storage.list_data_files(self.spark, staging_dir, "."):
            storage.make_folder(self.spark, f"{self.path}/{path.rpartition('/')[0]}")
            storage.move(self.spark, f"{staging_dir}/{path}", f"{self.path}/{path}")

    def _swap(self, prepared_df: DataFrame) -> None:
        """Overwrite partitions dynamically. Spark replaces them only after all tasks succeed."""
        writer = self._writer(prepared_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
