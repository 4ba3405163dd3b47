"""Versioned tables that support overwrites, merges and compaction with concurrent readers.

Every change writes its rows once, to new files, and then publishes a version (see `versions`).
A merge first scans only the key columns to find the matching files, and rewrites only those.
"""

import logging
import threading
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from urllib.parse import unquote
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import merge
from reelhouse.operators.joins import lookup_join
from reelhouse.session import in_background, run_concurrently
from reelhouse.sources import storage
from reelhouse.sources.schemas import Columns, conform_to_schema, empty_dataframe
from reelhouse.sources.tables import Table, TableSpec
from reelhouse.sources.versions import Version, VersionStore

# A merge within these limits on changed rows and matched file bytes fits in a single task.
_SMALL_MERGE_KEYS = 100_000
_SMALL_MERGE_BYTES = 32 << 20

_table_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()
_table_locks_guard = threading.Lock()

log = logging.getLogger(__name__)


@dataclass
class _PendingRevision:
    """An uncommitted revision: the table's resulting `files` and every file `written` so far."""

    base: Version
    files: dict[str, int]
    written: set[str] = field(default_factory=set)


class VersionedTable(Table):
    """A table made up of the files listed in its latest version.

    Writes within one application are serialized. Separate applications must not write concurrently.
    Superseded files are retained until the next revision and for at least `reader_grace`. Set that
    to the runtime of the slowest report if the table can change twice while a report is running.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        reader_grace: timedelta = timedelta(),
    ):
        super().__init__(spark, root, spec)
        self.versions = VersionStore(spark, root, spec.name)
        self._root = root
        self._reader_grace = reader_grace
        self._draft: _PendingRevision | None = None
        self._last_scan: tuple[list[str], DataFrame | None] = [], None

    def files(self, labels: Iterable[str] | None = None) -> dict[str, int]:
        """Return file sizes in bytes by root-relative path, optionally for the given partitions."""
        files = (self._draft or self.versions.newest()).files
        if labels is None:
            return dict(files)
        selected_labels = set(labels)
        return {
            path: size
            for path, size in files.items()
            if self._label(path) in selected_labels
        }

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. See `versions.open_table` for how long it stays valid."""
        if labels is None and not self.exists():
            # Let Spark raise its missing-path error, as it does for any other table.
            return self._load([self.path])
        return self._read_files(self.files(labels))

    def partitions(self) -> list[str]:
        return sorted(set(map(self._label, self.files())))

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream rows from every file written to the table. Rewritten rows are emitted again."""
        written_df = self._watch(
            f"{self._root}/{self.versions.data_folder}", files_per_batch
        )
        return super().watch(files_per_batch).union(written_df)

    @contextmanager
    def revision(self, only_adds: bool = False) -> Iterator["VersionedTable"]:
        """Atomically commit all changes made through this object within the block.

        Reads through this object see the uncommitted changes. After the commit, only the files of
        the new and previous versions are needed; an `only_adds` revision also carries over earlier
        retained files. Unreferenced files are deleted if this application wrote them, and are
        otherwise left for `VersionStore.unused_files` to report.
        """
        if self._draft:
            yield self
            return
        with _get_table_lock(self.path):
            base = self.versions.newest()
            draft = self._draft = _PendingRevision(base, dict(base.files))
            try:
                yield self
                self._publish(draft, [*base.files, *(base.spared if only_adds else ())])
            finally:
                self._draft = None
                # Reread the version from storage: a commit that appeared to fail may have succeeded.
                unreferenced_files = (
                    base.needed | draft.written
                ) - self.versions.newest().needed
                storage.remove_own(self.spark, self._paths(unreferenced_files))

    def append(self, df: DataFrame, partitions: int | None = None) -> None:
        with self.revision(only_adds=True):
            self._write(self._arranged(df, partitions))

    def append_whole(self, df: DataFrame, partitions: int | None = None) -> None:
        self.append(df, partitions)

    def replace(
        self, df: DataFrame, partitions: int | None = None, shuffle: bool = True
    ) -> None:
        """Overwrite the whole table with `df`, which may be empty or derived from the table itself.

        Rows read directly from a table with the same partitioning need no `shuffle`.
        """
        with self.revision():
            self._write(
                self._arranged(df, partitions, shuffle), instead_of=self.files()
            )

    def replace_partitions(self, df: DataFrame, partitions: int | None = None) -> None:
        with self.revision():
            new_files = self._write(self._arranged(df, partitions))
            self._take_out(
                self.files(map(self._label, new_files)).keys() - new_files.keys()
            )

    def clear(self) -> None:
        """Truncate the table without running a Spark job."""
        with self.revision():
            self._take_out(self.files())

    def upsert(self, source: DataFrame, keys: Sequence[str]) -> None:
        """Replace rows with matching keys in any partition, and insert the unmatched source rows.

        Keys must be unique in `source`. It is read several times, so stage it if it is expensive.
        """
        with self.revision():
            if self.files():
                self.replace_keys(source.select(*keys), source)
                return
            with in_background(
                self.spark, merge.require_unique_keys(source, keys).count
            ):
                self._insert(source)

    def update(
        self, source: DataFrame, keys: Sequence[str], new: DataFrame | None = None
    ) -> None:
        """Update all matching rows with the column values in `source`, including nulls.

        Other columns are preserved and unmatched source rows are ignored. `source` must have unique
        keys and must not update the column the table is partitioned by. Complete rows known to be
        `new` are inserted in the same write.
        """
        partitioning = self.spec.partitioning
        if partitioning and partitioning.source in set(source.columns) - set(keys):
            raise ValueError(
                "An update cannot move rows to other partitions; use upsert"
            )
        new = self.empty() if new is None else conform_to_schema(new, self.spec.columns)
        with self.revision():
            key_count, matched_files = self._matches(source.select(*keys))
            if matched_files:
                updated_df = merge.update_matched_rows(
                    self._read_files(matched_files), source, keys
                )
                self._rewrite(
                    matched_files,
                    source.select(*keys),
                    key_count,
                    updated_df.union(new),
                )
            elif not new.isEmpty():
                self.append(new)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete all rows matching `keys_df`, whose keys must be unique."""
        with self.revision():
            key_count, matched_files = self._matches(keys_df)
            if matched_files:
                self._rewrite(matched_files, keys_df, key_count, self.empty())

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        with self.revision():
            key_count, matched_files = self._matches(keys_df)
            if matched_files:
                self._rewrite(matched_files, keys_df, key_count, df)
            elif key_count:
                self._insert(df)

    def compact(self, min_files: int = 2, small_bytes: int | None = None) -> None:
        """Compact the small files in each partition that has at least `min_files` of them.

        The data and all other files are unchanged. By default, a file is small if it costs more to
        open than to read. No version is published if there is nothing to compact.
        """
        if self._crowded(min_files, small_bytes):
            with self.revision():
                small_files = self._crowded(min_files, small_bytes)
                df = self._arranged(self._read_files(small_files), shuffle=False)
                self._write(
                    df.hint("rebalance", *self._folders), instead_of=small_files
                )

    def _insert(self, df: DataFrame) -> None:
        self.append(df, len(self.partitions_of(df)) if self.spec.partitioning else None)

    def _crowded(self, min_files: int, small_bytes: int | None) -> list[str]:
        size_limit = small_bytes or storage.get_open_cost_bytes(self.spark)
        small_files = defaultdict(list)
        for path, size in self.files().items():
            if size < size_limit:
                small_files[self._label(path)].append(path)
        return [
            path
            for paths in small_files.values()
            if len(paths) >= max(min_files, 2)
            for path in paths
        ]

    def _matches(self, keys_df: DataFrame) -> tuple[int, dict[str, int]]:
        """Check that the keys are unique; return their count and the files containing any of them."""
        files = self.files()

        def find_matched_files() -> dict[str, int]:
            if not files:
                return {}
            file_col = F.col("_metadata.file_path").alias("_file")
            existing_df = self._read_files(files).select(*keys_df.columns, file_col)
            paths_df = (
                lookup_join(existing_df, keys_df, keys_df.columns, "left_semi")
                .select("_file")
                .distinct()
            )
            matched_file_keys = {
                _file_key(unquote(uri)) for (uri,) in paths_df.collect()
            }
            if unknown := matched_file_keys - set(map(_file_key, files)):
                raise RuntimeError(
                    f"Cannot tell which files of {self.path} these are: {unknown}"
                )
            return {
                path: size
                for path, size in files.items()
                if _file_key(path) in matched_file_keys
            }

        count_keys = merge.require_unique_keys(keys_df, keys_df.columns).count
        return tuple(run_concurrently(self.spark, count_keys, find_matched_files))

    def _rewrite(
        self,
        matched_files: Mapping[str, int],
        keys_df: DataFrame,
        count: int,
        source_df: DataFrame,
    ) -> None:
        """Rewrite `matched_files`, replacing the rows that match `keys_df` with `source_df`."""
        size_limit = storage.get_open_cost_bytes(self.spark)
        small_files = {
            path for path, size in matched_files.items() if size < size_limit
        }
        scans = self._read_files(small_files), self._read_files(
            matched_files.keys() - small_files
        )
        partitions = len(set(map(self._label, matched_files)))
        is_small_merge = (
            count <= _SMALL_MERGE_KEYS
            and sum(matched_files.values()) <= _SMALL_MERGE_BYTES
        )
        merged_df = self._merged(
            *scans, keys_df, count, source_df, partitions, is_small_merge
        )
        self._write(merged_df, instead_of=matched_files)

    def _write(
        self, prepared_df: DataFrame, instead_of: Iterable[str] = ()
    ) -> dict[str, int]:
        draft = self._draft
        # If another writer has committed, a directory that appears unused may contain its files.
        self.versions.require_newest(draft.base.number)
        folder = self.versions.free_folder(draft.base.needed | draft.written)
        storage.with_static_overwrite(self._writer(prepared_df)).save(
            f"{self._root}/{folder}"
        )
        new_files = storage.list_data_files(self.spark, self._root, folder)
        storage.record_written_files(self._paths(new_files))
        draft.written.update(new_files)
        self._take_out(instead_of)
        draft.files.update(new_files)
        return new_files

    def _take_out(self, files: Iterable[str]) -> None:
        for path in files:
            del self._draft.files[path]

    def _publish(self, draft: _PendingRevision, files_in_use: Iterable[str]) -> None:
        spec = self.spec
        files = draft.files
        number = draft.base.number + 1
        retained_files = sorted(path for path in files_in_use if path not in files)
        format_args = spec.format.name, spec.format.read_options
        held_until = draft.base.holds_after(files, self._reader_grace)
        self.versions.publish(
            Version(
                number, files, retained_files, spec.columns, *format_args, held_until
            )
        )
        new_bytes = sum(files.get(path, 0) for path in draft.written)
        total_bytes = sum(files.values())
        log.info(
            "%s, version %d: %d of %d bytes are new",
            spec.name,
            number,
            new_bytes,
            total_bytes,
        )

    def _with_partition_column(self, columns: Columns) -> DataFrame:
        data_folder = self.versions.data_folder
        files_by_base = defaultdict(list)
        for path in self.files():
            files_by_base[
                data_folder if path.startswith(data_folder) else self.spec.name
            ].append(path)
        scans = [
            self._load(self._paths(files), columns, basePath=f"{self._root}/{base}")
            for base, files in files_by_base.items()
        ]
        return reduce(DataFrame.union, scans or [empty_dataframe(self.spark, columns)])

    def _read_files(self, files: Collection[str]) -> DataFrame:
        if not files:
            return self.empty()
        # Reuse the last scan: consecutive merge steps read the same files, and Spark looks up each one.
        (cached_paths, scan_df), paths = self._last_scan, self._paths(files)
        if paths != cached_paths:
            self._last_scan = paths, (scan_df := self._load(paths))
        return scan_df

    def _paths(self, files: Iterable[str]) -> list[str]:
        return [f"{self._root}/{path}" for path in sorted(files)]

    def _label(self, path: str) -> str:
        return path.split("/")[-2].partition("=")[2] if self.spec.partitioning else ""


def _file_key(path: str) -> tuple[str, ...]:
    """Identify a file by its parent directory and name. Spark's file names are unique per write."""
    return tuple(path.split("/")[-2:])


def _get_table_lock(path: str) -> threading.RLock:
    with _table_locks_guard:
        return _table_locks.setdefault(path, threading.RLock())
