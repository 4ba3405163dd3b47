"""Table versions, stored as manifests that list the table's data files.

Data files are immutable. A writer adds files under `<table>/_files`, then publishes the next
manifest, `<table>/_versions/<number>.json`, with a single rename. Readers use the highest-numbered
manifest, so changes are atomic and no recovery step is needed.
"""

import itertools
import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from time import time

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import storage
from reelhouse.sources.schemas import Columns, to_ddl, empty_dataframe

# Number of manifests to retain, since a reader may be about to open one that was just superseded.
_LISTS_KEPT = 10


@dataclass(frozen=True)
class Version:
    """A manifest of a table's `files` (root-relative path to size in bytes) and read settings.

    The `spared` files were removed by the last revision but are retained for active readers. Files
    in `held_until` are retained across any number of revisions until their expiry in epoch seconds.
    """

    number: int
    files: Mapping[str, int]
    spared: Sequence[str] = ()
    columns: Columns = field(default_factory=dict)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    held_until: Mapping[str, float] = field(default_factory=dict)

    @property
    def needed(self) -> set[str]:
        """The current and retained files, which must not be moved or deleted."""
        return {*self.files, *self.spared, *self.held_until}

    def holds_after(
        self, files: Collection[str], grace_period: timedelta
    ) -> dict[str, float]:
        """Compute `held_until` for the next version, assuming it is published now with `files`.

        Newly removed files are retained for `grace_period`. Existing expiry times are unchanged.
        """
        now = time()
        new_expiries = dict.fromkeys(
            self.files.keys() - set(files), now + grace_period.total_seconds()
        )
        return {
            path: expiry
            for path, expiry in {**self.held_until, **new_expiries}.items()
            if expiry > now
        }


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version of the table while this one was changing it."""


class VersionStore:
    """Manages the manifests and data files of the table `name` under a storage `root`."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._root = root
        self._name = name
        # A table delivered as a single file has no directory of its own, so use a sibling one.
        table_dir = f"{name}.d" if storage.is_file(spark, f"{root}/{name}") else name
        self._lists = f"{root}/{table_dir}/_versions"
        self.data_folder = f"{table_dir}/_files"

    def newest(self) -> Version:
        """Return the latest version, or the table directory's files as version 0 if there is none."""
        if number := self._newest_number():
            return Version(
                **json.loads(storage.read_text(self._spark, self._list(number)))
            )
        return Version(0, storage.list_data_files(self._spark, self._root, self._name))

    def require_newest(self, number: int) -> None:
        """Raise `ConcurrentWriteError` unless `number` is the latest version number."""
        if (latest := self._newest_number()) != number:
            raise ConcurrentWriteError(
                f"{self._name} went from version {number} to {latest} meanwhile"
            )

    def publish(self, version: Version) -> None:
        """Commit `version`. Its number must be one greater than the current version's."""
        self.require_newest(version.number - 1)
        storage.create_text_atomically(
            self._spark, self._list(version.number), json.dumps(asdict(version))
        )
        storage.remove_own(self._spark, [self._list(version.number - _LISTS_KEPT)])

    def free_folder(self, referenced_files: Iterable[str]) -> str:
        """Return the lowest-numbered write directory that contains none of `referenced_files`.

        Repeated full overwrites therefore rotate through three directories, unless a reader grace
        period retains files for longer. After a failed write, the next one reuses its directory.
        """
        prefix = f"{self.data_folder}/write="
        used_names = {
            path.removeprefix(prefix).partition("/")[0] for path in referenced_files
        }
        return prefix + next(
            name for name in map(str, itertools.count()) if name not in used_names
        )

    def unused_files(self) -> dict[str, int]:
        """Return unreferenced data files and their sizes in bytes. Do not call during a write."""
        all_files = storage.list_data_files(self._spark, self._root, self._name)
        all_files |= storage.list_data_files(self._spark, self._root, self.data_folder)
        referenced_files = self.newest().needed
        return {
            path: size
            for path, size in all_files.items()
            if path not in referenced_files
        }

    def _newest_number(self) -> int:
        names = (
            name.removesuffix(".json")
            for name in storage.list_children(self._spark, self._lists)
        )
        return max(map(int, filter(str.isdigit, names)), default=0)

    def _list(self, number: int) -> str:
        return f"{self._lists}/{number:012d}.json"


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current snapshot of a versioned table without needing its spec.

    The DataFrame stays valid across any number of appends, the next revision (overwrite, merge or
    compaction), and any further revisions within the writer's `reader_grace`. After that, reads may
    fail, but they never mix rows from different versions.
    """
    version = VersionStore(spark, root, name).newest()
    if not version.number:
        raise FileNotFoundError(f"No version of {name} has been published under {root}")
    if not version.files:
        return empty_dataframe(spark, version.columns)
    paths = [f"{root}/{path}" for path in version.files]
    return spark.read.load(
        paths, version.format, to_ddl(version.columns), **version.options
    )
