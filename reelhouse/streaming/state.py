"""Table-backed keyed state for streams, with an amortized write cost proportional to batch size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.lake import Lake
from reelhouse.sources.schemas import Columns, conform_to_schema
from reelhouse.sources.tables import Partitioning, TableSpec
from reelhouse.sources.versioned_tables import VersionedTable

_COMPACTED, _RECENT = "compacted", "recent"
# Compact when recent files outnumber compacted files by more than this, regardless of their size.
_COMPACTION_FILE_THRESHOLD = 500


@dataclass(frozen=True)
class StateTable:
    """A merge-on-read state table: batches are appended, and rows are combined at read time.

    `combine` reduces rows to one per key. It must be commutative, associative and idempotent,
    which also makes it safe to add the same batch twice.
    """

    name: str
    columns: Columns
    combine: Callable[[DataFrame], DataFrame]

    @property
    def spec(self) -> TableSpec:
        """The table spec, with one partition for compacted rows and one for recent rows."""
        partitioning = Partitioning("rows", "age", kind="string")
        return TableSpec(
            self.name, {**self.columns, "age": "string"}, partitioning, versioned=True
        )

    def table(self, lake: Lake) -> VersionedTable:
        return lake.table(self.spec)

    def read(self, lake: Lake) -> DataFrame:
        """Return the current state: one row per key, reflecting all batches added so far.

        The DataFrame is a snapshot that stays valid while the stream runs, until the second
        compaction after this call.
        """
        return self._combined(self.table(lake).read_or_empty())

    def add(self, lake: Lake, df: DataFrame) -> None:
        """Append a batch or seed data, and compact once recent data exceeds compacted data in size.

        The table has at least doubled by then, so compaction has a constant amortized cost per row.
        The append is atomic for readers.
        """
        table = self.table(lake)
        age = _RECENT if table.files() else _COMPACTED
        table.append(self._combined(df).withColumn("age", F.lit(age)))
        compacted_sizes, recent_sizes = (
            table.files([partition]).values() for partition in (_COMPACTED, _RECENT)
        )
        if (
            sum(recent_sizes) > sum(compacted_sizes)
            or len(recent_sizes) > len(compacted_sizes) + _COMPACTION_FILE_THRESHOLD
        ):
            self.compact(lake)

    def compact(self, lake: Lake) -> None:
        """Rewrite the table as one row per key. Superseded files stay until the next compaction."""
        with self.table(lake).revision() as table:
            state_df = self._combined(table.read_or_empty())
            table.replace(state_df.withColumn("age", F.lit(_COMPACTED)), shuffle=False)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(conform_to_schema(df, self.columns)).select(*self.columns)
