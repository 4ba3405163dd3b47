"""Write and read token shards that store a corpus in training order.

A keyed Feistel permutation assigns every packed sequence a *slot*, its global position in the
shuffled order. Shard k stores the k-th range of slots as raw token IDs at a fixed stride, with no
header. A trainer can therefore read each file sequentially and still get a global shuffle, and it
can resume from any slot with a single seek.

The folder must be on a file system that pyarrow can access from every executor.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import to_list_array, run_offsets
from reelhouse.llm.feistel import Permutation
from reelhouse.llm.packing import Vocabulary, pack
from reelhouse.session import eager_shuffle_cleanup
from reelhouse.sources import storage

MANIFEST = "manifest.json"
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class Shards:
    """A folder of token shards, described by its manifest."""

    folder: str
    key: str
    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    padding_id: int

    @classmethod
    def open(cls, folder: str) -> "Shards":
        """Load a folder's manifest. It is written last, so incomplete output cannot be opened."""
        file_system, path = _resolve_filesystem(f"{folder}/{MANIFEST}")
        with file_system.open_input_stream(path) as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": folder})

    @property
    def count(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> Permutation:
        """The permutation that maps a sequence's index in packing order to its slot."""
        return Permutation(self.sequences, self.key)

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.bin"

    def slots(self, shard: int) -> range:
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]

    def blocks(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first slot, sequences) for each block from slot `start`, without using Spark."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        step = max(_READ_BYTES // self.stride, 1)
        while start < stop:
            shard, slot_offset = divmod(start, self.shard_sequences)
            end = min(self.slots(shard).stop, stop)
            file_system, path = _resolve_filesystem(self.path(shard))
            with file_system.open_input_file(path) as file:
                file.seek(slot_offset * self.stride)
                for slot in range(start, end, step):
                    count = min(step, end - slot)
                    ids = np.frombuffer(file.read(count * self.stride), self.dtype)
                    yield slot, ids.reshape(count, self.sequence_length)
            start = end

    def read(
        self, spark: SparkSession, start: int = 0, with_ids: bool = True
    ) -> DataFrame:
        """Read the sequences from slot `start` onward into a DataFrame, a few shards per task.

        Each row has `slot`, `shard`, `byte_offset`, `sequence_id` (its index in packing order),
        `n_tokens` (excluding padding), the `sha256` of its bytes and, if `with_ids`, its `ids`.
        """

        def to_record_batch(first_slot: int, block: np.ndarray) -> pa.RecordBatch:
            slots = first_slot + np.arange(len(block))
            columns = {
                "slot": slots,
                "shard": slots // self.shard_sequences,
                "byte_offset": slots % self.shard_sequences * self.stride,
                "sequence_id": self.permutation.backward(slots),
                "n_tokens": (block != self.padding_id).sum(axis=1),
                "sha256": [hashlib.sha256(ids).hexdigest() for ids in block],
            }
            if with_ids:
                lengths = np.full(len(block), self.sequence_length)
                columns["ids"] = to_list_array(block.ravel().astype(np.int32), lengths)
            return pa.record_batch(columns)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slots in map(self.slots, batch["id"].to_pylist()):
                    for first_slot, block in self.blocks(
                        max(slots.start, start), slots.stop
                    ):
                        yield to_record_batch(first_slot, block)

        schema = (
            "slot long, shard long, byte_offset long, sequence_id long, n_tokens long"
        )
        schema += ", sha256 string" + ", ids array<int>" * with_ids
        return spark.range(start // self.shard_sequences, self.count).mapInArrow(
            read_partition, schema
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    waves: int = 3,
) -> Shards:
    """Tokenize, pack and shuffle `docs` (doc_id, text) into `folder`, which must be new or empty.

    The same rows and `key` produce byte-identical output regardless of partitioning. Edge-case
    rows are handled as in `packing.pack`; input with no text produces a manifest and no shards.
    Shards are written in up to `waves` passes, so that shuffle files hold only one pass's tokens
    at a time.
    """
    spark = docs.sparkSession
    if storage.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    with eager_shuffle_cleanup(spark), storage.Scratch(spark, "sequences") as scratch:
        sequences_df = scratch.keep(
            pack(docs, vocabulary, sequence_length), compression="zstd"
        )
        # Safe to collect: at most `packing.MAX_LANES` rows.
        lane_counts = sequences_df.groupBy("lane").count().toArrow()
        lane_sizes = np.bincount(
            lane_counts["lane"].to_numpy(), lane_counts["count"].to_numpy()
        )
        lane_offsets = run_offsets(lane_sizes.astype(np.int64))
        shards = Shards(
            folder=storage.qualify_path(spark, folder),
            key=key,
            sequences=int(lane_offsets[-1]),
            sequence_length=sequence_length,
            shard_sequences=shard_sequences,
            dtype=vocabulary.dtype,
            end_id=vocabulary.end_id,
            padding_id=vocabulary.padding_id,
        )
        slotted_df = sequences_df.select(
            _shuffled_slot(shards.permutation, lane_offsets).alias("slot"), "tokens"
        )
        shards_per_wave = max(math.ceil(shards.count / waves), 1)
        for first_shard in range(0, shards.count, shards_per_wave):
            _write_shard_range(
                slotted_df,
                shards,
                range(shards.count)[first_shard : first_shard + shards_per_wave],
            )

    manifest = {
        name: value for name, value in asdict(shards).items() if name != "folder"
    }
    _publish(f"{shards.folder}/{MANIFEST}", [json.dumps(manifest, indent=2).encode()])
    return shards


def _shuffled_slot(permutation: Permutation, lane_offsets: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def slot(lanes: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            permutation.forward(lane_offsets[lanes.to_numpy()] + positions.to_numpy())
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it for both a filter and the output.
    return slot.asNondeterministic()("lane", "place")


def _write_shard_range(
    slotted_df: DataFrame, shards: Shards, shard_range: range
) -> None:
    """Write the given shards, one per partition, streaming rows to each file in slot order."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["slot"].to_pylist(), batch["tokens"])
        )
        for shard, shard_rows in groupby(
            rows, key=lambda row: row[0] // shards.shard_sequences
        ):
            aligned_rows = zip(shards.slots(shard), shard_rows, strict=True)
            _publish(
                shards.path(shard),
                (tokens.as_buffer() for _, (_, tokens) in aligned_rows),
            )
            yield pa.record_batch({"shard": [shard]})

    partition_id = F.expr(
        f"slot div {shards.shard_sequences:d} - {shard_range.start:d}"
    ).cast("int")
    written_count = (
        slotted_df.where(partition_id.between(0, len(shard_range) - 1))
        .repartitionById(len(shard_range), partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, "shard long")
        .count()
    )
    if written_count != len(shard_range):
        raise RuntimeError(
            f"Only {written_count} of {len(shard_range)} shards were written"
        )


def _publish(uri: str, parts: Iterator[bytes]) -> None:
    """Write to a hidden temp file and rename it, so a failed task leaves no partial shard."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for part in parts:
            file.write(part)
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
