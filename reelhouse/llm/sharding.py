"""Uniform random shuffle into shards of exact sizes, using a single exchange of the rows.

Each input partition is a *sender*. Each shard is split into *cells*, output partitions sized for
one task. A hypergeometric matrix gives the row count for each (sender, cell) pair. Senders permute
and distribute their rows accordingly, and each cell permutes the rows it receives, so all global
orderings are equally likely. No step partitions by a data key, so there is no key skew.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import run_starts
from reelhouse.llm.hypergeometric import CommunicationMatrix
from reelhouse.sources import storage

# Partitions with more than 2 ** 20 rows are split into multiple senders to bound task memory.
_SENDER_BITS = 20
_MAX_CELL_ROWS = 1 << 22
# The staged input, the shuffle files and the output shards all occupy disk at the same time.
_COMPRESSION = "zstd"


def shuffle(
    df: DataFrame,
    num_shards: int = 8,
    *,
    seed: int = 0,
    cell_bytes: int = 256 << 20,
    scratch: storage.Scratch | None = None,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. The result is deterministic
    for the same partitions, settings and `seed`. The input is first staged in shared storage, so
    retried tasks produce the same assignments even if the input is nondeterministic. Each cell gets
    about `cell_bytes` of staged data. The staged data and the result remain valid for the lifetime
    of `scratch` (which must be empty) if given, or of the application otherwise.

    Values are never inspected, so nulls, empty or long texts and duplicates need no special care.
    Existing `shard` and `slot` columns are replaced, others kept. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    spark, df = df.sparkSession, df.drop("shard", "slot")
    payload_cols = [f"carried_{i}" for i in range(len(df.columns))]
    scratch = scratch or storage.Scratch(spark, "sharding")
    # The upper bits of this id hold the partition id, and the lower bits the row's index within it.
    indexed_df = df.toDF(*payload_cols).withColumn(
        "origin", F.monotonically_increasing_id()
    )
    staged_df = scratch.keep(indexed_df, _COMPRESSION)

    sender = F.shiftright("origin", _SENDER_BITS).alias("sender")
    senders = staged_df.groupBy(sender).count().toArrow().sort_by("sender")
    sender_counts = senders["count"].to_numpy()
    num_cells = max(
        storage.size(spark, scratch.path) // cell_bytes + 1,
        int(sender_counts.sum()) // _MAX_CELL_ROWS + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    cell_counts = cell_sizes(
        int(sender_counts.sum()), num_shards, -(-num_cells // num_shards)
    )
    marginals = spark.sparkContext.broadcast(
        (senders["sender"].to_numpy(), sender_counts, cell_counts.ravel())
    )

    cell_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "origin"), "origin"
    )
    first_slot = (F.col("cell") % cell_counts.shape[1]).cast("long") * int(
        cell_counts[0, 0]
    )
    shard = F.expr(f"cell div {cell_counts.shape[1]:d}").cast("int")
    return (
        staged_df.withColumn("cell", _destination_cell(marginals, seed))
        .repartitionById(cell_counts.size, "cell")
        .select(*payload_cols, shard, first_slot + F.row_number().over(cell_window) - 1)
        .toDF(*df.columns, "shard", "slot")
    )


def write(df: DataFrame, folder: str, num_shards: int = 8, **options) -> DataFrame:
    """Shuffle `df` and write it as Parquet, partitioned by `shard`, to the new directory `folder`.

    Reading a shard's files in filename order yields its rows in slot order.
    Returns a DataFrame backed by the written files.
    """
    spark = df.sparkSession
    with storage.Scratch(spark, "sharding") as scratch:
        shuffled_df = shuffle(df, num_shards, scratch=scratch, **options)
        sorted_df = shuffled_df.sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").parquet(folder, compression=_COMPRESSION)
    return spark.read.schema(shuffled_df.schema).parquet(folder)


def cell_sizes(total: int, num_shards: int, cells_per_shard: int) -> np.ndarray:
    """Return row counts by (shard, cell). Only a shard's trailing cells can be below capacity."""
    shard_sizes = total // num_shards + (np.arange(num_shards) < total % num_shards)
    capacity = -(-shard_sizes[0] // cells_per_shard)
    return np.clip(
        shard_sizes[:, None] - capacity * np.arange(cells_per_shard), 0, capacity
    )


def _destination_cell(marginals: Broadcast, seed: int) -> Column:
    """Return each row's destination cell. Only the `origin` column is serialized to Python."""

    @F.arrow_udf("int")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sender_ids, sender_counts, cell_counts = marginals.value
        get_destinations = lru_cache(1)(
            CommunicationMatrix(sender_counts, cell_counts, seed).destinations
        )
        for batch in batches:
            row_senders, row_indices = np.divmod(batch.to_numpy(), 1 << _SENDER_BITS)
            starts = run_starts(row_senders)
            runs = zip(
                np.searchsorted(sender_ids, row_senders[starts]),
                np.split(row_indices, starts[1:]),
            )
            yield pa.array(
                np.concatenate(
                    [get_destinations(int(sender))[indices] for sender, indices in runs]
                )
            )

    return assign_cells("origin")
