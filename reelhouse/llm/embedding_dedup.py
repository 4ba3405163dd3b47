"""Embedding deduplication using LSH, exact cosine similarity and connected components.

Each LSH table hashes a vector to the signs of its random hyperplane projections (Charikar, 2002).
Large buckets are split into blocks, and each pair of blocks forms a *tile* that can be processed
independently. Tiles are first prefiltered using a *sketch* of 128 additional sign bits per vector.
Full vectors are joined in for exact comparison only where a similar sketch was found.

Dense clusters are identified as cliques up front (see `cores`). Their vectors go into separate
blocks, which are compared with the bucket's other blocks but not with each other.

A larger corpus needs more tables, and each table shuffles one row per vector. Tables are therefore
processed in batches called *waves*, so only one wave's shuffle files exist at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelhouse.llm.batches import to_list_array, run_starts
from reelhouse.llm.cores import find_core_links
from reelhouse.llm.links import (
    STAR_EDGE_SCHEMA,
    find_components,
    sum_link_counts,
    build_star_edges,
)
from reelhouse.operators.joins import lookup_join, semi_join
from reelhouse.session import eager_shuffle_cleanup
from reelhouse.sources.storage import Scratch, materialize, staged

SKETCH_BITS = 128

_BUCKET = ["dimension", "table", "bucket"]
_TILE = ["table", "bucket", "low_block", "high_block"]
# Number of elements in the largest array that a task processes at once.
_WORKING_SET = 1 << 20


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for `tables` LSH tables of `bits` bits each, and for the sketch.

    Two sketches are similar if their Hamming distance is at most `sketch_slack`.
    """

    bits: int
    tables: int
    sketch_slack: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss: float, seed: int
    ) -> "Hyperplanes":
        """Choose LSH parameters that give a few vectors per bucket and a false negative rate of at
        most `miss` for pairs whose cosine similarity equals `threshold`."""
        bits = max(num_vectors.bit_length() - 2, 1)
        flip_prob = math.acos(threshold) / math.pi
        tables = math.ceil(
            math.log(0.99 * miss) / math.log1p(-((1 - flip_prob) ** bits))
        )
        hamming_pmf = [
            math.comb(SKETCH_BITS, k)
            * flip_prob**k
            * (1 - flip_prob) ** (SKETCH_BITS - k)
            for k in range(SKETCH_BITS + 1)
        ]
        return cls(
            bits,
            tables,
            int(np.searchsorted(np.cumsum(hamming_pmf), 1 - 0.01 * miss)),
            seed,
        )

    def waves(self, size: int) -> list[range]:
        """Split the table indices into batches of at most `size`."""
        return [
            range(self.tables)[start : start + size]
            for start in range(0, self.tables, size)
        ]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each row of `vectors` in each table."""
        signs = self._signs(vectors, self.tables * self.bits, family=0)
        bit_weights = 1 << np.arange(self.bits)
        return np.concatenate(
            [chunk.reshape(-1, self.tables, self.bits) @ bit_weights for chunk in signs]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sketch of each row of `vectors`, packed into bytes."""
        return np.packbits(
            np.concatenate([*self._signs(vectors, SKETCH_BITS, family=1)]), axis=1
        )

    def _signs(
        self, vectors: np.ndarray, count: int, family: int
    ) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([self.seed, family])
        planes = rng.standard_normal((vectors.shape[1], count))
        chunks = np.array_split(vectors, len(vectors) * count // _WORKING_SET + 1)
        return (chunk @ planes > 0 for chunk in chunks)


def near_duplicates(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.95,
    miss: float = 1e-4,
    block: int = 512,
    wave_tables: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine similarity is at least `threshold`.

    Returns one row per id: `vec_id`, `n_links` (number of directly linked vectors), `component_id`
    (smallest id in the connected component) and `kept` (whether `vec_id` equals `component_id`).

    Similarity is verified in double precision, so there are no false positives. The false negative
    rate is `miss` at the threshold and much lower for more similar pairs. `block` and `wave_tables`
    limit memory and disk usage without affecting the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not compared. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest valid vector. Other columns are ignored, and empty input produces
    empty output.
    """
    if not (0 < threshold < 1 and 0 < miss < 1):
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1"
        )
    if min(block, wave_tables) < 1:
        raise ValueError(
            "A block needs at least one vector, and a wave at least one table"
        )
    spark = vectors_df.sparkSession
    with eager_shuffle_cleanup(spark), Scratch(spark, "embedding-dedup") as scratch:
        with staged(_fingerprint_vectors(vectors_df)) as fingerprinted_df:
            members_df = scratch.keep(fingerprinted_df.drop("vector"))
            distinct_df = scratch.keep(_merged(fingerprinted_df))
        num_vectors = distinct_df.count()
        planes = Hyperplanes.sized_for(num_vectors, threshold, miss, seed)
        waves = planes.waves(wave_tables)
        with staged(_compute_lsh_signatures(distinct_df, planes)) as signatures_df:
            core_links_df = find_core_links(
                signatures_df, distinct_df, threshold, scratch
            )
            with_core_df = signatures_df.join(
                core_links_df.select("id", F.col("root").alias("core")), "id", "left"
            )
            tile_dfs = [
                _find_candidate_tile_rows(
                    with_core_df, num_vectors, wave, planes, block, scratch
                )
                for wave in waves
            ]
        candidates_df = scratch.keep(
            semi_join(distinct_df, reduce(DataFrame.union, tile_dfs), ["id"])
        )
        link_dfs = [
            scratch.keep(_verified(df, candidates_df, planes, threshold))
            for df in tile_dfs
        ]
        all_links_df = reduce(DataFrame.union, link_dfs, core_links_df)

        id_mapping_df = lookup_join(
            members_df, distinct_df.drop("vector"), ["fingerprint"]
        )
        components_df = find_components(all_links_df).join(
            sum_link_counts(all_links_df), "id"
        )
        component_id = F.coalesce("component_id", "id", "vec_id")
        return materialize(
            lookup_join(id_mapping_df, components_df, ["id"]).select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )


def _fingerprint_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return each id's valid `vector` (or null) and a 128-bit `fingerprint` for deduplication."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    hashes = [F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high")]
    return (
        vectors_df.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(valid_vector).alias("vector"))
        .withColumn("fingerprint", F.struct(*hashes))
    )


def _merged(fingerprinted_df: DataFrame) -> DataFrame:
    """Deduplicate vectors by fingerprint, keeping the smallest `id` and the number of `copies`."""
    return (
        fingerprinted_df.where(F.col("vector").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )


def _compute_lsh_signatures(distinct_df: DataFrame, planes: Hyperplanes) -> DataFrame:
    @F.arrow_udf("struct<buckets: array<long>, sketch: binary>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        buckets = np.empty((len(vectors), planes.tables), np.int64)
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            matrix = _to_scaled_matrix(vectors.filter(mask))
            buckets[mask], sketches[mask] = planes.buckets(matrix), planes.sketches(
                matrix
            )
        columns = to_list_array(buckets.ravel(), [planes.tables] * len(vectors)), [
            *map(bytes, sketches)
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "sketch"])

    dimension = F.size("vector").alias("dimension")
    return distinct_df.withColumn("signs", hash_vectors("vector")).select(
        "id", dimension, "signs.*"
    )


def _find_candidate_tile_rows(
    signatures_df: DataFrame,
    count: int,
    wave: range,
    planes: Hyperplanes,
    block: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per (vector, tile) in `wave` where the tile has another similar sketch.

    `count` is the number of vectors in `signatures_df`.
    """
    buckets = F.slice("buckets", wave.start + 1, len(wave))
    bucketed_df = (
        signatures_df.select("*", F.posexplode(buckets).alias("table", "bucket"))
        .withColumn("table", F.col("table") + wave.start)
        .drop("buckets")
    )
    oversized_df = scratch.keep(_crowded(bucketed_df, block))
    core_blocks = F.zeroifnull("core_blocks")
    rest_blocks = F.coalesce("rest_blocks", F.lit(1))
    in_main_core = F.col("core") == F.col("main_core")
    id_hash = F.xxhash64("id")
    block_id = F.when(
        in_main_core, rest_blocks + F.pmod(id_hash, core_blocks)
    ).otherwise(F.pmod(id_hash, rest_blocks))
    num_paired_blocks = F.when(in_main_core, rest_blocks).otherwise(
        rest_blocks + core_blocks
    )
    tile_rows_df = (
        lookup_join(bucketed_df, oversized_df, _BUCKET)
        .where(rest_blocks > 0)
        .withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select("id", "core", "dimension", "block", *_TILE, "sketch")
    )
    output_schema = tile_rows_df.drop("sketch").schema
    min_cosine = 1 - (2 * planes.sketch_slack + 1) / SKETCH_BITS

    def filter_by_sketch(rows: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(rows["sketch"].to_numpy()), np.uint8)
        signs = np.unpackbits(sketches).reshape(-1, SKETCH_BITS) - np.float32(0.5)
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_similar_pairs(rows, signs, min_cosine):
            is_candidate[left] = is_candidate[right] = True
        return rows.select(output_schema.names).filter(is_candidate)

    num_block_replicas = _collect_sum(
        oversized_df, "rest_blocks * (rest_blocks + 2 * core_blocks)"
    )
    estimated_rows = count * len(wave) + num_block_replicas * block
    return scratch.keep(
        _bundle_tiles(tile_rows_df, estimated_rows * SKETCH_BITS).applyInArrow(
            filter_by_sketch, output_schema
        )
    )


def _crowded(bucketed_df: DataFrame, block: int) -> DataFrame:
    """Find oversized buckets, which hold more than `block` vectors.

    Returns each bucket's most frequent core (`main_core`) and the number of blocks needed for that
    core's vectors (`core_blocks`) and for the remaining vectors (`rest_blocks`).
    """
    core_count = F.when(F.col("core").isNotNull(), F.col("count"))
    total = F.sum("count")
    main_core_count = F.zeroifnull(F.max(core_count))
    return (
        bucketed_df.groupBy(*_BUCKET, "core")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            total.alias("total"),
            F.max_by("core", core_count).alias("main_core"),
            F.ceil(main_core_count / block).alias("core_blocks"),
            F.ceil((total - main_core_count) / block).alias("rest_blocks"),
        )
        .where(F.col("total") > block)
        .drop("total")
    )


def _verified(
    tile_rows_df: DataFrame,
    distinct_df: DataFrame,
    planes: Hyperplanes,
    threshold: float,
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return `links.STAR_EDGE_SCHEMA` rows."""

    def verify(rows: pa.Table) -> pa.Table:
        ids, first_indices, inverse, _ = np.unique_all(rows["id"].to_numpy())
        vectors = _to_scaled_matrix(rows["vector"].combine_chunks())
        tables = rows["table"].to_numpy()
        copies = rows["copies"].to_numpy()[first_indices]
        buckets = planes.buckets(vectors[first_indices])
        return pa.concat_tables(
            build_star_edges(
                ids,
                copies,
                *_deduplicate_candidate_pairs(
                    inverse[left], inverse[right], tables[left], buckets
                ),
            )
            for left, right in _iter_similar_pairs(rows, vectors, threshold)
        )

    with_vectors_df = lookup_join(
        tile_rows_df, distinct_df.drop("fingerprint"), ["id"], "inner"
    )
    return _bundle_tiles(
        with_vectors_df, _collect_sum(tile_rows_df, "dimension")
    ).applyInArrow(verify, STAR_EDGE_SCHEMA)


def _collect_sum(df: DataFrame, expression: str) -> int:
    return df.agg(F.zeroifnull(F.sum(F.expr(expression)))).first()[0]


def _bundle_tiles(tile_rows_df: DataFrame, total_elements: int) -> GroupedData:
    """Group tiles into bundles sized for `_WORKING_SET`.

    Most tiles are too small to be worth sending to Python individually.
    """
    num_partitions = int(
        tile_rows_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bundle_id = F.pmod(
        F.xxhash64(*_TILE),
        F.lit(max(total_elements // _WORKING_SET, 2 * num_partitions)),
    )
    return tile_rows_df.withColumn("bundle", bundle_id).groupBy("dimension", "bundle")


def _iter_similar_pairs(
    rows: pa.Table, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose cosine similarity is at least `threshold`.

    Rows are compared only within a tile, and pairs from the same core are skipped.
    """
    cores = pc.coalesce(rows["core"], rows["id"]).to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    for low, high in _iter_tile_blocks(rows):
        cosines = (
            vectors[low]
            @ vectors[high].mT
            / (norms[low][:, :, None] * norms[high][:, None])
        )
        is_match = (cosines >= threshold) & (
            cores[low][:, :, None] != cores[high][:, None]
        )
        tile, low_pos, high_pos = np.nonzero(
            np.triu(is_match, 1) if low is high else is_match
        )
        yield low[tile, low_pos], high[tile, high_pos]


def _iter_tile_blocks(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shape tiles as the row indices of their low and high blocks.

    When a block is paired with itself, both values are the same array object.
    """
    keys = [rows[name].to_numpy() for name in _TILE]
    is_high = (rows["block"].to_numpy() == keys[3]).astype(np.int64)
    order = np.lexsort([is_high, *keys])
    starts = run_starts(*(key[order] for key in keys))
    sizes = np.diff(starts, append=len(rows))
    is_diagonal = (keys[2] == keys[3])[order[starts]]
    splits = np.where(is_diagonal, -1, sizes - np.add.reduceat(is_high[order], starts))
    for size in np.unique(sizes):
        group_starts = starts[sizes == size]
        group_splits = splits[sizes == size]
        for split in np.unique(group_splits):
            row_indices = order[
                group_starts[group_splits == split, None] + np.arange(size)
            ]
            num_batches = min(
                row_indices.size * size // _WORKING_SET + 1, len(row_indices)
            )
            for tiles in np.array_split(row_indices, num_batches):
                yield (
                    (tiles, tiles)
                    if split < 0
                    else (tiles[:, :split], tiles[:, split:])
                )


def _deduplicate_candidate_pairs(
    left: np.ndarray, right: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share a bucket in an earlier table, so each link is counted once."""
    for table in range(tables.max(initial=0)):
        is_new = (tables <= table) | (buckets[left, table] != buckets[right, table])
        left = left[is_new]
        right = right[is_new]
        tables = tables[is_new]
    return left, right


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix.

    Each row is scaled by a power of two so that squaring its values cannot overflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
