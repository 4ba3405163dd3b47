"""Mine hard negatives for contrastive training: other-label rows scoring just below a positive.

Vectors are quantized to integers, so scores and ties are exact, and each is stored with its one-bit
code (see `bit_codes`). A search returns the top rows within a score range, or *band*. The codes
bound each row's score. The rows with the most promising estimates are scored first to raise the
band's lower limit, then rows whose bounds fall outside the band are pruned. Pruning is lossless.

The index is hash-partitioned by id into blocks, so neither a common label nor duplicate vectors
cause skew. Anchors are replicated to all blocks in batches (*waves*) of bounded size, and each
block returns only its local top-k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.llm.batches import iter_bounded_slices, to_list_array
from reelhouse.llm.bit_codes import Codes, QuantizedQuery, probes
from reelhouse.operators.history import latest_per_key, top_n_per_key
from reelhouse.session import eager_shuffle_cleanup
from reelhouse.sources.storage import Scratch

# Upper bound on scores and quantized vector norms, so that they fit in 64-bit integers.
_OVERFLOW_LIMIT = 2**62
# Number of candidates per requested result that are shortlisted by estimate and scored first.
_TRIALS_PER_RESULT = 8
_MAX_BATCH_ELEMENTS = 1 << 20
_ENTRY_SCHEMA = (
    "id long, label string, is_anchor boolean, dimension int, vector array<long>"
)
_CODE_SCHEMA = "bits array<long>, norm double, alignment double"
_MATCH_COLUMNS = ["anchor_id", "positive_id", "positive_score", "id", "score"]


class AnchorSearch:
    """Top-k search for one anchor over the ascending `rows` of a block's `vectors` and `codes`."""

    def __init__(
        self,
        vectors: np.ndarray,
        codes: Codes,
        rows: np.ndarray,
        anchor: np.ndarray,
        query: QuantizedQuery,
    ):
        self._vectors = vectors
        self._rows = rows
        self._anchor = anchor
        self._intervals = codes.take(rows).intervals(query)
        self._scores = np.zeros(len(rows), np.int64)
        self.scored = np.zeros(len(rows), bool)

    def best(self, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows scoring from `low` to `high` inclusive, and their scores.

        Results are sorted by descending score, with ties broken by row order.
        """
        estimate, lower, upper = self._intervals
        candidates = np.flatnonzero((upper >= low) & (lower <= high))
        if len(candidates) > (num_trials := _TRIALS_PER_RESULT * k):
            distances = np.abs(estimate[candidates] - min(high, estimate.max()))
            shortlist = np.sort(
                candidates[np.argpartition(distances, num_trials)[:num_trials]]
            )
            if len(ranked := self._ranked(shortlist, low, high)) >= k:
                low = self._scores[ranked[k - 1]]
                candidates = candidates[upper[candidates] >= low]
        ranked = self._ranked(candidates, low, high)[:k]
        return self._rows[ranked], self._scores[ranked]

    def _ranked(self, candidates: np.ndarray, low: int, high: int) -> np.ndarray:
        unscored = candidates[~self.scored[candidates]]
        unscored_vectors = self._vectors.take(self._rows[unscored], axis=0)
        self._scores[unscored] = np.einsum("ij,j->i", unscored_vectors, self._anchor)
        self.scored[unscored] = True
        scores = self._scores[candidates]
        in_band = (scores >= low) & (scores <= high)
        return candidates[in_band][np.argsort(-scores[in_band], kind="stable")]


@dataclass(frozen=True)
class _Index:
    """Materialized `entries` with their bit codes, searched in `blocks` hash partitions."""

    entries: DataFrame
    blocks: int
    seed: int

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return `_MATCH_COLUMNS` and `rank` for the top `k` entries per anchor and band."""
        seed = self.seed
        block_id = F.pmod(F.xxhash64("id"), F.lit(self.blocks)).cast("int")
        sides = (
            self.entries.withColumn("block", block_id),
            anchors.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
            ),
        )
        # Both sides share lineage, so Spark needs fresh column aliases to disambiguate them.
        grouped_entries, grouped_anchors = (
            side.toDF(*side.columns)
            .repartitionById(self.blocks, "block")
            .groupBy("block", "dimension")
            for side in sides
        )
        matches = grouped_entries.cogroup(grouped_anchors).applyInArrow(
            lambda block, anchors: _matches(block, anchors, same_label, k, seed),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        order = [F.desc("score"), F.col("id")]
        return top_n_per_key(matches, ["anchor_id", "positive_id"], order, k, "rank")


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    seed: int = 0,
    block_numbers: int = 1 << 21,
    wave_anchors: int = 4_096,
) -> DataFrame:
    """Mine hard negatives from `vectors` (vec_id, embedding, label) for rows matching `is_anchor`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its inner product with
    the anchor. Rows rank by descending score, then ascending id. An anchor's positives are the top
    `positives` other rows with its label. For each positive, the result has the top `negatives`
    rows with other labels whose score is within `band`, as a percentage of the positive's score:
    `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score`, `negative_score`.
    The result is exact regardless of the rotation `seed` and the block and wave sizes.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Two
    vectors are compared only if they have the same dimension and the product of their norms is
    below 2**62. Duplicate vectors remain separate rows; duplicate ids are resolved by keeping the
    greatest (vector, label). Other columns are ignored, and empty input gives an empty result.
    """
    if min(positives, negatives, block_numbers, wave_anchors) < 1:
        raise ValueError("Counts and sizes must be at least 1")
    if not 0 <= band[0] <= band[1] <= 200:
        raise ValueError("The band must be a range of percentages between 0 and 200")
    spark = vectors.sparkSession
    observation = Observation()
    output_path = Scratch(spark, "hard-negatives").path
    with eager_shuffle_cleanup(spark), Scratch(spark, "code-index") as scratch:
        metrics = F.zeroifnull(F.sum("dimension")).alias("numbers"), F.count_if(
            "is_anchor"
        )
        entries = scratch.keep(
            _with_bit_codes(_quantize_entries(vectors, is_anchor, scale), seed).observe(
                observation, *metrics
            )
        )
        num_elements, num_anchors = observation.get.values()
        num_blocks = max(
            math.ceil(num_elements / block_numbers),
            spark.sparkContext.defaultParallelism,
        )
        index = _Index(entries, num_blocks, seed)
        num_waves = max(math.ceil(num_anchors / wave_anchors), 1)
        for wave in range(num_waves):
            anchors = entries.where(
                F.col("is_anchor") & (F.pmod(F.hash("id"), F.lit(num_waves)) == wave)
            )
            triplets = _mine_triplets(
                index, anchors.drop(*Codes._fields), positives, negatives, band
            )
            triplets.write.parquet(f"{output_path}/wave-{wave}")
    return spark.read.schema(triplets.schema).parquet(
        output_path, recursiveFileLookup=True
    )


def _mine_triplets(
    index: _Index,
    anchors: DataFrame,
    num_positives: int,
    num_negatives: int,
    band: tuple[int, int],
) -> DataFrame:
    def build_band(
        low: Column, high: Column, positive_id: Column, score: Column
    ) -> Column:
        fields = {
            "positive_id": positive_id,
            "positive_score": score,
            "low": low,
            "high": high,
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    full_range = F.array(
        build_band(*map(F.lit, (-_OVERFLOW_LIMIT, _OVERFLOW_LIMIT, 0, 0)))
    )
    low, high = (
        F.col("score").cast("decimal(19, 0)") * percent / 100 for percent in band
    )
    negative_band = build_band(F.ceil(low), F.floor(high), F.col("id"), F.col("score"))
    bands = (
        index.best(anchors.withColumn("bands", full_range), True, num_positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(negative_band))
        .toDF("id", "bands")
    )
    return index.best(anchors.join(bands, "id"), False, num_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantize_entries(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one `_ENTRY_SCHEMA` row per valid id. The norm check also drops nulls and NaNs."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    norm = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x))
    valid_entries = vectors.where(norm < _OVERFLOW_LIMIT).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string"),
        is_anchor.alias("is_anchor"),
        F.size("embedding").alias("dimension"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return latest_per_key(
        valid_entries.dropna(subset=["id", "label"]), ["id"], ["vector", "label"]
    )


def _with_bit_codes(entries: DataFrame, seed: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for rows in iter_bounded_slices(dimensions, _MAX_BATCH_ELEMENTS):
                for dimension in np.unique(dimensions[rows]):
                    chunk = batch[rows].filter(dimensions[rows] == dimension)
                    bits, norm, alignment = Codes.of(_to_matrix(chunk["vector"]), seed)
                    packed_bits = to_list_array(
                        bits.view(np.int64).ravel(), np.full(len(chunk), bits.shape[1])
                    )
                    columns = [*chunk.columns, packed_bits, norm, alignment]
                    yield pa.record_batch(
                        columns, [*chunk.column_names, *Codes._fields]
                    )

    return entries.mapInArrow(encode, f"{_ENTRY_SCHEMA}, {_CODE_SCHEMA}")


def _matches(
    block: pa.Table, anchors: pa.Table, same_label: bool, k: int, seed: int
) -> pa.Table:
    """Return the block's top `k` entries per anchor and band, as `_MATCH_COLUMNS`."""
    results = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(block) and len(anchors):
        block = block.sort_by("id")
        ids, norm, alignment = (
            block[name].to_numpy() for name in ("id", "norm", "alignment")
        )
        vectors, bits = (
            _to_matrix(block[name].combine_chunks()) for name in ("vector", "bits")
        )
        codes = Codes(bits.view(np.uint64), norm, alignment)
        all_labels = pa.concat_arrays(
            [*block["label"].chunks, *anchors["label"].chunks]
        )
        labels, anchor_labels = np.split(
            all_labels.dictionary_encode().indices.to_numpy(), [len(block)]
        )
        anchor_vectors = _to_matrix(anchors["vector"].combine_chunks())
        requests = anchors.select(["id", "bands"]).to_pylist()
        for request, label, anchor, query in zip(
            requests, anchor_labels, anchor_vectors, probes(anchor_vectors, seed)
        ):
            comparable = (ids != request["id"]) & (norm * query.norm < _OVERFLOW_LIMIT)
            rows = np.flatnonzero(comparable & ((labels == label) == same_label))
            search = AnchorSearch(vectors, codes, rows, anchor, query)
            for band in request["bands"]:
                top_rows, scores = search.best(band["low"], band["high"], k)
                pair_fields = (
                    [request["id"]],
                    [band["positive_id"]],
                    [band["positive_score"]],
                )
                results.append(
                    np.vstack(
                        [
                            np.repeat(pair_fields, len(top_rows), axis=1),
                            ids[top_rows],
                            scores,
                        ]
                    )
                )
    return pa.table(list(np.hstack(results)), names=_MATCH_COLUMNS)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))
