"""Build a prefix trie of conversations to measure savings from prefix caching or tree packing.

Texts are hashed map-side, and each conversation becomes a path of turn digests. Sampled splitters
range-partition the paths, and the trie of the splitters, the *skeleton*, is broadcast to every task.
Each sorted shard fully computes its nodes outside the skeleton (see `trie_shards`). For skeleton
nodes, such as the root or a system prompt shared by a third of all conversations, the shards'
partial counts are summed.

No task has to hold an entire long conversation: its path is split into *levels* of `span` turns.
Each level begins with a *stem*, a digest of all earlier turns that identifies its parent node.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.llm.corpus import join_narrow
from reelhouse.llm.expressions import text_or_empty
from reelhouse.llm.trie_shards import (
    DIGEST_BYTES,
    SHARD_NODES_SCHEMA,
    Skeleton,
    build_shard_nodes,
)
from reelhouse.operators.ordered import with_running_values
from reelhouse.sources.storage import Scratch

# Together with `span`, this bounds the skeleton's size. At the limit, shards get larger instead.
MAX_SHARDS = 1 << 15

_SAMPLES_PER_SHARD = 16
# Bucket size for running totals over turns and levels.
_SECTION_SIZE = 4_096
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART_KEYS = ["conv_id", "level"]


def build(
    turns: DataFrame, conversations: DataFrame | None = None, **options
) -> DataFrame:
    """Build the trie from `turns` (conv_id, turn, role, text). See `build_steps` and `nodes`."""
    return nodes(build_steps(turns), conversations, **options)


def build_steps(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `digest` of role and text, and text `bytes`.

    Turns are ordered by `turn`, nulls first, with role and text as tiebreakers; only the texts of
    tied turns are shuffled. Duplicate rows count as separate turns. A null role or text is treated
    as empty, and texts are never truncated. Rows with a null conv_id are dropped, and other columns
    are ignored.
    """
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role, text).dropna(
        subset="conv_id"
    )
    ties = rows.groupBy("conv_id", "turn").count().where("count > 1")
    hashed = join_narrow(rows, ties, ["conv_id", "turn"], "left").select(
        "conv_id",
        "turn",
        F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias("tie"),
        _digest(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias(
            "digest"
        ),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    bucket = F.coalesce(F.floor(F.col("turn") / _SECTION_SIZE), F.lit(-(2**63)))
    sort_key = F.struct("turn", "tie")
    totals = {"earlier": F.lit(1)}
    numbered = with_running_values(hashed, ["conv_id"], sort_key, bucket, totals=totals)
    return numbered.select(
        "conv_id", (F.col("earlier") + 1).alias("depth"), "digest", "bytes"
    )


def nodes(
    turn_steps: DataFrame,
    conversations: DataFrame | None = None,
    *,
    span: int = 64,
    shard_steps: int = 500_000,
) -> DataFrame:
    """Return one row per distinct turn prefix in `turn_steps`, including the root (empty prefix).

    Each conversation's `depth` must be contiguous from 1, as in the output of `build_steps`.
    A node's members are the conversations that start with its prefix. Those in `conversations`
    (conv_id) are members of the root even if they have no turns. Each row has:

    - `conv_id`, the smallest member id, which together with `depth` identifies the node;
    - `parent_conv_id` (null for the root), `n_convs` (member count) and `n_children`;
    - `n_leaves`, the number of leaves in its subtree, which includes the node itself;
    - `saved_tokens`, the sum of text bytes * (member count - 1) over that subtree;
    - `ends_sha256`, a hash of the ascending, comma-joined ids of the members that end at the node.

    The result does not depend on `span` or `shard_steps`, the target number of turns per task. With
    no conversations there is no root. Turns with equal 128-bit digests are assumed to be equal.
    """
    if min(span, shard_steps) < 1:
        raise ValueError("A level and a shard need at least one turn")
    spark = turn_steps.sparkSession
    metrics = Observation()
    if conversations is not None:
        conv_ids = conversations.select(F.col("conv_id").cast("long")).dropna()
        turn_steps = turn_steps.unionByName(conv_ids, allowMissingColumns=True)

    with Scratch(spark, "trie-paths") as scratch:
        path_length = F.size("sizes")
        totals = F.zeroifnull(F.sum(path_length + 1)).alias("steps"), F.count_if(
            path_length == span
        )
        levels = scratch.keep(
            _split_into_levels(turn_steps, span).observe(metrics, *totals)
        )
        total_steps, num_full_levels = metrics.get.values()
        builder = _TrieBuilder(Scratch(spark, "trie"), span, shard_steps)
        paths = _with_stem(
            levels.where("level = 0"), F.lit(bytes(DIGEST_BYTES)), F.lit(0)
        )
        if num_full_levels:
            lower_paths = scratch.keep(_build_lower_paths(levels, span))
            lower_nodes = builder.nodes(
                lower_paths, lower_paths.agg(F.sum(path_length)).first()[0]
            )
            paths = scratch.keep(
                _with_subtrees(paths.union(lower_paths), lower_nodes, span)
            )
        trie_nodes = builder.nodes(paths, total_steps)

    depth = (F.col("level") * span + F.col("step")).alias("depth")
    ends_hash = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias(
        "ends_sha256"
    )
    trie_nodes = (
        _merge_boundary_nodes(trie_nodes, span) if num_full_levels else trie_nodes
    )
    return trie_nodes.select(
        "conv_id", depth, "parent_conv_id", *_COUNT_COLUMNS, ends_hash
    )


@dataclass(frozen=True)
class _TrieBuilder:
    scratch: Scratch
    span: int
    shard_steps: int

    def nodes(self, paths: DataFrame, total: int) -> DataFrame:
        """Build the fully aggregated trie nodes for `paths`, which have about `total` steps."""
        spark, span = paths.sparkSession, self.span
        skeleton = self._skeleton(paths, total)
        skeleton_bc = spark.sparkContext.broadcast(tuple(skeleton))

        @F.arrow_udf("int")
        def assign_shards(paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
            return Skeleton(*skeleton_bc.value).shards_of(paths, conv_ids)

        def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shard := list(batches):
                shard_nodes = build_shard_nodes(
                    pa.Table.from_batches(shard), Skeleton(*skeleton_bc.value), span
                )
                yield from shard_nodes.to_batches(1 << 16)

        shard_nodes = self.scratch.keep(
            paths.withColumn("shard", assign_shards("path", "conv_id"))
            .repartitionById(len(skeleton.splitters) + 1, "shard")
            .mapInArrow(build_shard, SHARD_NODES_SCHEMA)
        )
        merged = self.scratch.keep(
            _merge_partial_nodes(shard_nodes.where(F.col("node").isNotNull()))
        )
        parents = F.broadcast(
            merged.select("node", "conv_id").toDF("parent_node", "smallest")
        )
        return (
            merged.union(
                shard_nodes.where(F.col("node").isNull()).select(*merged.columns)
            )
            .join(parents, "parent_node", "left")
            .withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id"))
        )

    def _skeleton(self, paths: DataFrame, total: int) -> Skeleton:
        """Pick evenly spaced splitters from a sorted sample of paths, weighted by step count."""
        shuffle_partitions = int(
            paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = min(
            max(math.ceil(total / self.shard_steps), shuffle_partitions), MAX_SHARDS
        )
        probability = F.size("sizes") * (
            _SAMPLES_PER_SHARD * num_shards / max(total, 1)
        )
        sample = paths.where(
            F.pmod(F.xxhash64(*_PART_KEYS), F.lit(2**53)) < probability * 2**53
        )
        splitters = (
            sample.select("path", "conv_id")
            .orderBy("path", "conv_id")
            .where(
                F.monotonically_increasing_id() % _SAMPLES_PER_SHARD
                == _SAMPLES_PER_SHARD // 2
            )
        )
        return Skeleton.of(
            (bytes(path), id_) for path, id_ in splitters.take(2 * num_shards)
        )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the shards' partial aggregates into one row per skeleton node."""

    def hash_ending_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ends"])
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, ending_ids) in enumerate(node_rows):
                hasher.update(b"," if index else b"")
                hasher.update(ending_ids.as_buffer())
            yield pa.record_batch({"node": [node], "ends_sha256": [hasher.hexdigest()]})

    # SHA-256 digests cannot be merged, so a node's ids stream through one task in shard order.
    digests = (
        partial_nodes.select("node", "shard", "ends")
        .dropna()
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .mapInArrow(hash_ending_ids, "node long, ends_sha256 string")
    )
    return (
        partial_nodes.groupBy("node", "parent_node", "level", "step", "bytes")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
        .join(digests, "node", "left")
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )


def _split_into_levels(turn_steps: DataFrame, span: int) -> DataFrame:
    """Group turns by conversation and `level` into a `path` of up to `span` digests and `sizes`."""
    step = F.when(F.col("depth").isNotNull(), F.struct("depth", "digest", "bytes"))
    path = F.aggregate(
        "steps.digest", F.lit(b""), lambda path, digest: F.concat(path, digest)
    )
    level = F.zeroifnull(F.expr(f"(depth - 1) div {span:d}")).alias("level")
    return (
        turn_steps.groupBy("conv_id", level)
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .select(*_PART_KEYS, path.alias("path"), F.col("steps.bytes").alias("sizes"))
    )


def _with_stem(levels: DataFrame, stem: Column, stem_size: Column) -> DataFrame:
    return levels.select(
        *_PART_KEYS,
        F.concat(stem, F.coalesce("path", F.lit(b""))).alias("path"),
        F.concat(F.array(stem_size.cast("long")), F.coalesce("sizes", F.array())).alias(
            "sizes"
        ),
        *[
            F.lit(0).cast("long").alias(name)
            for name in ("leaves_below", "saved_below")
        ],
    )


def _build_lower_paths(levels: DataFrame, span: int) -> DataFrame:
    """Build the path after each full level, which is just a stem if the conversation ends there."""
    level = F.col("level")
    full_levels = levels.where(F.size("sizes") == span)
    # Prefix sums over the two halves of each level's digest avoid a sequential conversation scan.
    level_hash = F.sha2(F.concat(level.cast("string").cast("binary"), "path"), 256)
    halves = {
        name: F.conv(F.substring(level_hash, start, 16), 16, 10).cast("decimal(20, 0)")
        for name, start in (("low", 1), ("high", 17))
    }
    last_size = F.get("sizes", span - 1).alias("size")
    hashed = full_levels.withColumns(halves).select(*_PART_KEYS, *halves, last_size)
    stems = _with_running_totals(hashed, level, list(halves)).withColumn(
        "level", level + 1
    )
    stem = _digest(F.concat_ws(":", *halves))
    return _with_stem(
        stems.join(levels.where(level > 0), _PART_KEYS, "left"), stem, F.col("size")
    )


def _with_subtrees(paths: DataFrame, lower_nodes: DataFrame, span: int) -> DataFrame:
    """Add deeper levels' totals to each path, counting a node only for its smallest member id."""
    stats = {
        "leaves_below": (F.col("n_children") == 0).cast("long"),
        "saved_below": (F.col("n_convs") - 1) * F.col("bytes"),
    }
    level_totals = (
        lower_nodes.where(F.col("step") < span)
        .withColumns(stats)
        .select(*_PART_KEYS, *stats)
        .union(paths.where("level > 0").select(*_PART_KEYS, *stats))
        .groupBy(*_PART_KEYS)
        .agg(*[F.sum(name).alias(name) for name in stats])
    )
    level = F.col("level")
    totals = _with_running_totals(level_totals, -level, list(stats)).withColumn(
        "level", level - 1
    )
    return paths.drop(*stats).join(totals, _PART_KEYS, "left").fillna(0, list(stats))


def _merge_boundary_nodes(trie_nodes: DataFrame, span: int) -> DataFrame:
    """Deduplicate nodes on level boundaries, which appear in both adjacent levels.

    The parent comes from the upper level's row and all other columns from the lower level's row.
    """
    upper_nodes = trie_nodes.where(F.col("step") == span)
    parents = upper_nodes.select("conv_id", F.col("level") + 1, "parent_conv_id").toDF(
        *_PART_KEYS, "parent"
    )
    is_stem = (F.col("step") == 0) & (F.col("level") > 0)
    stems = (
        trie_nodes.where(is_stem)
        .join(parents, _PART_KEYS)
        .withColumn("parent_conv_id", F.col("parent"))
    )
    return trie_nodes.where(~is_stem & (F.col("step") < span)).union(
        stems.select(*trie_nodes.columns)
    )


def _with_running_totals(
    df: DataFrame, sort_key: Column, columns: list[str]
) -> DataFrame:
    """Replace `columns` with inclusive running totals per conversation, ordered by `sort_key`."""
    totals = {f"earlier_{name}": F.col(name) for name in columns}
    summed = with_running_values(
        df, ["conv_id"], sort_key, F.floor(sort_key / _SECTION_SIZE), totals=totals
    )
    inclusive_totals = {
        name: F.col(name) + F.col(f"earlier_{name}") for name in columns
    }
    return summed.withColumns(inclusive_totals).drop(*totals)


def _digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(2 * DIGEST_BYTES)))
