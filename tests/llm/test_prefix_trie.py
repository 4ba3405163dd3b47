"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import prefix_trie
from reelhouse.llm.trie_shards import DIGEST_BYTES, Skeleton
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(
    rows: Iterable[tuple], empty_conv_ids: Iterable[int] = ()
) -> list[tuple]:
    conversations = defaultdict(list, {id_: [] for id_ in empty_conv_ids})
    ids_by_prefix = defaultdict(list)
    for id_, turn, role, text in rows:
        if id_ is not None:
            conversations[id_].append(
                ((turn is not None, turn), (role or "", text or ""))
            )
    for id_, turns in sorted(conversations.items()):
        messages = tuple(content for _, content in sorted(turns))
        for depth in range(len(messages) + 1):
            ids_by_prefix[messages[:depth]].append(id_)

    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += node not in child_counts
            saved_bytes[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )

    def build_node_row(node: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(id_) for id_ in ids if len(conversations[id_]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), child_counts[node], leaf_counts[node], saved_bytes[node]
        return (
            ids[0],
            len(node),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_node_row(*entry) for entry in ids_by_prefix.items())


def make_branching_conversations(count: int) -> list[tuple]:
    """Generate conversations: about a third identical, the rest diverging at random depths."""
    rng, rows = random.Random(count), []
    for id_ in rng.sample(range(-count, 10 * count), count):
        is_duplicate = rng.random() < 1 / 3
        for turn in range(4 if is_duplicate else rng.randint(1, 9)):
            text = (
                "olá" if is_duplicate else rng.choices(["olá", "no", ""], [8, 1, 1])[0]
            )
            rows.append((id_, 3 * turn, ["user", "assistant"][turn % 2], text))
    return rows


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_steps": 100}, {"span": 1}, {"span": 4, "shard_steps": 300}],
    ids=str,
)
def test_nodes_match_brute_force_regardless_of_span_and_sharding(spark, options):
    rows = make_branching_conversations(700)
    empty_conv_ids = range(10**12, 10**12 + 200)
    ids_df = spark.range(empty_conv_ids.start, empty_conv_ids.stop).toDF("conv_id")
    nodes_df = prefix_trie.build(make_df(spark, rows, TURNS_SCHEMA), ids_df, **options)
    assert sorted(nodes_df.collect()) == brute_force(rows, empty_conv_ids)


def test_long_conversations_split_into_levels_match_brute_force(spark):
    def make_conversation(id_: int, num_turns: int, diverge_at: int) -> list[tuple]:
        return [
            (id_, 50 * n, "user", "same" if n != diverge_at else "other")
            for n in range(num_turns)
        ]

    rows = [
        *make_conversation(4, 400, -1),
        *make_conversation(3, 400, 200),
        *make_conversation(2, 128, -1),
        *make_conversation(1, 300, 0),
    ]
    assert sorted(
        prefix_trie.build(make_df(spark, rows, TURNS_SCHEMA)).collect()
    ) == brute_force(rows)


def test_edge_case_rows_match_brute_force(spark):
    rows = [(id_, 0, "user", text) for id_, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (30, 1, "b", "z"),
        (30, None, None, None),
        (30, 1, "b", "é"),
        (30, 1, "b", "z"),
    ]
    rows += [(31, -(2**63), "", ""), (31, 5, "b", "z"), (31, 2**63 - 1, "b", "z")]
    rows += [(32, 0, "a:", "b"), (33, 0, "a", ":b"), (None, 0, "user", "word")]
    extra_columns = {
        name: F.lit(name)
        for name in ("count", "depth", "digest", "level", "path", "tie")
    }
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(extra_columns)
    assert sorted(prefix_trie.build(turns_df, turns_df).collect()) == brute_force(rows)


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    ids_df = make_df(spark, [(10,), (9,), (9,)], "conv_id long")
    assert prefix_trie.build(empty_df).collect() == []
    assert prefix_trie.build(empty_df, ids_df).collect() == brute_force([], [9, 10])


def test_splitters_share_prefix_nodes_and_shard_identical_paths_by_id():
    a, b, c = (letter * DIGEST_BYTES for letter in (b"a", b"b", b"c"))
    skeleton = Skeleton.of([(a + c, 0), (a + b, 7), (a + b, 3)])
    assert [nodes.tolist() for nodes in skeleton.nodes] == [[0, 1], [0, 1], [0, 2]]
    shards = skeleton.shards_of(pa.array([a + b] * 3 + [b]), pa.array([1, 3, 9, 0]))
    assert shards.to_pylist() == [0, 1, 2, 3]


def test_sample_data_matches_brute_force(spark, data_root):
    path = data_root / "sf0.1" / "conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert sorted(
        prefix_trie.build(spark.read.parquet(str(path))).collect()
    ) == brute_force(rows)
