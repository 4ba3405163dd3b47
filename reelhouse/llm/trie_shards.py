"""Build the skeleton trie of splitter paths and the trie nodes for each shard of sorted paths.

A path is a sequence of digests, one per step. Splitters range-partition the sorted (path, conv_id)
pairs into shards. A node's members are contiguous in that order, so a node spanning two shards is
a prefix of a splitter between them. All other nodes can be finalized within their shard.
"""

import hashlib
import os
from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.batches import (
    to_list_array,
    run_offsets,
    run_ids,
    positions_in_runs,
    utf8_bytes,
)

DIGEST_BYTES = 16
# `node` and `parent_node` are skeleton node ids, or null outside the skeleton. A row with a `node`
# is a partial aggregate for its `shard`, and lists the ids of members that end at the node in
# `ends` instead of hashing them.
SHARD_NODES_SCHEMA = """
    shard int, node long, parent_node long, level long, step long, bytes long, conv_id long,
    parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends string, ends_sha256 string"""


class Skeleton(NamedTuple):
    """Sorted (path, conv_id) `splitters` and the ids of the trie `nodes` along each splitter path.

    Splitter k is the first pair of shard k + 1.
    """

    splitters: list[tuple[bytes, int]]
    nodes: list[np.ndarray]

    @classmethod
    def of(cls, splitters: Iterable[tuple[bytes, int]]) -> "Skeleton":
        splitters, nodes = sorted(splitters), []
        prev_path = b""
        path_nodes = np.arange(0)
        n_nodes = 0
        for path, _ in splitters:
            n_shared = _common_prefix_steps(prev_path, path)
            n_new = len(path) // DIGEST_BYTES - n_shared
            path_nodes = np.append(path_nodes[:n_shared], n_nodes + np.arange(n_new))
            nodes.append(path_nodes)
            prev_path, n_nodes = path, n_nodes + n_new
        return cls(splitters, nodes)

    def shards_of(self, paths: pa.Array, ids: pa.Array) -> pa.Array:
        """Return the shard index of each (path, conv_id) pair."""
        pairs = zip(paths.to_pylist(), ids.to_pylist())
        return pa.array(
            [bisect_right(self.splitters, pair) for pair in pairs], pa.int32()
        )

    def opening(self, shard: int) -> np.ndarray:
        """Return the node ids along the shard's first path, or an empty array for shard 0."""
        return self.nodes[shard - 1] if shard else np.arange(0)

    def continuing(self, shard: int, last_path: bytes) -> np.ndarray:
        """Return the ids of nodes on the shard's last path that extend into the next shard."""
        if shard == len(self.splitters):
            return np.arange(0)
        return self.nodes[shard][
            : _common_prefix_steps(last_path, self.splitters[shard][0])
        ]


def build_shard_nodes(
    paths: pa.Table, skeleton: Skeleton, cutoff_step: int
) -> pa.Table:
    """Build the `SHARD_NODES_SCHEMA` rows for one shard. `paths` must not be empty.

    A skeleton node's counts are additive across shards, because only the last shard containing its
    members counts the node itself. That shard also sees a child if one exists, since paths ending
    at a node sort before those that extend it. A node at `cutoff_step` represents a truncated
    subtree, whose totals come from the `leaves_below` and `saved_below` columns.
    """
    paths = paths.sort_by(
        [("path", "ascending"), ("conv_id", "ascending")]
    ).combine_chunks()
    shard = paths["shard"][0].as_py()
    ids = paths["conv_id"].to_numpy()
    lengths = pc.list_value_length(paths["sizes"]).to_numpy()
    rows = run_ids(lengths)
    steps = positions_in_runs(lengths)
    offsets = run_offsets(lengths)
    is_first_visit, step_nodes = _walk(paths["path"].chunk(0), lengths)
    first_visits = np.flatnonzero(is_first_visit)
    terminal_nodes = step_nodes[offsets[1:] - 1]
    n_nodes = len(first_visits)
    is_root = steps[first_visits] == 0
    parents = step_nodes[first_visits - 1]

    def reduce_by_node(
        operation: np.ufunc, initial: int, nodes: np.ndarray, values
    ) -> np.ndarray:
        result = np.full(n_nodes, initial)
        operation.at(result, nodes, values)
        return result

    opening_ids = skeleton.opening(shard)
    continuing_ids = skeleton.continuing(shard, paths["path"][-1].as_py())
    continuing_nodes = step_nodes[offsets[-2] :][: len(continuing_ids)]
    skeleton_ids = np.full(n_nodes, -1)
    is_counted = np.ones(n_nodes, np.int64)
    (
        skeleton_ids[: len(opening_ids)],
        skeleton_ids[continuing_nodes],
        is_counted[continuing_nodes],
    ) = (opening_ids, continuing_ids, 0)

    # Nodes are numbered depth-first, so a subtree ends at the terminal node of its last member.
    subtree_ends = reduce_by_node(np.maximum, 0, step_nodes, terminal_nodes[rows]) + 1

    def sum_subtrees(node_values: np.ndarray, totals_column: str) -> np.ndarray:
        truncated_totals = reduce_by_node(
            np.add, 0, terminal_nodes, paths[totals_column].to_numpy()
        )
        prefix_sums = run_offsets(
            np.where(steps[first_visits] == cutoff_step, truncated_totals, node_values)
        )
        return prefix_sums[subtree_ends] - prefix_sums[:-1]

    member_counts = np.bincount(step_nodes)
    sizes = pc.list_flatten(paths["sizes"]).to_numpy()[first_visits]
    min_conv_ids = reduce_by_node(np.minimum, ids.max(), step_nodes, ids[rows])
    is_leaf = subtree_ends == np.arange(n_nodes) + 1
    ends = _join_id_groups(ids, np.bincount(terminal_nodes, minlength=n_nodes))
    finalized_ends = (
        pc.if_else(skeleton_ids < 0, ends, None).cast(pa.binary()).to_pylist()
    )
    return pa.table(
        {
            "shard": np.full(n_nodes, shard, np.int32),
            "node": pa.array(skeleton_ids, mask=skeleton_ids < 0),
            "parent_node": pa.array(
                skeleton_ids[parents], mask=is_root | (skeleton_ids[parents] < 0)
            ),
            "level": paths["level"].take(rows[first_visits]),
            "step": steps[first_visits],
            "bytes": sizes,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "n_convs": member_counts,
            "n_children": reduce_by_node(
                np.add, 0, parents[~is_root], is_counted[~is_root]
            ),
            "n_leaves": sum_subtrees(is_counted * is_leaf, "leaves_below"),
            "saved_tokens": sum_subtrees(
                (member_counts - is_counted) * sizes, "saved_below"
            ),
            "ends": pc.if_else(skeleton_ids < 0, None, ends),
            "ends_sha256": pa.array(
                [text and hashlib.sha256(text).hexdigest() for text in finalized_ends],
                pa.string(),
            ),
        }
    )


def _walk(paths: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a first-visit flag and the trie node index for each step of the sorted paths.

    A step visits a new node once its path has diverged from the previous path. Otherwise it visits
    the same node as the previous path did at that step.
    """
    digests = utf8_bytes(paths)[0].view(np.uint64).reshape(-1, DIGEST_BYTES // 8)
    steps = positions_in_runs(lengths)
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    is_mismatch = (steps >= prev_lengths) | (
        digests != digests[np.arange(len(steps)) - prev_lengths]
    ).any(axis=1)
    mismatch_counts = run_offsets(is_mismatch)
    is_first_visit = mismatch_counts[1:] > np.repeat(
        mismatch_counts[run_offsets(lengths)[:-1]], lengths
    )

    step_order = np.argsort(steps, kind="stable")
    step_nodes = np.empty(len(steps), np.int64)
    new_nodes = np.cumsum(is_first_visit)[step_order][is_first_visit[step_order]] - 1
    step_nodes[step_order] = new_nodes[np.cumsum(is_first_visit[step_order]) - 1]
    return is_first_visit, step_nodes


def _join_id_groups(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join consecutive groups of `counts` ids with commas, returning null for empty groups."""
    id_groups = to_list_array(pa.array(ids).cast(pa.string()), counts)
    return pc.if_else(counts > 0, pc.binary_join(id_groups, ","), None)


def _common_prefix_steps(left: bytes, right: bytes) -> int:
    return len(os.path.commonprefix([left, right])) // DIGEST_BYTES
