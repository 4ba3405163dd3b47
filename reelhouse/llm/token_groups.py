"""A group of similar token sets, stored as their union and a token membership bit matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.batches import to_list_array, run_ids
from reelhouse.llm.links import build_star_edges

GROUP_SCHEMA = "ids array<long>, copies array<long>, sizes array<long>, tokens array<long>, matrix binary"
# Matrix rows unpacked per batch. Counts within a batch are exact in float32.
_TOKEN_BATCH_SIZE = 8_192


class Group(NamedTuple):
    """Member `ids`, duplicate counts (`copies`) and set `sizes`, with the sorted union of their
    `tokens` and a membership `matrix` that has one row per token and one bit per member.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of_members(cls, members: pa.Table) -> "Group":
        """Build a group from (id, copies, tokens) rows, deduplicating by id."""
        members = members.take(
            np.unique(members["id"].to_numpy(), return_index=True)[1]
        )
        sizes = pc.list_value_length(members["tokens"]).to_numpy().astype(np.int64)
        tokens, rows = np.unique(
            pc.list_flatten(members["tokens"]).to_numpy(), return_inverse=True
        )
        columns, bits = np.divmod(run_ids(sizes), 8)
        matrix = np.zeros((len(tokens), -(-len(sizes) // 8)), np.uint8)
        np.add.at(
            matrix.ravel(),
            rows * matrix.shape[1] + columns,
            (128 >> bits).astype(np.uint8),
        )
        return cls(
            members["id"].to_numpy(),
            members["copies"].to_numpy(),
            sizes,
            tokens,
            matrix,
        )

    @classmethod
    def of_value(cls, value: pa.StructScalar) -> "Group":
        """Deserialize a group from a `GROUP_SCHEMA` struct."""
        ids, copies, sizes, tokens = (
            value[name].values.to_numpy() for name in cls._fields[:-1]
        )
        matrix = np.frombuffer(value["matrix"].as_buffer(), np.uint8).reshape(
            len(tokens), -1
        )
        return cls(ids, copies, sizes, tokens, matrix)

    def as_row(self) -> pa.Table:
        """Serialize the group as a single `GROUP_SCHEMA` row."""
        list_columns = [to_list_array(values, [len(values)]) for values in self[:-1]]
        return pa.table([*list_columns, [self.matrix.tobytes()]], names=self._fields)

    def holders(self, rows: np.ndarray) -> np.ndarray:
        """Unpack the given matrix rows into one 0/1 flag per member."""
        return np.unpackbits(self.matrix[rows], axis=1, count=len(self.ids))

    def probes(
        self, group_counts: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids of members that may match other groups, the prefix tokens to probe with,
        and whether each of those tokens is in the indexing prefix of any member.

        `group_counts` is the number of groups containing each token. With all sets sorted by that
        count and then by token, the first common token of two similar sets lies in the probing
        prefix of both, because the threshold limits how many tokens can differ. In the smaller set
        it also lies in the shorter indexing prefix.
        """
        order = np.argsort(group_counts, kind="stable")
        membership = self.holders(order).T.astype(bool)
        is_shared = group_counts > 1
        is_candidate = np.zeros(len(self.ids), bool)
        in_probe_prefix, in_index_prefix = np.zeros((2, len(self.tokens)), bool)
        for member, slack in enumerate(self.sizes * (100 - threshold_pct)):
            rows = order[membership[member]][: slack // 100 + 1]
            is_candidate[member] = is_shared[rows].any()
            in_probe_prefix[rows] = in_index_prefix[
                rows[: slack // (100 + threshold_pct) + 1]
            ] = True
        return (
            self.ids[is_candidate],
            self.tokens[in_probe_prefix & is_shared],
            in_index_prefix[in_probe_prefix & is_shared],
        )

    def links_inside(self, threshold_pct: int) -> pa.Table:
        """Return similarity edges within the group as `links.STAR_EDGE_SCHEMA` rows."""
        shared_rows = np.flatnonzero(np.bitwise_count(self.matrix).sum(axis=1) > 1)
        left, right = _find_similar_pairs(
            self, shared_rows, self, shared_rows, threshold_pct
        )
        return build_star_edges(
            self.ids, self.copies, left[left < right], right[left < right]
        )

    def links_to(self, other: "Group", threshold_pct: int) -> pa.Table:
        """Return similarity edges between two groups as `links.STAR_EDGE_SCHEMA` rows."""
        _, self_rows, other_rows = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        left, right = _find_similar_pairs(
            self, self_rows, other, other_rows, threshold_pct
        )
        ids = np.append(self.ids, other.ids)
        copies = np.append(self.copies, other.copies)
        return build_star_edges(ids, copies, left, right + len(self.ids))


def _find_similar_pairs(
    left_group: Group,
    left_rows: np.ndarray,
    right_group: Group,
    right_rows: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return member index pairs meeting the Jaccard threshold, given the common tokens' rows."""
    left = _filter_by_overlap_bound(left_group, left_rows, threshold_pct)
    right = _filter_by_overlap_bound(right_group, right_rows, threshold_pct)
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    if intersection_sizes.size:
        for left_batch, right_batch in zip(
            _split_into_batches(left_rows), _split_into_batches(right_rows)
        ):
            left_matrix = left_group.holders(left_batch)[:, left].astype(np.float32)
            right_matrix = right_group.holders(right_batch)[:, right].astype(np.float32)
            intersection_sizes += (left_matrix.T @ right_matrix).astype(np.int64)
    union_sizes = (
        left_group.sizes[left, None] + right_group.sizes[right] - intersection_sizes
    )
    rows, columns = np.nonzero(100 * intersection_sizes >= threshold_pct * union_sizes)
    return left[rows], right[columns]


def _filter_by_overlap_bound(
    group: Group, rows: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return candidate members, using overlap with the other group's union as an upper bound."""
    overlap = sum(
        group.holders(batch).sum(axis=0, dtype=np.int64)
        for batch in _split_into_batches(rows)
    )
    return np.flatnonzero(100 * overlap >= threshold_pct * group.sizes)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _TOKEN_BATCH_SIZE]
        for start in range(0, len(rows), _TOKEN_BATCH_SIZE)
    ]
