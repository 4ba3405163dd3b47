"""Reduce near-duplicate links to star edges per task, then merge them into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import find_connected_components

# One row per linked node, with the smallest id in its task-local component and its link count.
STAR_EDGE_SCHEMA = "id long, root long, links long"


def build_star_edges(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the links between indices `left` and `right` of `ids` to `STAR_EDGE_SCHEMA` rows.

    A clique of n nodes is emitted as n rows instead of n**2 pairs. A link to a node counts once for
    each of that node's `copies`.
    """
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = ids[order][_find_component_roots(len(ids), ranks[left], ranks[right])][
        ranks
    ]
    return pa.table(
        {"id": ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def find_components(star_edges: DataFrame) -> DataFrame:
    """Return (`id`, `component_id`) per node, where `component_id` is the smallest reachable id."""
    return find_connected_components(star_edges, "id", "root").select(
        "id", F.col("group_id").alias("component_id")
    )


def sum_link_counts(star_edges: DataFrame) -> DataFrame:
    """Sum `links` per `id`. Assumes that `star_edges` reports each link only once."""
    return star_edges.groupBy("id").agg(F.sum("links").alias("links"))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
