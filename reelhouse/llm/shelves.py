"""Tiled pairwise comparison of token groups that avoids shuffling both groups for every pair.

Groups that need to be compared are packed into size-bounded bins (the `shelf` columns). All pairs
between two bins form a *tile*, which is processed by a single task. Each group is therefore
shuffled once per bin it is compared against, regardless of how many candidates that bin holds.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.links import STAR_EDGE_SCHEMA
from reelhouse.llm.token_groups import Group
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch

# Approximate limits on groups, sets and bytes per bin. A single oversized group may exceed them.
SHELF_GROUPS = 128
SHELF_SETS = 8_192
SHELF_BYTES = 8 << 20

TILE = ["first_shelf", "second_shelf"]


def assign_tiles(pairs: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per `TILE` and `group_id`, listing its higher-id `partners` in that tile.

    Each of the distinct `pairs` (low, high) of `groups` (group_id, group) maps to exactly one tile.
    """
    bins = scratch.keep(_assign_bins(scratch.keep(_find_hubs(pairs, groups))))
    for side in ("low", "high"):
        pairs = lookup_join(pairs, bins.toDF(side, f"{side}_shelf"), [side], "inner")
    endpoints = pairs.select(
        F.least("low_shelf", "high_shelf").alias("first_shelf"),
        F.greatest("low_shelf", "high_shelf").alias("second_shelf"),
        F.explode(F.array("low", "high")).alias("group_id"),
        "high",
    )
    partners = F.collect_list(F.nullif("high", "group_id")).alias("partners")
    return endpoints.groupBy(*TILE, "group_id").agg(partners)


def links(assignments: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Compare the pairs from `assign_tiles` and return the matches as `STAR_EDGE_SCHEMA` rows."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        groups_by_id = dict(
            zip(tile["group_id"].to_pylist(), map(Group.of_value, tile["group"]))
        )
        edges = (
            group.links_to(groups_by_id[partner_id], percent)
            for group, partner_ids in zip(
                groups_by_id.values(), tile["partners"].to_pylist()
            )
            for partner_id in partner_ids
        )
        return pa.concat_tables(edges).combine_chunks()

    # Tiles are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled_groups = lookup_join(assignments, groups, ["group_id"], "inner").repartition(
        num_partitions, *TILE
    )
    return tiled_groups.groupBy(*TILE).applyInArrow(compare_tile, STAR_EDGE_SCHEMA)


def _find_hubs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group's `hub` (lowest id of itself and its partners) and `fill` (bin usage)."""
    num_sets = F.size("group.ids")
    size_bytes = F.size("group.tokens") * (8 + num_sets / 8)
    fill_ratio = F.greatest(
        F.lit(1 / SHELF_GROUPS), num_sets / SHELF_SETS, size_bytes / SHELF_BYTES
    )
    return (
        pairs.select("low", F.explode(F.array("low", "high")).alias("group_id"))
        .groupBy("group_id")
        .agg(F.min("low").alias("hub"))
        .join(
            groups.select("group_id", fill_ratio.cast("decimal(18, 9)").alias("fill")),
            "group_id",
        )
    )


def _assign_bins(hubs: DataFrame) -> DataFrame:
    """Return (group_id, shelf), hashing groups whose hubs share a hub into the same set of bins."""
    clustered = lookup_join(
        hubs, hubs.select("group_id", "hub").toDF("hub", "family"), ["hub"], "inner"
    )
    bin_counts = clustered.groupBy("family").agg(
        F.ceil(F.sum("fill")).cast("long").alias("parts")
    )
    bin_id = F.xxhash64("family", F.pmod(F.xxhash64("group_id"), "parts"))
    return lookup_join(clustered, bin_counts, ["family"], "inner").select(
        "group_id", bin_id.alias("shelf")
    )
