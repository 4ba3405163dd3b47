"""Exact co-occurrence counts for item pairs in at least two groups, without a full self-join.

Generating all pairs of a group is quadratic in its size, and nearly all pairs of a very large
group occur nowhere else. So, as in Chiba and Nishizeki, "Arboricity and Subgraph Listing
Algorithms" (1985), each group-item edge is expanded from its lower-degree endpoint:

* An item whose frequency (number of groups) is at least its group's size is paired directly.
* Less frequent items are joined to their other groups instead. Only those that also co-occur in
  one of them are paired, and every such pair belongs to the result.

Nothing is capped or sampled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import materialize

_TILE_SIZE = 256


def count_cooccurrences(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """Count the `groups` per pair `item_a` < `item_b`, given distinct, non-null memberships."""
    edges = _with_sizes(
        memberships.select(F.col(group).alias("group"), F.col(item).alias("item"))
    )
    is_rare = F.col("reach") < F.col("length")
    overlaps = _find_group_overlaps(edges.where(is_rare), edges)

    # Pair groups with many near-duplicates directly, as their overlaps would repeat the same pairs.
    costs = overlaps.groupBy("group").agg(
        F.sum(F.col("length").cast("double")).alias("effort")
    )
    group_sizes = edges.groupBy("group").agg(F.max("length").alias("length"))
    near_duplicates = group_sizes.join(costs, "group").where(
        F.col("effort") > F.pow("length", 2)
    )
    near_duplicates = near_duplicates.select("group", F.lit(True).alias("copied"))

    is_anchor = ~is_rare | F.col("copied").isNotNull()
    direct = lookup_join(edges, near_duplicates, ["group"]).withColumn(
        "leads", is_anchor
    )
    indirect = lookup_join(
        overlaps, near_duplicates, ["group"], "left_anti"
    ).withColumn("leads", F.lit(True))
    return (
        _generate_pairs(direct, ["group"])
        .union(_generate_pairs(indirect, ["group", "other"]).distinct())
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("groups"))
        .where(F.col("groups") > 1)
    )


def _filter_repeated_keys(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Keep the rows whose key occurs more than once, and add the key's row count as `name`."""
    counts = df.groupBy(*keys).agg(F.count("*").alias(name)).where(F.col(name) > 1)
    return lookup_join(df, counts, keys, "inner")


def _with_sizes(edges: DataFrame) -> DataFrame:
    """Add item frequency (`reach`) and group size (`length`), pruning singletons of either."""
    return materialize(
        _filter_repeated_keys(
            _filter_repeated_keys(edges, ["item"], "reach"), ["group"], "length"
        )
    )


def _find_group_overlaps(rare_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the rare items shared by `group` and `other`, if their count (`length`) exceeds 1."""
    others = edges.select("item", F.col("group").alias("other"))
    shared = (
        rare_edges.select("group", "item")
        .join(others, "item")
        .where(F.col("group") != F.col("other"))
    )
    return materialize(_filter_repeated_keys(shared, ["group", "other"], "length"))


def _generate_pairs(baskets: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each basket's anchor items (`leads`) with its other items, emitting each pair once.

    A large basket's anchors are salted into tiles to spread pair generation across tasks.
    """
    num_tiles = F.ceil(F.col("length") / _TILE_SIZE)
    anchors = baskets.where("leads").select(
        *keys,
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
        F.col("item").alias("leader")
    )
    # Replicate the basket only to tiles that contain an anchor.
    replicated = baskets.select(*keys, "item", "leads").join(
        anchors.drop("leader").distinct(), keys
    )
    # This join has a high fan-out, so Spark must not coalesce its partitions by input size.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        anchors.repartition(num_partitions, *keys, "tile")
        .join(replicated.hint("merge"), [*keys, "tile"])
        .where(~F.col("leads") | (F.col("leader") < F.col("item")))
        .select(
            F.least("leader", "item").alias("item_a"),
            F.greatest("leader", "item").alias("item_b"),
            "group",
        )
    )
