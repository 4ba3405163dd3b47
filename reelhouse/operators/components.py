"""Connected components, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in a component's size, regardless of its diameter, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch, materialize


def find_connected_components(
    df: DataFrame, node_col: str, match_key: str
) -> DataFrame:
    """Group the nodes connected by shared `match_key` values. Both columns must be non-null.

    Returns (`node_col`, `group_id`, `group_size`) for components with at least two nodes, where
    `group_id` is the minimum node. Nodes that share a key link to their minimum, not pairwise.
    """
    with Scratch(df.sparkSession, "components") as scratch:
        df = scratch.keep(df.select(F.col(node_col).alias("child"), match_key))
        parents = df.groupBy(match_key).agg(
            F.min("child").alias("parent"), F.count("*").alias("n")
        )
        edges = lookup_join(df, parents.where("n > 1"), [match_key], "inner").where(
            "child > parent"
        )
        edges = scratch.keep(edges.select("child", "parent").distinct())
        while not _has_converged(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        sizes = edges.groupBy("parent").agg((F.count("*") + 1).alias("group_size"))
        members = lookup_join(edges, sizes, ["parent"], "inner").unionByName(
            sizes.withColumn("child", F.col("parent"))
        )
        return materialize(
            members.withColumnsRenamed({"child": node_col, "parent": "group_id"})
        )


def _min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(key)).agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    joined = lookup_join(edges, _min_parents(edges, "parent"), ["parent"])
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's minimum parent, and link its other parents to that node."""
    joined = lookup_join(edges, _min_parents(edges, "child"), ["child"], "inner")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has degree 1, and so points to its component's minimum node."""
    endpoints = edges.select(
        F.posexplode(F.array("child", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
