"""Detection of *cores*: dense vector clusters whose members need no pairwise comparison.

Vectors within half the threshold angle of a *pivot* are all within the full angle of each other, so
one cosine similarity per vector proves that they form a clique. Pivots are the normalized centroids
of dense LSH buckets. A poor pivot only affects performance, because vectors outside every core are
still compared as usual.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.expressions import let
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.schemas import empty_dataframe
from reelhouse.sources.storage import Scratch

# Number of hash tables searched for cores, and the minimum size of a dense bucket.
_TABLES, _CROWD = 6, 64
# Well above the rounding error of a double-precision cosine.
_TOLERANCE = 1e-9


def find_core_links(
    signatures_df: DataFrame, distinct_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return each core's links as `links.STAR_EDGE_SCHEMA` rows, with its smallest id as `root`.

    `signatures_df` has (id, dimension, buckets) and `distinct_df` has (id, copies, vector). Each
    vector belongs to at most one core, and every pair within a core has a cosine similarity above
    `threshold`.
    """
    buckets = F.posexplode(F.slice("buckets", 1, _TABLES)).alias("table", "bucket")
    bucketed_df = signatures_df.select("id", "dimension", buckets)
    bucket_keys = ["dimension", "table", "bucket"]
    dense_buckets_df = scratch.keep(
        bucketed_df.groupBy(*bucket_keys).count().where(F.col("count") >= _CROWD)
    )
    if dense_buckets_df.isEmpty():
        return empty_dataframe(
            signatures_df.sparkSession, dict.fromkeys(["id", "root", "links"], "long")
        )
    dense_bucket = F.struct("count", *bucket_keys).alias("crowd")
    candidates_df = _find_candidate_buckets(
        lookup_join(bucketed_df, dense_buckets_df, bucket_keys, "inner").select(
            "id", dense_bucket
        )
    )
    members_df = scratch.keep(
        distinct_df.join(candidates_df, "id").select(
            *candidates_df.columns,
            "copies",
            _unit_vector(F.col("vector")).alias("direction")
        )
    )
    assigned_df = scratch.keep(
        _assign_to_pivots(members_df, math.cos(math.acos(threshold) / 2) + _TOLERANCE)
    )
    totals_df = assigned_df.groupBy("crowd").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return scratch.keep(
        lookup_join(assigned_df, totals_df, ["crowd"], "inner")
        .select("id", "root", link_count)
        .where("links > 0")
    )


def _find_candidate_buckets(memberships_df: DataFrame) -> DataFrame:
    """Select two candidate dense buckets for each id.

    `own` is the largest one containing the vector. `near` is the largest one containing any vector
    it shares a dense bucket with, which merges clusters that a hyperplane splits.
    """
    largest_df = memberships_df.groupBy("id").agg(F.max("crowd").alias("own"))
    neighbours_df = (
        memberships_df.join(largest_df, "id")
        .groupBy("crowd")
        .agg(F.max("own").alias("near"))
    )
    return (
        lookup_join(memberships_df, neighbours_df, ["crowd"], "inner")
        .groupBy("id")
        .agg(F.max("crowd").alias("own"), F.max("near").alias("near"))
    )


def _assign_to_pivots(members_df: DataFrame, min_cosine: float) -> DataFrame:
    """Assign each vector to its largest candidate bucket whose pivot meets `min_cosine`.

    Returns (id, copies, crowd), where `crowd` identifies the assigned bucket.
    """
    centroid = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    pivots_df = (
        members_df.select(
            F.col("own").alias("crowd"), F.posexplode("direction").alias("axis", "x")
        )
        .groupBy("crowd", "axis")
        # Sum as decimals so the result does not depend on row order.
        .agg(F.sum(F.col("x").cast("decimal(8, 6)")).cast("double").alias("total"))
        .groupBy("crowd")
        .agg(centroid.alias("mean"))
        .select("crowd", _unit_vector(F.col("mean")).alias("pivot"))
    )
    candidates_df = members_df.withColumn(
        "crowd", F.explode(F.array_distinct(F.array("own", "near")))
    )
    return (
        lookup_join(candidates_df, pivots_df, ["crowd"], "inner")
        .where(_dot(F.col("direction"), F.col("pivot")) >= min_cosine)
        .groupBy("id", "copies")
        .agg(F.max("crowd").alias("crowd"))
    )


def _unit_vector(vector: Column) -> Column:
    """L2-normalize a vector, scaling it first to avoid overflow. A zero vector yields nulls."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    doubles = vector.cast("array<double>")
    max_abs = F.greatest(F.array_max(doubles), -F.array_min(doubles))
    return let(
        divide(doubles, max_abs),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
