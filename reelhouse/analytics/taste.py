"""Account preference analytics: comparisons with public ratings and co-occurring favorites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.lists import get_current_entries
from reelhouse.functions.text import split_genres
from reelhouse.operators.history import latest_per_key
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.pairs import count_cooccurrences
from reelhouse.sources import feeds
from reelhouse.sources.storage import materialize


def get_current_ratings(snapshots: DataFrame) -> DataFrame:
    """Return the ratings in each account's latest snapshot, keeping the highest per movie."""
    ratings = get_current_entries(snapshots, feeds.RATED_MOVIES, "rating").where(
        "rating IS NOT NULL"
    )
    return ratings.groupBy("owner_id", "id").agg(F.max("rating").alias("rating"))


def compare_with_public_ratings(
    ratings: DataFrame, current_movies: DataFrame
) -> DataFrame:
    """Aggregate rated movies by account and genre: mean own and public ratings, total runtime."""
    details = current_movies.select(
        "id",
        split_genres(F.col("genres_name")).alias("genres"),
        F.when(F.col("vote_count") > 0, F.col("vote_average")).alias("crowd"),
        "runtime",
    )
    return (
        lookup_join(ratings, details, ["id"])
        .withColumn("genre", F.explode_outer("genres"))
        .groupBy("owner_id", "genre")
        .agg(
            F.count("*").alias("movies"),
            F.avg("rating").alias("mean_rating"),
            F.avg("crowd").alias("mean_crowd"),
            F.sum(F.coalesce("runtime", F.lit(0))).alias("total_runtime"),
        )
    )


def aggregate_season_ratings(episodes: DataFrame) -> DataFrame:
    """Count and average ratings by show and season, using each account's latest per episode."""
    order_cols = ["data_hora_execucao", "rating", "show_id", "season_number"]
    latest = latest_per_key(
        episodes.dropna(subset=["id", *order_cols]), ["owner_id", "id"], order_cols
    )
    return latest.groupBy("show_id", "season_number").agg(
        F.count_distinct("id").alias("episodes"),
        F.count_distinct("owner_id").alias("owners"),
        F.count("*").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
    )


def find_favorite_pairs(snapshots: DataFrame) -> DataFrame:
    """Return movie pairs that co-occur in the current favorites of at least two accounts.

    `overlap_share` is the Jaccard similarity: accounts with both movies over accounts with either.
    """
    favorites = materialize(get_current_entries(snapshots, feeds.FAVORITE_MOVIES))
    favorite_counts = favorites.groupBy("id").count()
    pairs = count_cooccurrences(favorites, "owner_id", "id").toDF(
        "id_a", "id_b", "owners"
    )
    pairs = lookup_join(pairs, favorite_counts.toDF("id_a", "fans_a"), ["id_a"])
    pairs = lookup_join(pairs, favorite_counts.toDF("id_b", "fans_b"), ["id_b"])
    union_size = F.col("fans_a") + F.col("fans_b") - F.col("owners")
    return pairs.select(
        "id_a", "id_b", "owners", (F.col("owners") / union_size).alias("overlap_share")
    )
