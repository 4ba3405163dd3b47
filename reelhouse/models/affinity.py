"""Score favorite movies by affinity to seed movies through shared fans (personalized PageRank)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join, with_match_flag
from reelhouse.sources.storage import Scratch, materialize

DAMPING = 0.85
_CHECKPOINT_INTERVAL = 5


def personalized_pagerank(
    favorites: DataFrame, seeds: DataFrame, steps: int = 10
) -> DataFrame:
    """Score the movies in distinct (`owner_id`, `id`) favorites by proximity to the `seeds`.

    Each iteration distributes a movie's score evenly to its fans and then to their favorites, while
    a fixed share teleports to the seeds. If no seed is a favorite, all movies are used as seeds.
    Walking the bipartite account-movie graph avoids generating movie pairs. Scores sum to 1.
    """
    with Scratch(favorites.sparkSession, "affinity") as scratch:
        favorites = scratch.keep(favorites)
        fan_counts = favorites.groupBy("id").agg(F.count("*").alias("fans"))
        movies = scratch.keep(with_match_flag(fan_counts, seeds, ["id"], "is_starter"))
        n_seeds, n_movies = movies.agg(F.count_if("is_starter"), F.count("*")).first()
        is_seed = F.col("is_starter") | F.lit(n_seeds == 0)
        personalization = F.when(
            F.col("is_starter"), 1 / (n_seeds or n_movies or 1)
        ).otherwise(0.0)
        movies = movies.withColumn("is_starter", is_seed)

        favorite_counts = favorites.groupBy("owner_id").agg(
            F.count("*").alias("favorites")
        )
        edges = scratch.keep(
            lookup_join(
                lookup_join(favorites, movies, ["id"]), favorite_counts, ["owner_id"]
            )
        )

        scores = movies.select("id", "is_starter", personalization.alias("score"))
        for step in range(steps):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.keep(scores)
            account_scores = (
                lookup_join(edges, scores.drop("is_starter"), ["id"], "inner")
                .groupBy("owner_id")
                .agg(F.sum(F.col("score") / F.col("fans")).alias("received"))
            )
            incoming_score = F.sum(F.col("received") / F.col("favorites"))
            scores = (
                lookup_join(edges, account_scores, ["owner_id"], "inner")
                .groupBy("id", "is_starter")
                .agg(
                    (DAMPING * incoming_score + (1 - DAMPING) * personalization).alias(
                        "score"
                    )
                )
            )
        return materialize(scores)
