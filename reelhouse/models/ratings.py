"""Rating models: account and movie biases, and predicted ratings for watchlists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import main_genre
from reelhouse.models.evaluation import (
    FOLDS,
    TEST,
    TRAIN,
    Predictions,
    clamp,
    evaluate_predictions,
    in_subset,
    root_mean_square,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch, materialize

LOWEST_RATING, HIGHEST_RATING = 0.5, 10.0
WATCHLIST = "watchlist"
# Regularizes each bias toward 0, equivalent to adding this many ratings with a zero residual.
SHRINKAGE = 5
_CHECKPOINT_INTERVAL = 5


def fit_biases(
    residuals: DataFrame, sweeps: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Fit movie and account biases to the `residual` of (`owner_id`, `id`) rows.

    Each sweep refits the movie biases, then the account biases. Between checkpoints, Spark reuses
    its two shuffles of `residuals`, so only the biases are transferred.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    movies = _estimate_biases(residuals, ["id"])
    for sweep in range(2, sweeps + 1):
        accounts = _estimate_biases(
            _subtract_biases(residuals, movies, ["id"]), ["owner_id"]
        )
        movies = _estimate_biases(
            _subtract_biases(residuals, accounts, ["owner_id"]), ["id"]
        )
        if sweep % _CHECKPOINT_INTERVAL == 0 or sweep == sweeps:
            movies = scratch.keep(movies)
    return movies, _estimate_biases(
        _subtract_biases(residuals, movies, ["id"]), ["owner_id"]
    )


def compute_debiased_ratings(ratings: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each movie's raw mean rating and its rating adjusted for account bias."""
    with Scratch(ratings.sparkSession, "ratings") as scratch:
        ratings = scratch.keep(ratings)
        mean = F.lit(ratings.agg(F.avg("rating")).first()[0]).cast("double")
        residuals = ratings.withColumn("residual", F.col("rating") - mean)
        movie_biases, _ = fit_biases(residuals, sweeps, scratch)
        rating_stats = ratings.groupBy("id").agg(
            F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
        )
        debiased = movie_biases.select(
            "id", (mean + F.col("offset")).alias("fair_rating")
        )
        return materialize(rating_stats.join(debiased, "id"))


def predict_ratings(
    ratings: DataFrame, watchlist: DataFrame, catalog: DataFrame, sweeps: int = 3
) -> Predictions:
    """Predict ratings for the test set and for the unrated movies on each watchlist.

    The model is a linear regression on the public vote average, plus biases for the movie, the
    account and the (account, main genre) pair. Keys not seen in training have zero bias.
    """
    with Scratch(ratings.sparkSession, "ratings") as scratch:
        examples = scratch.keep(_build_examples(ratings, watchlist, catalog))
        mean, prior = _fit_prior(examples.where(in_subset(TRAIN)))
        examples = examples.withColumn("predicted_rating", prior)
        residuals = examples.where(in_subset(TRAIN)).withColumn(
            "residual", F.col("rating") - prior
        )

        movies, accounts = fit_biases(residuals, sweeps, scratch)
        debiased = _subtract_biases(
            _subtract_biases(residuals, movies, ["id"]), accounts, ["owner_id"]
        )
        genres = _estimate_biases(
            debiased.where(F.col("genre").isNotNull()), ["owner_id", "genre"]
        )

        scored, predicted = examples.where(~in_subset(TRAIN)), F.col("predicted_rating")
        for biases in (movies, accounts, genres):
            scored = lookup_join(scored, biases, biases.drop("offset").columns)
            adjusted = predicted + F.coalesce("offset", F.lit(0))
            scored = scored.withColumn("predicted_rating", adjusted).drop("offset")
        clamped = clamp(predicted, LOWEST_RATING, HIGHEST_RATING)
        scored = materialize(
            scored.select(
                "owner_id", "id", "subset", "rating", clamped.alias("predicted_rating")
            )
        )
    return evaluate_predictions(
        scored,
        "Root mean squared error of ratings",
        scored.where(in_subset(TEST)),
        root_mean_square(F.col("rating") - predicted),
        root_mean_square(F.col("rating") - mean),
    )


def _estimate_biases(residuals: DataFrame, keys: list[str]) -> DataFrame:
    bias = F.sum("residual") / (F.count("*") + SHRINKAGE)
    return residuals.groupBy(*keys).agg(bias.alias("offset"))


def _subtract_biases(
    residuals: DataFrame, biases: DataFrame, keys: list[str]
) -> DataFrame:
    joined = lookup_join(residuals, biases, keys, "inner")
    return joined.withColumn("residual", F.col("residual") - F.col("offset")).drop(
        "offset"
    )


def _build_examples(
    ratings: DataFrame, watchlist: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each rated or watchlisted (`owner_id`, `id`) with subset, vote average and genre."""
    held_out = (F.col("owner_id") % FOLDS + F.col("id") % FOLDS) % FOLDS == 0
    subset = (
        F.when(F.col("rating").isNull(), WATCHLIST)
        .when(held_out, TEST)
        .otherwise(TRAIN)
    )
    movie_features = catalog.select(
        "id",
        F.when(F.col("vote_count") > 0, F.col("vote_average")).alias("crowd"),
        main_genre(F.col("genres_name")).alias("genre"),
    )
    examples = ratings.join(watchlist, ["owner_id", "id"], "full").withColumn(
        "subset", subset
    )
    return lookup_join(examples, movie_features, ["id"])


def _fit_prior(train: DataFrame) -> tuple[float, Column]:
    """Return the mean rating and a linear prediction from the public vote average alone."""
    mean, slope, vote_mean = train.agg(
        F.coalesce(F.avg("rating"), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)),
        F.coalesce(F.regr_slope("rating", "crowd"), F.lit(0.0)),
        F.coalesce(F.avg("crowd"), F.lit(0.0)),
    ).first()
    return mean, mean + slope * F.coalesce(F.col("crowd") - vote_mean, F.lit(0.0))
