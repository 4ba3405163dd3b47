"""Estimate a released movie's revenue from its budget and reception."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import main_genre
from reelhouse.models.evaluation import (
    TEST,
    TRAIN,
    Predictions,
    clamp,
    evaluate_predictions,
    in_subset,
    root_mean_square,
    assign_subset,
)
from reelhouse.sources.storage import materialize

# Smaller budgets were mostly entered in thousands or millions, so they are treated as missing.
_MIN_BUDGET = 1_000
_GENRE_SLOTS = 32
_RIDGE_PENALTY = 0.01


def estimate_revenue(catalog: DataFrame) -> Predictions:
    """Fit a ridge regression on log revenue and score every released movie that has a budget."""
    revenue = F.col("revenue")
    movies = materialize(
        catalog.where((F.col("status") == "Released") & (F.col("budget") > 0)).select(
            "id",
            assign_subset(revenue > 0).alias("subset"),
            F.when(revenue > 0, F.log(revenue)).alias("label"),
            _build_features().alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))

    train = movies.where(in_subset(TRAIN))
    mean, min_label, max_label = train.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    baseline = F.lit(mean).cast("double")
    if min_label == max_label:
        scored = movies.withColumn("prediction", baseline)
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train)
        # Clamp to the training label range so outlier inputs cannot produce extreme estimates.
        clamped = clamp(F.col("prediction"), min_label, max_label)
        scored = model.transform(movies).withColumn("prediction", clamped)
    return evaluate_predictions(
        scored.select("id", "subset", F.exp("prediction").alias("estimated_revenue")),
        "Root mean squared error of log revenue",
        scored.where(in_subset(TEST)),
        root_mean_square(F.col("label") - F.col("prediction")),
        root_mean_square(F.col("label") - baseline),
    )


def _build_features() -> Column:
    """Combine zero-imputed numerics, null indicators, a collection flag and the hashed genre."""
    budget = F.col("budget")
    votes = F.col("vote_count")
    numeric_features = [
        F.when(budget >= _MIN_BUDGET, F.log(budget)),
        F.when(votes > 0, F.log(votes)),
        F.when(votes > 0, F.col("vote_average")),
        F.when(F.col("popularity") > 0, F.log("popularity")),
    ]
    genre_bucket = F.pmod(
        F.xxhash64(main_genre(F.col("genres_name"))), F.lit(_GENRE_SLOTS)
    )
    flags = [
        *[col.isNull() for col in numeric_features],
        F.col("id_collection").isNotNull(),
    ]
    genre_one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(_GENRE_SLOTS - 1)),
        lambda bucket: (bucket == genre_bucket).cast("double"),
    )
    return F.concat(
        F.array(*[F.coalesce(col, F.lit(0.0)) for col in numeric_features]),
        F.array(*[flag.cast("double") for flag in flags]),
        genre_one_hot,
    )
