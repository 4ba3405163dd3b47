"""Cluster movies by budget, revenue, runtime and votes, for use as a dashboard filter."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.storage import materialize

_LOG_FEATURES = ("budget", "revenue", "runtime", "vote_count")
_FEATURES = (*_LOG_FEATURES, "vote_average")
_SEED = 1


def segment_movies(catalog: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a k-means `segment` to each movie whose five features are non-null and positive."""
    all_positive = reduce(operator.and_, [F.col(name) > 0 for name in _FEATURES])
    movies = materialize(
        catalog.where(all_positive).select(
            "id", *[F.log(name).alias(name) for name in _LOG_FEATURES], "vote_average"
        )
    )
    features = _standardize_features(movies)
    if not features:
        return movies.select("id", F.lit(0).alias("segment"))
    vectors = movies.select("id", array_to_vector(F.array(*features)).alias("features"))
    # The default solver fails if there are fewer distinct movies than segments.
    model = KMeans(
        k=num_segments, seed=_SEED, solver="row", predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("id", "segment")


def _standardize_features(movies: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""

    def mean_and_stddev(name: str) -> Column:
        return F.when(
            F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name))
        )

    summary = (
        movies.agg(*[mean_and_stddev(name).alias(name) for name in _FEATURES])
        .first()
        .asDict()
    )
    return [
        (F.col(name) - stats[0]) / stats[1] for name, stats in summary.items() if stats
    ]
