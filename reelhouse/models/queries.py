"""Entry points for fitting the models. Each takes a Spark session and an archive or lake folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelhouse.analytics.lists import get_current_entries
from reelhouse.analytics.taste import get_current_ratings
from reelhouse.models import affinity, forecast, genres, ratings, revenue, segments
from reelhouse.plans.catalog import current_versions
from reelhouse.plans.datasets import Source, read_dataset
from reelhouse.sources import feeds
from reelhouse.sources.pages import in_feeds

FORECAST_START = date(2025, 5, 25)


def rating_bias_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each movie's raw mean rating and its rating adjusted for rater bias."""
    return ratings.compute_debiased_ratings(
        get_current_ratings(read_dataset(spark, source, "list_snapshots"))
    )


def watchlist_recommend(spark: SparkSession, source: Source) -> DataFrame:
    """Predict ratings for unrated watchlist entries and for the holdout set."""
    snapshots = read_dataset(spark, source, "list_snapshots")
    watchlist = get_current_entries(snapshots, feeds.WATCHLIST_MOVIES)
    current_ratings = get_current_ratings(snapshots)
    return ratings.predict_ratings(
        current_ratings, watchlist, _read_current_movies(spark, source)
    ).rows


def related_to_cinema_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score favorite movies with personalized PageRank, seeded by movies shown in cinemas."""
    snapshots = read_dataset(spark, source, "list_snapshots")
    favorites = get_current_entries(snapshots, feeds.FAVORITE_MOVIES)
    return affinity.personalized_pagerank(
        favorites, snapshots.where(in_feeds([feeds.NOW_PLAYING]))
    )


def revenue_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate revenue for each released movie with a budget, to fill gaps in the profit report."""
    return revenue.estimate_revenue(_read_current_movies(spark, source)).rows


def genre_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a main genre for each movie with an overview, to impute missing genres."""
    return genres.suggest_genres(_read_current_movies(spark, source)).rows


def movie_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a segment from 0 to 5 to each movie with known financials, runtime and votes."""
    return segments.segment_movies(_read_current_movies(spark, source))


def popularity_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_START
) -> DataFrame:
    """Return a week of forecasts and actuals from `start` for each regularly charting movie."""
    charts = read_dataset(spark, source, "popular_history")
    return forecast.forecast_popularity(charts, start).rows


def _read_current_movies(spark: SparkSession, source: Source) -> DataFrame:
    return current_versions(read_dataset(spark, source, "movie_details"))
