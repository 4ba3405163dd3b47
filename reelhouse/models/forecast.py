"""Forecast each charting movie's popularity for the coming days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.analytics.charts import filter_complete_rows
from reelhouse.models.evaluation import Predictions, clamp, evaluate_predictions
from reelhouse.sources.storage import materialize, staged

MIN_HISTORY_DAYS = 14
# Daily decay factor for the weights in a movie's exponentially smoothed level.
_DECAY = 0.5
# Bound on the absolute log forecast, so that its exponential fits in a double.
_LOG_RANGE = 700.0


def forecast_popularity(charts: DataFrame, start: date, days: int = 7) -> Predictions:
    """Forecast `days` days from `start` for movies with at least `MIN_HISTORY_DAYS` of history.

    In log space, a forecast is the movie's exponentially smoothed level plus a weekday effect shared
    by all movies. Daily popularity is the maximum across regions, returned as `actual` when known.
    """
    daily = (
        filter_complete_rows(charts)
        .where(F.col("popularity") > 0)
        .groupBy("id", "chart_date")
        .agg(F.max("popularity").alias("actual"))
    )
    chart_date = F.col("chart_date")
    log_actual = F.log("actual")
    with staged(daily) as daily:
        history = daily.where(chart_date < F.lit(start))
        movie_stats = (
            history.groupBy("id")
            .agg(
                F.count("*").alias("days"),
                F.avg(log_actual).alias("usual"),
                F.max(chart_date).alias("last_day"),
                F.max_by("actual", chart_date).alias("last_value"),
            )
            .where(F.col("days") >= MIN_HISTORY_DAYS)
        )
        history = history.join(movie_stats, "id")
        weekday_effect = _weekday_effect(history)
        weight = F.pow(F.lit(_DECAY), F.datediff("last_day", chart_date))
        levels = history.groupBy("id", "last_value").agg(
            (F.sum(weight * (log_actual - weekday_effect)) / F.sum(weight)).alias(
                "level"
            )
        )
        horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
        log_forecast = clamp(F.col("level") + weekday_effect, -_LOG_RANGE, _LOG_RANGE)
        predictions = materialize(
            levels.withColumn("chart_date", F.explode(horizon))
            .join(daily.where(chart_date >= F.lit(start)), ["id", "chart_date"], "left")
            .select(
                "id",
                chart_date,
                "actual",
                F.exp(log_forecast).alias("forecast"),
                "last_value",
            )
        )
    return evaluate_predictions(
        predictions.drop("last_value"),
        "Mean absolute error of log popularity",
        predictions.where(F.col("actual").isNotNull()),
        F.avg(F.abs(log_actual - F.log("forecast"))),
        F.avg(F.abs(log_actual - F.log("last_value"))),
    )


def _weekday_effect(history: DataFrame) -> Column:
    """Return the mean deviation from per-movie average log popularity on `chart_date`'s weekday."""
    weekday = F.weekday("chart_date")
    effects = dict(
        history.groupBy(weekday).agg(F.avg(F.log("actual") - F.col("usual"))).collect()
    )
    return F.get(F.lit([effects.get(index, 0.0) for index in range(7)]), weekday)
