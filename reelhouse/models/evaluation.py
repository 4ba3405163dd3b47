"""Holdout evaluation helpers shared by the predictive models."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"
# One in every `FOLDS` labelled rows is held out for testing.
FOLDS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Prediction `rows`, with the holdout errors of the model and a naive baseline."""

    rows: DataFrame
    metric: str
    held_out: int
    error: float | None
    baseline_error: float | None


def assign_subset(has_label: Column) -> Column:
    """Assign movies to 'train' or 'test' deterministically by id, or to 'unknown' if unlabelled."""
    subset = F.when(F.col("id") % FOLDS == 0, TEST).otherwise(TRAIN)
    return F.when(has_label, subset).otherwise(UNKNOWN)


def in_subset(name: str) -> Column:
    """Return a predicate matching rows whose `subset` is `name`."""
    return F.col("subset") == name


def clamp(prediction: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a prediction to the given bounds."""
    return F.least(F.greatest(prediction, F.lit(lower_bound)), F.lit(upper_bound))


def root_mean_square(residual: Column) -> Column:
    """Return an aggregate expression for the root mean square of `residual`."""
    return F.sqrt(F.avg(residual * residual))


def evaluate_predictions(
    predictions: DataFrame,
    metric: str,
    test_df: DataFrame,
    error: Column,
    baseline_error: Column,
) -> Predictions:
    """Compute and log the model and baseline errors on `test_df`; return them with `predictions`."""
    scores = test_df.agg(F.count("*"), error, baseline_error).first()
    log.info("%s on %d held-out rows: %s, baseline %s", metric, *scores)
    return Predictions(predictions, metric, *scores)
