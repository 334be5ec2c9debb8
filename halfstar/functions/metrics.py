"""Aggregate expressions for prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, count, sqrt, when

# A model is accepted only if its validation RMSE is below this threshold.
TARGET_RMSE = 0.86490


def strict_mean(value: Column) -> Column:
    """Return the mean, or null if any value is null, so unscored rows cannot bias a metric."""
    return when(count(value) == count("*"), avg(value))


def rmse(error: Column) -> Column:
    """Return the root mean squared error, or null if any error is null."""
    return sqrt(strict_mean(error * error))


def meets_target(score: Column, target: float = TARGET_RMSE) -> Column:
    """Check whether an RMSE is below the target."""
    return score < target
