"""Mergeable quantile sketches of non-negative signals (DDSketch; Masson, Rim and Lee, 2019).

A sketch is stored as rows that count values in logarithmic buckets, so each quantile estimate is
within ``RELATIVE_ERROR`` of the true value. Sketches merge by summing counts. Results are therefore
independent of partitioning and retries, and sketches of separate batches can be persisted and
merged later.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from halfstar.operators.frames import sum_by

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values in this bucket or below (under about 1e-6) are treated as zero.
_ZERO_BUCKET = -700


def build_sketch(
    df: DataFrame, keys: Sequence[str], signals: Mapping[str, Column]
) -> DataFrame:
    """Return the value count ``n`` per key, ``signal`` and ``bucket``, ignoring null values."""
    pairs = [
        struct(lit(name).alias("signal"), value.cast("double").alias("value"))
        for name, value in signals.items()
    ]
    values = df.select(*keys, inline(array(*pairs))).filter(col("value").isNotNull())
    bucket = greatest(ceil(log(_GAMMA, "value")), lit(_ZERO_BUCKET))
    return values.groupBy(*keys, "signal", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches of each signal, grouping by ``keys``."""
    return sum_by(sketches, [*keys, "signal", "bucket"], "n")


def drop_zero_bucket(sketches: DataFrame) -> DataFrame:
    """Drop the zero bucket, leaving sketches of the non-zero values."""
    return sketches.filter(col("bucket") > _ZERO_BUCKET)


def estimate_quantiles(
    sketches: DataFrame,
    keys: Sequence[str],
    **probabilities: float | tuple[float, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile, for each key and ``signal``.

    A ``(low, high)`` pair of probabilities gives the mean of all quantiles in that interval.
    """
    window = Window.partitionBy(*keys, "signal")
    running_total = F.sum("n").over(window.orderBy("bucket"))
    total = F.sum("n").over(window)
    bucket_estimate = 2 * F.pow(_GAMMA, "bucket") / (1 + _GAMMA)
    value = when(col("bucket") > _ZERO_BUCKET, bucket_estimate).otherwise(0.0)

    def estimate_quantile(probability: float | tuple[float, float]) -> Column:
        if not isinstance(probability, tuple):
            return F.min(when(col("reached") >= probability, value))
        low, high = map(lit, probability)
        overlap = greatest(least("reached", high) - greatest("passed", low), lit(0))
        return F.sum(value * overlap) / F.sum(overlap)

    cdf_bounds = {
        "passed": (running_total - col("n")) / total,
        "reached": running_total / total,
    }
    ranked = sketches.withColumns(cdf_bounds)
    quantiles = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*keys, "signal").agg(F.sum("n").alias("n"), *quantiles)
