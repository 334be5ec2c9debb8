"""Approximate aggregations using mergeable sketches, to avoid large shuffles and sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    when,
)

from halfstar.functions.catalogue import genre_tags
from halfstar.operators.histograms import activity_series

PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def genre_reach(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count ``n``, ``approx_users`` and ``approx_movies`` per ``genre``.

    The row with a null genre is the grand total. Distinct counts use HyperLogLog sketches with
    ``2 ** precision`` buckets, which gives a standard error of 0.8% by default.
    """
    genres_with_total = array_append(
        coalesce(genre_tags(), array()), lit(None).cast("string")
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(f"{entity}_id", precision)).alias(
            f"approx_{entity}s"
        )
        for entity in ("user", "movie")
    ]
    exploded = ratings.withColumn("genre", explode(genres_with_total))
    return exploded.groupBy("genre").agg(count("*").alias("n"), *estimates)


def activity_quantiles(
    ratings: DataFrame,
    probabilities: Sequence[float] = PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an ``estimate`` of each quantile ``p`` per activity ``series``, with its count ``n``.

    The rank error is at most about ``n / accuracy``.
    """
    quantile_levels = list(probabilities)
    estimates = percentile_approx("x", quantile_levels, accuracy).alias("estimate")
    return (
        activity_series(ratings)
        .groupBy("series")
        .agg(count("*").alias("n"), lit(quantile_levels).alias("p"), estimates)
        .select("series", "n", inline(arrays_zip("p", "estimate")))
        .select("series", "p", "n", "estimate")
    )


def find_heavy_hitters(frame: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Return keys covering at least ``share`` of the non-null rows, with ``n`` and ``n_total``.

    A frequent-items sketch yields at most ``1 / share`` candidates, with no false negatives.
    A second scan counts those exactly, so neither scan shuffles the long tail of other keys.
    """
    keys = frame.select(key).dropna()
    candidates = keys.stat.freqItems([key], share).collect()[0][0] or []
    counts = (
        keys.groupBy(when(col(key).isin(candidates), col(key)).alias(key))
        .agg(count("*").alias("n"))
        .withColumn("n_total", F.sum("n").over(Window.partitionBy()))
    )
    return counts.filter(col(key).isNotNull() & (col("n") / col("n_total") >= share))
