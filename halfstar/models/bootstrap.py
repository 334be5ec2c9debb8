"""Poisson bootstrap confidence interval for the validation RMSE.

When sampling with replacement, the number of times a row is drawn converges to Poisson(1) as the
table grows (Chamandy et al., 2012). These counts are independent, so all resamples can be
aggregated in a single scan.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from halfstar.functions.metrics import strict_mean
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.models.grid import MOVIE_AND_USER, fit_grid, uniform_variants
from halfstar.operators.frames import alias_columns, repartition_by_hash
from halfstar.operators.tickets import with_sample_keys
from halfstar.sources.tables import RATING_COLUMNS

# A larger count has a probability below 1e-14.
_MAX_POISSON_COUNT = 16


def bootstrap_rmse_interval(
    train_df: DataFrame,
    validation_df: DataFrame,
    penalties: Sequence[float] = (0.0, DEFAULT_PENALTY),
    resamples: int = 400,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return ``lam``, ``n``, ``rmse``, ``rmse_lo`` and ``rmse_hi`` for the movie and user model.

    The model is not refitted per resample, and all penalties share the same resamples. Scores are
    null if any validation movie or user is unseen in training.
    """
    grid = fit_grid(
        train_df, MOVIE_AND_USER, uniform_variants(MOVIE_AND_USER, penalties)
    )
    squared_errors = {
        f"square_{i}": expr(f"pow({grid.error(variant)}, 2)")
        for i, variant in enumerate(grid.variants)
    }
    scored_df = grid.attach(
        with_sample_keys(validation_df.select(*RATING_COLUMNS), seed)
    )
    scored_df = repartition_by_hash(
        scored_df.select("ticket", *alias_columns(squared_errors)), "ticket"
    )

    is_original = col("resample") == 0
    draws = col("draws")
    scores = [
        struct(
            lit(float(lam)).alias("lam"),
            sqrt(try_divide(strict_mean(draws * col(error_col)), avg(draws))).alias(
                "rmse"
            ),
        )
        for lam, error_col in zip(penalties, squared_errors, strict=True)
    ]
    resampled_rmse = when(~is_original, col("rmse"))
    return (
        scored_df.withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("chance", xxhash64("ticket", "resample") / 2.0**64 + 0.5)
        .withColumn(
            "draws", when(is_original, 1).otherwise(_poisson_count(col("chance")))
        )
        .groupBy("resample")
        .agg(F.count("*").alias("n"), array(*scores).alias("scores"))
        .select("resample", "n", inline("scores"))
        .groupBy("lam", "n")
        .agg(
            F.max(when(is_original, col("rmse"))).alias("rmse"),
            percentile(resampled_rmse, (1 - confidence) / 2).alias("rmse_lo"),
            percentile(resampled_rmse, (1 + confidence) / 2).alias("rmse_hi"),
        )
    )


def _poisson_count(uniform: Column) -> Column:
    """Map a uniform value between 0 and 1 to a Poisson(1) count using the inverse CDF."""
    p_zero, *cdf_tail = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_COUNT)
    )
    count = when(uniform < p_zero, 0)
    for k, cumulative in enumerate(cdf_tail, start=1):
        count = count.when(uniform < cumulative, k)
    return count.otherwise(_MAX_POISSON_COUNT)
