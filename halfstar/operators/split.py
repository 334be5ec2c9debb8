"""Exact, deterministic stratified sampling and the train/validation split based on it."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, get, greatest, lit, when

from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.operators.strata import quantile_strata
from halfstar.operators.tickets import with_sample_keys
from halfstar.session import run_concurrently
from halfstar.sources.tables import USER_MOVIE_KEY

DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 1

_MIN_SAMPLE_KEY = -(2**63)
_SAMPLE_KEY_SPACE_SIZE = 2**64
_MARGIN_STDDEVS = 10


def sample_stratified_holdout(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    column: str = "rating",
) -> DataFrame:
    """Add ``stratum`` (the row's quartile of ``column``) and ``drawn`` (whether it was sampled).

    Exactly ``ceil(n * fraction)`` of a stratum's ``n`` rows are sampled uniformly, by taking the
    lowest sample keys. Rows without a finite value have no stratum and are never sampled. The same
    rows and seed give the same sample, regardless of input order or partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    keyed_df = with_sample_keys(df, seed)
    strata = quantile_strata(keyed_df, column)
    keyed_df = keyed_df.withColumn("stratum", strata.index_of(col(column)))
    sample_sizes = [math.ceil(size * Fraction(str(fraction))) for size in strata.sizes]
    threshold = _value_for_stratum(
        _find_sample_key_thresholds(keyed_df, strata.sizes, sample_sizes)
    )
    is_sampled = coalesce(col("ticket") <= threshold, lit(False))
    return keyed_df.withColumn("drawn", is_sampled).drop("ticket")


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``condition`` is true and the rows where it is false or null."""
    is_match = condition.eqNullSafe(True)
    return df.filter(is_match), df.filter(~is_match)


def split_ratings(
    ratings: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``drawn`` and ``split``, ensuring every validation user and movie appears in training.

    A sampled row is assigned to 'validation' if its user and its movie each also have an unsampled
    row, and to 'train' otherwise. Only the sampled rows are joined.
    """
    flagged_df = sample_stratified_holdout(ratings, fraction, seed).drop("stratum")
    sampled_df, unsampled_df = split_by_condition(flagged_df, col("drawn"))
    is_scorable = col("_lost_user_id").isNull() & col("_lost_movie_id").isNull()
    fully_sampled_ids = run_concurrently(
        flagged_df.sparkSession,
        [partial(_find_fully_sampled_ids, flagged_df, key) for key in USER_MOVIE_KEY],
    )
    assigned_df = join_dimensions(sampled_df, *fully_sampled_ids).select(
        *flagged_df.columns,
        when(is_scorable, "validation").otherwise("train").alias("split"),
    )
    return unsampled_df.withColumn("split", lit("train")).unionByName(assigned_df)


def _find_fully_sampled_ids(rows: DataFrame, key: str) -> Dimension:
    """Return the IDs whose rows were all sampled, a much smaller set than its complement."""
    flag_col = f"_lost_{key}"
    return Dimension.pin(
        rows.groupBy(key).agg(bool_and("drawn").alias(flag_col)).filter(flag_col), key
    )


def _find_sample_key_thresholds(
    rows: DataFrame, sizes: Sequence[int], ranks: Sequence[int]
) -> list[int]:
    """Return, for each stratum, the sample key with exactly ``rank`` rows at or below it.

    Sample keys are uniform, so the threshold lies in a range of about ``sqrt(n)`` rows around its
    expected value. Only that range is sorted; the rows below it are just counted.
    """
    bounds = [
        _sample_key_bounds(size, rank) for size, rank in zip(sizes, ranks, strict=True)
    ]
    lower_bound = _value_for_stratum([pair[0] for pair in bounds])
    upper_bound = _value_for_stratum([pair[1] for pair in bounds])
    thresholds = dict(
        rows.filter(col("ticket") <= upper_bound)
        .groupBy("stratum", greatest("ticket", lower_bound).alias("ticket"))
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy("stratum").orderBy("ticket"))
        )
        .filter(col("rank") == _value_for_stratum(ranks))
        .select("stratum", "ticket")
        .collect()
    )
    if any(rank and stratum not in thresholds for stratum, rank in enumerate(ranks)):
        raise RuntimeError(
            "Two rows share the last drawn ticket; draw with another seed"
        )
    return [thresholds.get(stratum, _MIN_SAMPLE_KEY) for stratum in range(len(ranks))]


def _sample_key_bounds(size: int, rank: int) -> tuple[int, int]:
    margin = _MARGIN_STDDEVS * (math.isqrt(rank) + _MARGIN_STDDEVS)
    offsets = (
        position * _SAMPLE_KEY_SPACE_SIZE // max(size, 1)
        for position in (rank - margin, rank + margin)
    )
    lower_bound, upper_bound = (
        _MIN_SAMPLE_KEY + min(max(offset, 0), _SAMPLE_KEY_SPACE_SIZE - 1)
        for offset in offsets
    )
    return lower_bound, upper_bound


def _value_for_stratum(values: Sequence[int]) -> Column:
    return get(lit(list(values)).cast("array<bigint>"), "stratum")
