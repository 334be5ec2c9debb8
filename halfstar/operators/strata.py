"""Stratification of a numeric column by its exact quantiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, when

from halfstar.functions.numbers import is_finite
from halfstar.operators.frames import pin_with_metrics
from halfstar.operators.ranking import with_position

MAX_COLLECTED_VALUES = 10_000


@dataclass(frozen=True)
class Strata:
    """Right-closed intervals and their row counts.

    ``tops`` holds the largest observed value at or below each interval's upper bound.
    """

    tops: Sequence[float]
    sizes: Sequence[int]

    def index_of(self, value: Column) -> Column:
        """Return the zero-based stratum index of ``value``, or null if it is not finite."""
        index = sum(
            ((value > upper_bound).cast("int") for upper_bound in self.tops[:-1]),
            lit(0),
        )
        return when(is_finite(value), index)


class _ValueRun(NamedTuple):
    """A run of rows equal to ``value`` in sorted order, ending at position ``end`` (exclusive)."""

    value: float
    end: int


def quantile_strata(
    df: DataFrame,
    column: str,
    num_quantiles: int = 4,
    max_collected: int = MAX_COLLECTED_VALUES,
) -> Strata:
    """Bucket the finite values of ``column`` at their distinct, linearly interpolated quantiles.

    The strata are computed from value counts. Star ratings have low cardinality, so the counts are
    collected to the driver; above ``max_collected`` distinct values, they are ranked on the cluster.
    """
    counts_df = (
        df.filter(is_finite(col(column))).groupBy(col(column).alias("value")).count()
    )
    value_counts = counts_df.orderBy("value").limit(max_collected + 1).collect()
    if not value_counts:
        return Strata([], [])
    if len(value_counts) <= max_collected:
        values, counts = zip(*value_counts, strict=True)
        runs = list(map(_ValueRun, values, accumulate(counts)))
    else:
        runs = _runs_at_quantiles(counts_df, num_quantiles)

    runs_by_quantile: dict[Fraction, _ValueRun] = {}
    for position in _quantile_positions(runs[-1].end, num_quantiles):
        lower_run = next(run for run in runs if run.end > math.floor(position))
        upper_run = next(run for run in runs if run.end > math.ceil(position))
        low = Fraction(lower_run.value)
        high = Fraction(upper_run.value)
        runs_by_quantile[low + (position % 1) * (high - low)] = lower_run
    # The minimum is not the upper bound of any stratum, unless it is the only value.
    boundary_runs = list(runs_by_quantile.values())[1:] or list(
        runs_by_quantile.values()
    )
    offsets = [0, *(run.end for run in boundary_runs)]
    return Strata(
        [run.value for run in boundary_runs],
        [end - start for start, end in pairwise(offsets)],
    )


def _quantile_positions(n: int, num_quantiles: int) -> list[Fraction]:
    return [
        Fraction((n - 1) * step, num_quantiles) for step in range(num_quantiles + 1)
    ]


def _runs_at_quantiles(counts_df: DataFrame, num_quantiles: int) -> list[_ValueRun]:
    """Collect only the runs on either side of each quantile, in ascending order."""
    counts_df, metrics = pin_with_metrics(counts_df, n=F.sum("count"))
    positions = _quantile_positions(metrics["n"], num_quantiles)
    target_positions = lit(
        [
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]
    )
    start = col("position")
    end = col("position") + col("count")
    runs_df = (
        with_position(counts_df, ["value"], weight="count")
        .filter(
            exists(
                target_positions,
                lambda position: (start <= position) & (position < end),
            )
        )
        .select("value", end)
    )
    return sorted(_ValueRun(*row) for row in runs_df.collect())
