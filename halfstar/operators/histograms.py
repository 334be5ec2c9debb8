"""Multi-series histograms, and the standard histograms for a ratings table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    log10,
    sequence,
    when,
)

from halfstar.functions.numbers import is_finite
from halfstar.functions.ratings import RATING_STEP
from halfstar.operators.frames import pin_with_metrics, union_with_label, union_all
from halfstar.operators.genres import FEATURED_GENRES, match_genres
from halfstar.operators.profile import rating_stats
from halfstar.sources.tables import literal_table

# The bin width for a constant series, the range below which a series counts as constant, and the
# fraction of a bin by which a value may exceed the right edge due to floating-point error.
ZERO_RANGE_BIN_WIDTH = 0.1
ZERO_RANGE_TOLERANCE = 1e-9
EDGE_TOLERANCE = 1e-8

COUNT_SERIES = ("user_count", "movie_count")
MEAN_SERIES = ("user_mean", "movie_mean")


@dataclass(frozen=True)
class Binning:
    """Bin specification: a fixed ``width``, or a number of ``bins`` whose centres span the range."""

    width: float | None = None
    bins: int = 30

    def __post_init__(self):
        if self.bins < 2 or (self.width is not None and self.width <= 0):
            raise ValueError("A histogram needs a positive width or at least two bins")

    def width_for(self, low: float, high: float) -> float:
        """Return the bin width for values between ``low`` and ``high``."""
        if self.width is not None:
            return self.width
        return (
            ZERO_RANGE_BIN_WIDTH
            if high - low < ZERO_RANGE_TOLERANCE
            else (high - low) / (self.bins - 1)
        )


HALF_STAR_BINNING = Binning(width=RATING_STEP)


def histograms(values: DataFrame, binnings: Mapping[str, Binning]) -> DataFrame:
    """Compute a histogram per ``series`` from values ``x`` weighted by their counts ``n``.

    Bin ``k`` is centred on ``k * width`` and right-closed; the first bin of a series also includes
    its left edge. Returns ``series``, ``bin``, ``bin_lo``, ``bin_hi`` and ``n``, including empty
    bins between non-empty ones. Series without a binning and non-finite values are dropped.
    """
    series, x = col("series"), col("x")
    values = values.select("series", "x", "n").filter(
        series.isin(list(binnings)) & is_finite(x)
    )
    min_max_aggs = {
        f"{agg_func.__name__}_{i}": agg_func(when(series == name, x))
        for i, name in enumerate(binnings)
        for agg_func in (F.min, F.max)
    }
    values, metrics = pin_with_metrics(values, **min_max_aggs)

    bin_spec_rows = []
    for i, (name, binning) in enumerate(binnings.items()):
        low = metrics[f"min_{i}"]
        high = metrics[f"max_{i}"]
        if low is not None:
            width = float(binning.width_for(low, high))
            bin_spec_rows.append(
                (name, width, math.floor(low / width + 0.5), float(high))
            )
    bin_specs = literal_table(
        values.sparkSession,
        bin_spec_rows,
        "series STRING, width DOUBLE, first BIGINT, x DOUBLE",
    )

    bin_index = greatest("first", ceil(x / col("width") - 0.5 - EDGE_TOLERANCE))
    binned = values.join(broadcast(bin_specs.drop("x")), "series").withColumn(
        "bin", bin_index
    )
    all_bins = bin_specs.select("*", explode(sequence("first", bin_index)).alias("bin"))
    return (
        union_all([binned, all_bins.withColumn("n", lit(0))])
        .groupBy("series", "bin", "width")
        .agg(F.sum("n").alias("n"))
        .select(
            "series",
            "bin",
            ((col("bin") - 0.5) * col("width")).alias("bin_lo"),
            ((col("bin") + 0.5) * col("width")).alias("bin_hi"),
            "n",
        )
    )


def activity_series(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean per user and per movie, unpivoted to ``series`` and ``x``."""
    stats_by_entity = {
        entity: rating_stats(ratings, f"{entity}_id") for entity in ("user", "movie")
    }
    return (
        union_with_label("kind", stats_by_entity)
        .withColumns({"count": col("n").cast("double"), "mean": col("mean_rating")})
        .unpivot("kind", ["count", "mean"], "measure", "x")
        .select(concat_ws("_", "kind", "measure").alias("series"), "x")
    )


def overall_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Compute a half-star histogram of all ratings, as the series 'all'."""
    return histograms(_overall_rating_values(ratings), {"all": HALF_STAR_BINNING})


def genre_histograms(
    ratings: DataFrame, patterns: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Compute a half-star histogram of the ratings matching each genre pattern."""
    return histograms(
        _genre_values(ratings, patterns), dict.fromkeys(patterns, HALF_STAR_BINNING)
    )


def activity_histograms(ratings: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute 30-bin histograms of the given :func:`activity_series`, with counts log10-scaled."""
    return histograms(_activity_values(ratings), dict.fromkeys(series, Binning()))


def exploration_histograms(ratings: DataFrame) -> DataFrame:
    """Compute the overall, four genre and four activity histograms in one DataFrame."""
    values = [
        _overall_rating_values(ratings),
        _genre_values(ratings, FEATURED_GENRES),
        _activity_values(ratings),
    ]
    binnings = {
        **dict.fromkeys(("all", *FEATURED_GENRES), HALF_STAR_BINNING),
        **dict.fromkeys((*COUNT_SERIES, *MEAN_SERIES), Binning()),
    }
    return histograms(union_all(values), binnings)


def _count_by_rating(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys, col("rating").alias("x")).agg(count("*").alias("n"))


def _overall_rating_values(ratings: DataFrame) -> DataFrame:
    return _count_by_rating(ratings).withColumn("series", lit("all"))


def _genre_values(ratings: DataFrame, patterns: Sequence[str]) -> DataFrame:
    matched = match_genres(_count_by_rating(ratings, "genres"), patterns)
    return matched.withColumnRenamed("pattern", "series")


def _activity_values(ratings: DataFrame) -> DataFrame:
    scaled = when(col("series").isin(*COUNT_SERIES), log10("x")).otherwise(col("x"))
    return activity_series(ratings).withColumns({"x": scaled, "n": lit(1)})
