"""Distribution drift between training and new ratings, used to decide when to refit a frozen model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    ln,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from halfstar.functions.ratings import (
    MAX_RATING,
    RATING_STEP,
    is_valid_rating,
    nearest_half_star,
)
from halfstar.operators.frames import union_with_label
from halfstar.operators.genres import per_tag

RATING_VALUES = tuple(
    RATING_STEP * step for step in range(1, int(MAX_RATING / RATING_STEP) + 1)
)

# Additive smoothing keeps the PSI finite when a rating value is missing from one dataset.
_PSEUDO_COUNT = 0.5


def compute_rating_drift(
    train: DataFrame, feed: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``n_train``, ``n_feed``, the feed's ``mean_shift`` and ``psi`` for each ``genre``.

    ``psi`` is the population stability index of the two half-star distributions. By convention,
    below 0.1 is stable and above 0.25 is a major shift. It is null if either dataset has no rows
    for the genre.
    """
    feed_counts = feed.filter(is_valid_rating()).groupBy("movie_id", "rating").count()
    datasets = {
        "train": train.groupBy("genres", "rating").count(),
        "feed": feed_counts.join(movies, "movie_id").select(
            "genres", "rating", "count"
        ),
    }
    rating = col("rating")
    means = {
        side: try_divide(F.sum(_rows(side) * rating), F.sum(_rows(side)))
        for side in datasets
    }
    psi_terms = zip_with("train", "feed", lambda p, q: (q - p) * ln(q / p))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        per_tag(union_with_label("side", datasets))
        .withColumn("stars", nearest_half_star(rating))
        .groupBy("genre")
        .agg(
            *(F.sum(_rows(side)).alias(f"n_{side}") for side in datasets),
            (means["feed"] - means["train"]).alias("mean_shift"),
            *(_smoothed_proportions(_rows(side)).alias(side) for side in datasets),
        )
        .withColumn("psi", when(col("mean_shift").isNotNull(), psi))
        .drop(*datasets)
    )


def _rows(side: str) -> Column:
    return when(col("side") == side, col("count")).otherwise(0)


def _smoothed_proportions(row_count: Column) -> Column:
    counts = array(
        *(F.sum(when(col("stars") == stars, row_count)) for stars in RATING_VALUES)
    )
    total = F.sum(row_count) + _PSEUDO_COUNT * len(RATING_VALUES)
    return transform(counts, lambda count: (zeroifnull(count) + _PSEUDO_COUNT) / total)
