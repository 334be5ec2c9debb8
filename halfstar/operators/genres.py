"""Rating aggregations by genre.

Where possible, rows are pre-aggregated by the full genre string before it is exploded into tags.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sqrt, when

from halfstar.functions.catalogue import genre_tags, matching_patterns, release_year

FEATURED_GENRES = ("Drama", "Comedy", "Thriller", "Romance")


def per_tag(frame: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per tag, in the ``genre`` column."""
    return frame.withColumn("genre", explode(genre_tags()))


def match_genres(
    frame: DataFrame, patterns: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return one row per ``pattern`` found anywhere in a row's ``genres``, using a single scan."""
    matches = matching_patterns(col("genres"), patterns)
    return frame.select(explode(matches).alias("pattern"), "*")


def distinct_genre_strings(frame: DataFrame) -> DataFrame:
    """Return the distinct ``genres`` strings without splitting them."""
    return frame.select("genres").distinct()


def distinct_genre_tags(frame: DataFrame) -> DataFrame:
    """Return the distinct tags in a ``genre`` column."""
    return per_tag(distinct_genre_strings(frame)).select("genre").distinct()


def genre_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``n``, ``n_movies``, ``mean_rating`` and the sample ``sd_rating`` per ``genre``."""
    moments = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    n, total = col("n"), col("total")
    # Sums of half-star ratings and their squares are exact, so the one-pass formula is safe here.
    variance = greatest(col("squares") - total * (total / n), lit(0.0)) / (n - 1)
    return (
        ratings.groupBy("movie_id", "genres")
        .agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.sum(col("rating") * col("rating")).alias("squares"),
        )
        .transform(per_tag)
        .groupBy("genre", "movie_id")
        .agg(*moments)
        .groupBy("genre")
        .agg(*moments, count("movie_id").alias("n_movies"))
        .select(
            "genre",
            "n",
            "n_movies",
            (total / n).alias("mean_rating"),
            when(n > 1, sqrt(variance)).alias("sd_rating"),
        )
    )


def genre_year_means(ratings: DataFrame) -> DataFrame:
    """Compute ``mean_rating`` per ``genre`` and ``release_year``."""
    return (
        ratings.groupBy("genres", release_year().alias("release_year"))
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .transform(per_tag)
        .groupBy("genre", "release_year")
        .agg((F.sum("total") / F.sum("n")).alias("mean_rating"))
    )
