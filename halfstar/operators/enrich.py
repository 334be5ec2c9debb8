"""Enrich ratings with movie metadata and handle cold-start users and movies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.session import run_concurrently
from halfstar.sources.tables import USER_MOVIE_KEY


def build_movie_dimension(movies: DataFrame) -> Dimension:
    """Build a dimension from a persisted movie table, dropping rows with a null id."""
    return Dimension.measure(movies.filter(col("movie_id").isNotNull()), "movie_id")


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join movie columns onto ratings. Duplicate movie ids produce one row per match."""
    return join_dimensions(ratings, build_movie_dimension(movies))


def filter_known_ratings(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Return held-out rows whose user and movie both appear in training. Null ids never match."""
    return join_dimensions(
        held_out, *_build_known_id_dimensions(train), how="left_semi"
    )


def filter_cold_start_ratings(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Return the held-out rows that :func:`filter_known_ratings` excludes."""
    flagged = join_dimensions(held_out, *_build_known_id_dimensions(train))
    is_cold_start = col("_known_user_id").isNull() | col("_known_movie_id").isNull()
    return flagged.filter(is_cold_start).select(*held_out.columns)


def append_cold_start_ratings(
    train: DataFrame, held_out: DataFrame, movies: DataFrame
) -> DataFrame:
    """Append to the training set the held-out rows that a model fitted on it could not score."""
    return train.unionByName(
        enrich_with_movies(filter_cold_start_ratings(held_out, train), movies)
    )


def _build_known_id_dimensions(train: DataFrame) -> list[Dimension]:
    def build_dimension(key: str) -> Dimension:
        ids = train.select(key).dropna().distinct()
        return Dimension.pin(ids.withColumn(f"_known_{key}", lit(True)), key)

    return run_concurrently(
        train.sparkSession, [partial(build_dimension, key) for key in USER_MOVIE_KEY]
    )
