"""Data profiling for ratings tables: schema, missing values, previews and per-key statistics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)

from halfstar.functions.catalogue import release_year
from halfstar.operators.frames import union_with_label
from halfstar.operators.ranking import top_k

PREVIEW_ORDER = ("user_id", "movie_id", "ts", "rating", "title", "genres")


def apply_per_split(
    operator: Callable[[DataFrame], DataFrame], train: DataFrame, validation: DataFrame
) -> DataFrame:
    """Apply an operator to both splits and union the results, labelled by ``split``."""
    return union_with_label(
        "split", {"train": operator(train), "validation": operator(validation)}
    )


def describe_columns(table: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``data_type`` for each column, with ``n_rows`` and ``n_cols``."""
    columns = [
        struct(lit(name).alias("column_name"), lit(dtype).alias("data_type"))
        for name, dtype in table.dtypes
    ]
    return table.agg(count("*").alias("n_rows")).select(
        inline(array(*columns)), "n_rows", lit(len(columns)).alias("n_cols")
    )


def count_missing(table: DataFrame) -> DataFrame:
    """Compute ``has_missing`` and ``n_missing`` (null or NaN) per ``column_name`` in one scan."""
    counts = [
        count_if(_is_missing(name, dtype)).alias(name) for name, dtype in table.dtypes
    ]
    return (
        table.agg(*counts)
        .unpivot([], table.columns, "column_name", "n_missing")
        .select("column_name", (col("n_missing") > 0).alias("has_missing"), "n_missing")
    )


def preview(ratings: DataFrame, rows: int = 6) -> DataFrame:
    """Return the first enriched ratings in a fixed order, with ``row_no`` and ``release_year``."""
    return top_k(ratings, PREVIEW_ORDER, rows).select(
        col("rank").alias("row_no"),
        *ratings.columns,
        release_year().alias("release_year")
    )


def summarise_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``min_rating``, ``max_rating`` and the global mean ``mu``."""
    return ratings.agg(
        count("*").alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        avg("rating").alias("mu"),
    )


def rating_stats(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the row count ``n`` and ``mean_rating`` per key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def year_stats(ratings: DataFrame) -> DataFrame:
    """Compute :func:`rating_stats` per ``release_year``, including the null year."""
    return rating_stats(ratings, release_year().alias("release_year"))


def _is_missing(name: str, dtype: str) -> Column:
    is_null = col(name).isNull()
    return is_null | isnan(name) if dtype in ("float", "double") else is_null
