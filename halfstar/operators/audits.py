"""Data quality checks for raw rating lines, the movie catalogue and train/validation splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from halfstar.functions.ratings import is_on_scale
from halfstar.operators.frames import sum_by, union_all
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.sources.tables import ENRICHED_COLUMNS, USER_MOVIE_KEY, RATING_COLUMNS
from halfstar.sources.text import parse_rating_lines, well_formed_movies

_TRAILING_YEAR_PATTERN = r"\([0-9]{4}\)\z"
_TAG_CHARACTER_PATTERN = r"[^|]"


def classify_rating_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its parsed fields, its count ``n_lines`` and a ``reason``.

    The reason is the first that applies of 'field_count', 'bad_number', 'off_scale',
    'unknown_movie' and 'repeated'. It is null for a valid line.
    """
    movie_ids = well_formed_movies(movie_lines).select("movie_id").distinct()
    known_movies = Dimension.pin(movie_ids.withColumn("listed", lit(True)), "movie_id")
    distinct_lines = rating_lines.groupBy("line").agg(count("*").alias("n_lines"))
    reason = (
        when(col("fault").isNotNull(), col("fault"))
        .when(~is_on_scale(col("rating")), "off_scale")
        .when(col("listed").isNull(), "unknown_movie")
        .when(col("n_lines") > 1, "repeated")
    )
    parsed_df = parse_rating_lines(distinct_lines)
    joined_df = join_dimensions(
        parsed_df, known_movies, skewed_like=parse_rating_lines(rating_lines)
    )
    return joined_df.select("line", reason.alias("reason"), "n_lines", *RATING_COLUMNS)


def audit_catalogue(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per ``movie_id`` and ``problem``, with the ``n_ratings`` affected.

    Problems are 'no_year', 'no_genres', 'shared_title' and 'never_rated' for catalogue movies, and
    'not_listed' for rated ids that are missing from the catalogue.
    """
    duplicate_titles = (
        movies.filter(col("title") != "")
        .groupBy("title")
        .agg((count("*") > 1).alias("shared_title"))
        .filter("shared_title")
    )
    movie_flags = join_dimensions(
        movies, Dimension.pin(duplicate_titles, "title")
    ).select(
        "movie_id",
        _is_null_or_unmatched("title", _TRAILING_YEAR_PATTERN).alias("no_year"),
        _is_null_or_unmatched("genres", _TAG_CHARACTER_PATTERN).alias("no_genres"),
        "shared_title",
    )
    rating_counts = ratings.dropna(subset="movie_id").groupBy("movie_id").count()
    problem_cols = ["no_year", "no_genres", "shared_title", "never_rated", "not_listed"]
    return (
        movie_flags.join(rating_counts, "movie_id", "full")
        .withColumns({"never_rated": isnull("count"), "not_listed": isnull("no_year")})
        .unpivot(["movie_id", "count"], problem_cols, "problem", "applies")
        .filter("applies")
        .select("movie_id", "problem", zeroifnull("count").alias("n_ratings"))
    )


def check_coverage(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return one row with the split sizes and counts of validation rows with an unseen user or movie."""
    return _totals(_compute_coverage(_union_splits(train, validation)))


def check_split(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the :func:`check_coverage` metrics plus counts of leaked rows and inconsistent movies.

    A validation row is leaked if the training set contains its user-movie pair (``n_shared_pair``)
    or the entire row (``n_shared_row``). Text columns are compared only for rows of shared pairs.
    """
    combined_df = _union_splits(train, validation)
    in_both = (col("n_train") > 0) & (col("n_validation") > 0)
    shared_pairs = Dimension.pin(
        _sum_split_counts(combined_df, *USER_MOVIE_KEY).filter(in_both), *USER_MOVIE_KEY
    )
    candidate_rows = join_dimensions(
        combined_df, shared_pairs.select(), how="left_semi"
    )
    shared_rows = _sum_split_counts(candidate_rows, *ENRICHED_COLUMNS).filter(in_both)
    metadata_counts = (
        combined_df.select("movie_id", "title", "genres")
        .distinct()
        .groupBy("movie_id")
        .count()
    )
    metric_dfs = [
        shared_pairs.frame.select(col("n_validation").alias("n_shared_pair")),
        shared_rows.select(col("n_validation").alias("n_shared_row")),
        metadata_counts.select(
            (col("count") > 1).cast("int").alias("n_inconsistent_movies")
        ),
    ]
    return _totals([*_compute_coverage(combined_df), *metric_dfs])


def _is_null_or_unmatched(column: str, pattern: str) -> Column:
    return col(column).isNull() | ~col(column).rlike(pattern)


def _union_splits(train: DataFrame, validation: DataFrame) -> DataFrame:
    return union_all(
        df.withColumns(
            {"n_train": lit(1 - is_validation), "n_validation": lit(is_validation)}
        )
        for is_validation, df in enumerate((train, validation))
    )


def _sum_split_counts(df: DataFrame, *keys: str) -> DataFrame:
    return sum_by(df, keys, "n_train", "n_validation")


def _compute_coverage(df: DataFrame) -> list[DataFrame]:
    n_unseen = when(col("n_train") == 0, col("n_validation"))
    return [
        _sum_split_counts(df, "user_id").select(
            "n_train", "n_validation", n_unseen.alias("n_unseen_user")
        ),
        _sum_split_counts(df, "movie_id").select(n_unseen.alias("n_unseen_movie")),
    ]


def _totals(metric_dfs: list[DataFrame]) -> DataFrame:
    combined_df = union_all(metric_dfs)
    return combined_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns)
    )
