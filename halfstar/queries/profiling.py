"""Data profiling queries: schemas, missing values, genres and per-user, movie and year stats."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import genres, profile, sketches
from halfstar.operators.audits import audit_catalogue
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import read_split, read_table, read_train


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored schema and the row and column counts of both splits."""
    return profile.apply_per_split(
        profile.describe_columns, *read_split(spark, data_dir, as_stored=True)
    )


TABLE_PROFILE_SQL = sql.union_all(*(f"""SELECT '{split}' AS split, column_name,
                   replace(lower(column_type), 'varchar', 'string') AS data_type,
                   (SELECT count(*) FROM {split}_ratings) AS n_rows, count(*) OVER ()::INT AS n_cols
            FROM (DESCRIBE {split}_ratings)""" for split in ("train", "validation")))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count missing values (null or NaN) per column in both splits."""
    return profile.apply_per_split(profile.count_missing, *read_split(spark, data_dir))


NULL_AUDIT_SQL = f"""
WITH counts AS (
    SELECT split, count(*) - count(COLUMNS(* EXCLUDE split))
    FROM (SELECT * REPLACE (nullif(rating, 'NaN') AS rating) FROM {sql.COMBINED_SPLITS})
    GROUP BY split)
SELECT split, column_name, n_missing > 0 AS has_missing, n_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE split) INTO NAME column_name VALUE n_missing)
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of each split, with the derived release year."""
    return profile.apply_per_split(profile.preview, *read_split(spark, data_dir))


PREVIEW_ROWS_SQL = f"""
SELECT split,
       row_number() OVER (
           PARTITION BY split
           ORDER BY user_id, movie_id, ts, rating, title NULLS FIRST, genres NULLS FIRST
       )::INT AS row_no,
       user_id, movie_id, rating, ts, title, genres, {sql.RELEASE_YEAR} AS release_year
FROM {sql.COMBINED_SPLITS} QUALIFY row_no <= 6
"""


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that fail data quality checks on year, genres, title or catalogue coverage."""
    movies, ratings = (
        read_table(spark, data_dir, name) for name in ("movies", "ratings")
    )
    return audit_catalogue(movies, ratings)


CATALOGUE_AUDIT_SQL = r"""
WITH problems (movie_id, problem) AS (
    SELECT movie_id, 'no_year' FROM movies
    WHERE NOT regexp_full_match(right(coalesce(title, ''), 6), '\([0-9]{4}\)')
    UNION ALL
    SELECT movie_id, 'no_genres' FROM movies WHERE replace(coalesce(genres, ''), '|', '') = ''
    UNION ALL
    SELECT movie_id, 'shared_title' FROM movies
    WHERE title <> '' QUALIFY count(*) OVER (PARTITION BY title) > 1
    UNION ALL
    SELECT movie_id, 'never_rated' FROM movies ANTI JOIN ratings USING (movie_id)
    UNION ALL
    SELECT DISTINCT movie_id, 'not_listed' FROM ratings ANTI JOIN movies USING (movie_id)
    WHERE movie_id IS NOT NULL)
SELECT p.movie_id, problem, count(r.movie_id) AS n_ratings
FROM problems p LEFT JOIN ratings r ON r.movie_id = p.movie_id GROUP BY ALL
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and global mean of the training ratings."""
    return profile.summarise_ratings(read_train(spark, data_dir))


RATING_SUMMARY_SQL = """
SELECT count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mu
FROM train_ratings
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return profile.rating_stats(read_train(spark, data_dir), "user_id")


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM train_ratings GROUP BY user_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie."""
    return profile.rating_stats(read_train(spark, data_dir), "movie_id")


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM train_ratings GROUP BY movie_id
"""


def year_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per release year."""
    return profile.year_stats(read_train(spark, data_dir))


YEAR_MEAN_RATING_SQL = f"""
SELECT {sql.RELEASE_YEAR} AS release_year, count(*) AS n, avg(rating) AS mean_rating
FROM train_ratings GROUP BY ALL
"""


def filter_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training ratings to Drama, Comedy, Thriller or Romance, one row per match."""
    return genres.match_genres(read_train(spark, data_dir))


FILTER_GENRE_SQL = """
SELECT pattern, t.*
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) p (pattern)
JOIN train_ratings t ON contains(genres, pattern)
"""


def distinct_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genre combinations in the training ratings."""
    return genres.distinct_genre_strings(read_train(spark, data_dir))


DISTINCT_GENRE_SETS_SQL = "SELECT DISTINCT genres FROM train_ratings"


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genre tags in the training ratings."""
    return genres.distinct_genre_tags(read_train(spark, data_dir))


GENRE_VOCABULARY_SQL = (
    f"SELECT DISTINCT {sql.UNNEST_GENRES} AS genre FROM train_ratings"
)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating and movie counts, mean rating and standard deviation per genre."""
    return genres.genre_stats(read_train(spark, data_dir))


GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating
FROM (SELECT *, {sql.UNNEST_GENRES} AS genre FROM train_ratings) GROUP BY genre
"""


def approx_distinct_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre; the null genre is the grand total."""
    return sketches.genre_reach(read_train(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the per-user and per-movie rating count and mean rating."""
    return sketches.activity_quantiles(read_train(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies (at least 0.1% of all ratings) without counting every movie."""
    heavy_hitters = sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), "movie_id"
    )
    return heavy_hitters.withColumnRenamed("n", "approx_n")


APPROX_MOST_RATED_MOVIES_SQL = """
SELECT movie_id, count(*) AS approx_n, sum(count(*)) OVER ()::BIGINT AS n_total
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id QUALIFY 1000 * approx_n >= n_total
"""
