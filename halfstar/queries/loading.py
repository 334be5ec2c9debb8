"""Queries that load, parse and validate raw text files and saved tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions import catalogue
from halfstar.operators.enrich import enrich_with_movies
from halfstar.operators.frames import union_with_label
from halfstar.plans.intake import validate_export
from halfstar.queries import sql_parts as sql
from halfstar.session import new_temp_path
from halfstar.sources.replay import restore_export, restore_lines
from halfstar.sources.snapshot import Snapshot, load_snapshot, save_snapshot
from halfstar.sources.tables import read_table
from halfstar.sources.text import parse_movie_lines, read_movie_fields, read_ratings


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating text files into four typed columns, with nulls for malformed values."""
    return read_ratings(
        spark, restore_lines(read_table(spark, data_dir, "rating_lines"))
    )


SCAN_RATINGS_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts FROM parsed_ratings WHERE trim(line, ' ') <> ''
"""


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie text files into exactly three string columns."""
    return read_movie_fields(
        spark, restore_lines(read_table(spark, data_dir, "movie_lines"))
    )


SCAN_MOVIES_SQL = f"""
WITH {sql.PARSED_MOVIES_CTE} SELECT id_text AS movie_id, title, genres FROM parsed_movies
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie lines into typed columns, with nulls for malformed ids."""
    return parse_movie_lines(read_table(spark, data_dir, "movie_lines")).drop("line")


CAST_COLUMNS_SQL = (
    f"WITH {sql.PARSED_MOVIES_CTE} SELECT movie_id, title, genres FROM parsed_movies"
)


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw ratings and return each distinct invalid line with its reason and count."""
    export = restore_export(spark, data_dir)
    return validate_export(spark, export, new_temp_path(spark, "validation")).read(
        "quarantine"
    )


VALIDATE_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}, {sql.PARSED_MOVIES_CTE},
counted AS (SELECT *, count(*) AS n_lines FROM parsed_ratings GROUP BY ALL),
judged AS (
    SELECT line, n_lines, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT well_formed THEN 'bad_number'
        WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
        WHEN NOT EXISTS (FROM parsed_movies m WHERE m.movie_id = c.movie_id) THEN 'unknown_movie'
        WHEN n_lines > 1 THEN 'repeated' END AS reason
    FROM counted c)
SELECT line, reason, n_lines FROM judged WHERE reason IS NOT NULL
"""


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both splits and the movies as a snapshot, then reload it and return all rows."""
    snapshot_path = new_temp_path(spark, "snapshot")
    save_snapshot(
        Snapshot(*(read_table(spark, data_dir, t) for t in Snapshot._fields)),
        snapshot_path,
    )
    train, validation, movies = load_snapshot(spark, snapshot_path)
    return union_with_label(
        "source", {"train": train, "validation": validation, "movies": movies}
    )


SCAN_SNAPSHOT_SQL = f"""
SELECT split AS source, user_id, movie_id, rating, ts, title, genres FROM {sql.COMBINED_SPLITS}
UNION ALL SELECT 'movies', NULL, movie_id, NULL, NULL, title, genres FROM movies
"""


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from the end of its title."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select(
        "movie_id", "title", catalogue.release_year().alias("release_year")
    )


RELEASE_YEAR_SQL = (
    f"SELECT movie_id, title, {sql.RELEASE_YEAR} AS release_year FROM movies"
)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title and genres to the ratings, keeping ratings with no matching movie."""
    return enrich_with_movies(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


ENRICH_RATINGS_SQL = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)
