"""Queries that create a train/validation split, handle cold-start rows and check its integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.audits import check_split
from halfstar.operators.enrich import (
    append_cold_start_ratings,
    enrich_with_movies,
    filter_known_ratings,
    filter_cold_start_ratings,
)
from halfstar.operators.frames import union_with_label
from halfstar.operators.split import (
    sample_stratified_holdout,
    split_by_condition,
    split_ratings,
)
from halfstar.plans.intake import build_snapshot
from halfstar.queries import sql_parts as sql
from halfstar.session import new_temp_path
from halfstar.sources.replay import restore_export
from halfstar.sources.tables import (
    ENRICHED_COLUMNS,
    RATING_COLUMNS,
    read_split,
    read_table,
    read_train,
)
from halfstar.sources.versions import VersionedFolder

_SPLIT_COLUMNS = (*ENRICHED_COLUMNS, "drawn", "split")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample stratified by rating quartile and its complement; return their union."""
    flagged_ratings = sample_stratified_holdout(read_table(spark, data_dir, "ratings"))
    sample, complement = split_by_condition(flagged_ratings, col("drawn"))
    output = VersionedFolder(spark, new_temp_path(spark, "holdout"))
    published = output.publish({"sample": sample, "complement": complement})
    return published.read("sample").unionByName(published.read("complement"))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings 90/10 so that every validation user and movie also appears in training.

    Titles and genres are joined after the split to keep them out of its shuffles.
    """
    split = split_ratings(read_table(spark, data_dir, "ratings"))
    return enrich_with_movies(split, read_table(spark, data_dir, "movies")).select(
        *_SPLIT_COLUMNS
    )


def prepare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a snapshot from the raw files, and return its ratings labelled by split."""
    export = restore_export(spark, data_dir)
    snapshot = build_snapshot(spark, export, new_temp_path(spark, "snapshot"))
    splits = {
        name: snapshot.read(f"{name}_ratings") for name in ("train", "validation")
    }
    return union_with_label("split", splits).select(*_SPLIT_COLUMNS)


def semi_join_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new ratings whose user and movie both appear in the training set."""
    return filter_known_ratings(
        _read_new_ratings(spark, data_dir), read_train(spark, data_dir)
    )


SEMI_JOIN_SEEN_SQL = f"SELECT user_id, movie_id, rating, ts FROM new_ratings WHERE {sql.SEEN_IN_TRAIN_PREDICATE}"


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new ratings whose user or movie does not appear in the training set."""
    return filter_cold_start_ratings(
        _read_new_ratings(spark, data_dir), read_train(spark, data_dir)
    )


ANTI_JOIN_REMOVED_SQL = f"""
SELECT user_id, movie_id, rating, ts
FROM new_ratings n ANTI JOIN ({SEMI_JOIN_SEEN_SQL}) k
  ON n.user_id IS NOT DISTINCT FROM k.user_id AND n.movie_id IS NOT DISTINCT FROM k.movie_id
 AND n.rating IS NOT DISTINCT FROM k.rating AND n.ts IS NOT DISTINCT FROM k.ts
"""


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's cold-start ratings to the training set without deduplicating."""
    train = read_train(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return append_cold_start_ratings(train, _read_new_ratings(spark, data_dir), movies)


UNION_ROWS_SQL = f"""
SELECT * FROM train_ratings
UNION ALL
SELECT r.*, title, genres FROM ({ANTI_JOIN_REMOVED_SQL}) r LEFT JOIN movies USING (movie_id)
"""


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved split's rows, unseen ids, leaked rows and movies with conflicting metadata."""
    return check_split(*read_split(spark, data_dir))


SPLIT_INTEGRITY_CHECK_SQL = f"""
SELECT (SELECT count(*) FROM train_ratings) AS n_train,
       (SELECT count(*) FROM validation_ratings) AS n_validation,
       (SELECT count(*) FROM validation_ratings ANTI JOIN train_ratings USING (user_id))
           AS n_unseen_user,
       (SELECT count(*) FROM validation_ratings ANTI JOIN train_ratings USING (movie_id))
           AS n_unseen_movie,
       (SELECT count(*) FROM validation_ratings SEMI JOIN train_ratings USING (user_id, movie_id))
           AS n_shared_pair,
       (SELECT count(*) FROM validation_ratings v SEMI JOIN train_ratings t
            ON v.user_id = t.user_id AND v.movie_id = t.movie_id AND v.rating = t.rating
           AND v.ts = t.ts AND v.title IS NOT DISTINCT FROM t.title
           AND v.genres IS NOT DISTINCT FROM t.genres) AS n_shared_row,
       (SELECT count(*) FROM (
            SELECT movie_id FROM (SELECT DISTINCT movie_id, title, genres FROM {sql.COMBINED_SPLITS})
            GROUP BY movie_id HAVING count(*) > 1)) AS n_inconsistent_movies
"""


def _read_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_ratings").select(*RATING_COLUMNS)
