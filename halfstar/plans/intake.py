"""Ingestion jobs for a raw export: a folder containing ``ratings.dat`` and ``movies.dat``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64, zeroifnull

from halfstar.operators.audits import check_coverage, classify_rating_lines
from halfstar.operators.enrich import enrich_with_movies
from halfstar.operators.frames import union_with_label, store
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.operators.split import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    split_by_condition,
    split_ratings,
)
from halfstar.session import run_concurrently
from halfstar.sources.tables import ENRICHED_COLUMNS, RATING_COLUMNS
from halfstar.sources.text import (
    MOVIES_FILE,
    RATINGS_FILE,
    fingerprint_export,
    malformed_movie_lines,
    malformed_ratings,
    parse_rating_lines,
    read_export,
    well_formed_movies,
    well_formed_ratings,
)
from halfstar.sources.versions import Version, VersionedFolder


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input; nothing is published."""


def validate_export(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Version:
    """Write valid lines to a typed ``ratings`` table and the rest to ``quarantine`` with reasons."""
    rating_lines, movie_lines = read_export(spark, input_folder)
    classified_df = store(classify_rating_lines(rating_lines, movie_lines))
    valid_df, invalid_df = split_by_condition(classified_df, col("reason").isNull())
    with VersionedFolder(spark, output_folder).draft() as version:
        version.write(
            {
                "ratings": valid_df.select(*RATING_COLUMNS),
                "quarantine": invalid_df.drop(*RATING_COLUMNS),
            }
        )
        quarantine_count_df = version.read("quarantine").agg(
            zeroifnull(F.sum("n_lines"))
        )
        count_actions = [
            rating_lines.count,
            version.read("ratings").count,
            quarantine_count_df.collect,
        ]
        n_read, n_valid, [(n_invalid,)] = run_concurrently(spark, count_actions)
        if n_valid + n_invalid != n_read:
            raise ReconciliationError(
                f"{n_read} lines gave {n_valid} sound, {n_invalid} faulty"
            )
        version.notes.update(sound_lines=n_valid, quarantined_lines=n_invalid)
    return version


def build_snapshot(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Version:
    """Split an export into the training, validation and movie tables used by experiments.

    Malformed lines go to ``quarantine``. Both rating tables keep the ``drawn`` column. During the
    split, ratings carry only a hash of the movie's title and genres; the text is joined back last.
    """
    snapshot_params = _build_snapshot_params(spark, input_folder, fraction, seed)
    rating_lines, movie_lines = read_export(spark, input_folder)
    line_if_malformed = when(col("fault").isNotNull(), col("line"))
    parsed_df = store(
        parse_rating_lines(rating_lines).withColumn("line", line_if_malformed)
    )
    malformed_by_file = {
        RATINGS_FILE: malformed_ratings(parsed_df),
        MOVIES_FILE: malformed_movie_lines(movie_lines),
    }
    with VersionedFolder(spark, output_folder).draft(recipe=snapshot_params) as version:
        version.write(
            {
                "movies": well_formed_movies(movie_lines),
                "quarantine": union_with_label("file", malformed_by_file),
            }
        )
        movies = version.read("movies").withColumn("entry", xxhash64("title", "genres"))
        ratings = enrich_with_movies(
            well_formed_ratings(parsed_df), movies.select("movie_id", "entry")
        )
        split_df = split_ratings(ratings, fraction, seed)
        movie_dim = Dimension.pin(movies.distinct(), "movie_id", "entry")
        split_df = join_dimensions(split_df, movie_dim, skewed_like=ratings).select(
            *ENRICHED_COLUMNS, "drawn", "split"
        )
        train, validation = split_by_condition(split_df, col("split") == "train")
        version.write(
            {
                "train_ratings": train.drop("split"),
                "validation_ratings": validation.drop("split"),
            }
        )
        version.notes.update(_reconcile_snapshot(ratings, version))
    return version


def ensure_snapshot(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Version:
    """Reuse the current snapshot if its input files and parameters match, or build a new one."""
    current = VersionedFolder(spark, output_folder).current()
    if current and current.notes.get("recipe") == _build_snapshot_params(
        spark, input_folder, fraction, seed
    ):
        return current
    return build_snapshot(spark, input_folder, output_folder, fraction, seed)


def _build_snapshot_params(
    spark: SparkSession, input_folder: str, fraction: float, seed: int
) -> dict:
    return {
        "export": fingerprint_export(spark, input_folder),
        "fraction": fraction,
        "seed": seed,
    }


def _reconcile_snapshot(ratings: DataFrame, snapshot: Version) -> dict[str, int]:
    """Verify the written split: row counts match and all validation IDs appear in training."""
    coverage_df = check_coverage(
        snapshot.read("train_ratings"), snapshot.read("validation_ratings")
    )
    expected_count, [coverage] = run_concurrently(
        snapshot.spark, [ratings.count, coverage_df.collect]
    )
    counts_match = coverage.n_train + coverage.n_validation == expected_count
    if not counts_match or coverage.n_unseen_user or coverage.n_unseen_movie:
        raise ReconciliationError(
            f"{expected_count} ratings were split into {coverage.asDict()}"
        )
    return {"n_train": coverage.n_train, "n_validation": coverage.n_validation}
