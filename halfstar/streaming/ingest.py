"""Streaming jobs that ingest and upsert ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.enrich import build_movie_dimension
from halfstar.operators.lookup import join_dimensions
from halfstar.operators.upsert import latest_per_pair
from halfstar.sources.replay import Inbox
from halfstar.sources.running import UpsertTable
from halfstar.sources.tables import (
    ENRICHED_SCHEMA,
    FEED_SCHEMA,
    LINE_SCHEMA,
    USER_MOVIE_KEY,
    literal_table,
)
from halfstar.sources.text import (
    malformed_ratings,
    parse_rating_lines,
    well_formed_ratings,
)
from halfstar.sources.versions import VersionedFolder
from halfstar.streaming.runner import (
    upsert_stream,
    read_feed,
    read_file_stream,
    run_batches,
)


def ingest_rating_files(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    movies: DataFrame,
    interval: str | None = None,
) -> DataFrame:
    """Ingest text files into ``ratings`` (enriched rows) and ``quarantine`` (malformed lines).

    Each batch is parsed once, checked for skewed movie IDs, and appended to both tables atomically
    in one version. Returns all ratings ingested so far.
    """
    output = VersionedFolder(spark, output_folder)
    movie_dim = build_movie_dimension(movies)

    def commit(lines: DataFrame, progress: dict) -> None:
        parsed = parse_rating_lines(lines).persist()
        try:
            ratings = well_formed_ratings(parsed)
            enriched = join_dimensions(ratings, movie_dim.narrowed(ratings))
            output.publish(
                {"ratings": enriched, "quarantine": malformed_ratings(parsed)},
                progress=progress,
            )
        finally:
            parsed.unpersist()

    run_batches(
        read_file_stream(spark, inbox, "text", LINE_SCHEMA),
        output_folder,
        commit,
        interval,
    )
    current = output.current()
    return (
        current.read_appended("ratings")
        if current
        else literal_table(spark, [], ENRICHED_SCHEMA)
    )


def latest_ratings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of the latest rating per user and movie.

    Ties on ``ts`` are broken by the latest ``received_at``, then by the highest ``rating``.
    """
    return UpsertTable(spark, folder, FEED_SCHEMA, USER_MOVIE_KEY, _deduplicate_ratings)


def track_latest_ratings(
    spark: SparkSession, inbox: Inbox, output_folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie, handling late, duplicate and corrected rows."""
    table = latest_ratings_table(spark, output_folder)
    return upsert_stream(table, read_feed(spark, inbox), _deduplicate_ratings, interval)


def _deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    return latest_per_pair(ratings, ("ts", "received_at", "rating"))
