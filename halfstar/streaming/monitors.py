"""Streaming jobs that maintain small dashboard tables, each fully rewritten on every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt

from halfstar.functions.metrics import meets_target
from halfstar.functions.ratings import nearest_half_star, utc_date
from halfstar.models.effects import EffectModel
from halfstar.models.grid import MOVIE_AND_USER
from halfstar.operators.enrich import build_movie_dimension
from halfstar.operators.frames import sum_by
from halfstar.operators.genres import per_tag
from halfstar.operators.lookup import join_dimensions
from halfstar.sources.replay import Inbox
from halfstar.sources.running import UpsertTable
from halfstar.streaming.runner import upsert_stream, read_feed

_GENRE_SCHEMA = "genre STRING, stars DOUBLE, n BIGINT"
_DAILY_SCHEMA = (
    "rating_day DATE, n BIGINT, error DOUBLE, squared_error DOUBLE, "
    "mean_error DOUBLE, rmse DOUBLE, meets_target BOOLEAN"
)


def genre_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of rating counts ``n`` by ``genre`` and ``stars`` (nearest half star)."""
    keys = ["genre", "stars"]
    return UpsertTable(
        spark, folder, _GENRE_SCHEMA, keys, _merge_genre_counts, stays_small=True
    )


def track_genre_counts(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    movies: DataFrame,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the rating distribution per genre, ignoring movies missing from ``movies``."""
    movie_dim = build_movie_dimension(movies.select("movie_id", "genres"))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        stars = nearest_half_star(col("rating")).alias("stars")
        counts = batch.groupBy("movie_id", stars).agg(count("*").alias("n"))
        return _merge_genre_counts(
            per_tag(join_dimensions(counts, movie_dim.narrowed(batch), how="inner"))
        )

    table = genre_counts_table(spark, output_folder)
    return upsert_stream(table, read_feed(spark, inbox), aggregate_batch, interval)


def daily_error_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of prediction error metrics, with one row per ``rating_day``.

    Each row holds ``n``, the error sums, ``mean_error``, ``rmse`` and ``meets_target``.
    """
    keys = ["rating_day"]
    return UpsertTable(
        spark, folder, _DAILY_SCHEMA, keys, _merge_daily_errors, stays_small=True
    )


def track_daily_error(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    model: EffectModel,
    interval: str | None = None,
) -> DataFrame:
    """Track the prediction error of a frozen model's movie and user effects per UTC day.

    Late-arriving rows update the metrics for their event date.
    """
    frozen_model = model.leading(MOVIE_AND_USER)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        timestamped = batch.dropna(subset="ts")
        errors = (
            frozen_model.narrowed(timestamped)
            .residuals(timestamped, allow_unseen=True)
            .select(
                utc_date(col("ts")).alias("rating_day"),
                lit(1).alias("n"),
                "error",
                F.pow("error", 2).alias("squared_error"),
            )
        )
        return _merge_daily_errors(errors)

    table = daily_error_table(spark, output_folder)
    return upsert_stream(
        table,
        read_feed(spark, inbox),
        aggregate_batch,
        interval,
        frozen_model.describe(),
    )


def _merge_genre_counts(counts: DataFrame) -> DataFrame:
    return sum_by(counts, ["genre", "stars"], "n")


def _merge_daily_errors(errors: DataFrame) -> DataFrame:
    rmse = sqrt(col("squared_error") / col("n"))
    return sum_by(errors, ["rating_day"], "n", "error", "squared_error").withColumns(
        {
            "mean_error": col("error") / col("n"),
            "rmse": rmse,
            "meets_target": meets_target(rmse),
        }
    )
