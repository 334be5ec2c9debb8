"""Streaming jobs that maintain movie and user effects. Each batch writes only the affected IDs."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.models.effects import DEFAULT_PENALTY, EffectModel
from halfstar.models.grid import MOVIE, MOVIE_AND_USER, USER
from halfstar.operators.frames import pin_with_metrics, sum_by
from halfstar.operators.lookup import join_dimensions
from halfstar.sources.replay import Inbox
from halfstar.sources.running import UpsertTable
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.streaming.runner import upsert_stream, read_feed

_MOVIE_SCHEMA = "movie_id BIGINT, n BIGINT, total DOUBLE"
_USER_SCHEMA = (
    "user_id BIGINT, n_train BIGINT, train_error DOUBLE, n_new BIGINT, error DOUBLE, "
    "n BIGINT, b_u DOUBLE"
)


def track_movie_effects(
    spark: SparkSession, inbox: Inbox, output_folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count, mean and regularized effect, ignoring duplicate ratings.

    The state store holds every distinct rating seen. Each task deduplicates locally before the
    shuffle, so a heavily duplicated rating does not skew the partition that holds its state.
    """
    ratings = read_feed(spark, inbox).select(*RATING_COLUMNS)

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("movie_id").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )

    deduplicated = ratings.mapInArrow(
        deduplicate_locally, ratings.schema
    ).dropDuplicates()
    upsert_stream(
        _movie_totals_table(spark, output_folder),
        deduplicated,
        aggregate_batch,
        interval,
    )
    return read_movie_effects(spark, output_folder)


def read_movie_effects(
    spark: SparkSession, folder: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``movie_id``, ``n``, ``mean_rating`` and ``b_i`` as of the latest batch.

    Every rating changes the global mean and therefore all effects, so they are computed at read
    time to avoid rewriting the whole table.
    """
    n, total = col("n"), col("total")
    totals, metrics = pin_with_metrics(
        _movie_totals_table(spark, folder).read(), mu=F.sum(total) / F.sum(n)
    )
    effect = (total - n * lit(metrics["mu"])) / (n + lam)
    return totals.select(
        "movie_id", n, (total / n).alias("mean_rating"), effect.alias("b_i")
    )


def user_effects_table(
    spark: SparkSession, folder: str, lam: float = DEFAULT_PENALTY
) -> UpsertTable:
    """Return the user effects table, with one row per user in the feed.

    Each row holds the training and feed counts and residual sums, plus ``n`` and ``b_u``.
    """
    return UpsertTable(
        spark, folder, _USER_SCHEMA, [USER.key], partial(_merge_user_totals, lam=lam)
    )


def track_user_effects(
    spark: SparkSession,
    inbox: Inbox,
    output_folder: str,
    model: EffectModel,
    interval: str | None = None,
) -> DataFrame:
    """Keep user effects current, new users included, under a frozen mean and movie effects."""
    frozen_model = model.leading([MOVIE])
    train_error = col(USER.symbol) * (col("n") + model.lam)
    user_effects = model.leading(MOVIE_AND_USER).tables[USER]
    train_totals = user_effects.select(
        col("n").alias("n_train"), train_error.alias("train_error")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        errors = frozen_model.narrowed(batch).residuals(batch, allow_unseen=True)
        per_user = sum_by(
            errors.withColumn("n_new", lit(1)), ["user_id"], "n_new", "error"
        )
        totals = join_dimensions(per_user, train_totals.narrowed(batch))
        return _with_user_effect(
            totals.fillna(0, ["n_train", "train_error"]), model.lam
        )

    table = user_effects_table(spark, output_folder, model.lam)
    return upsert_stream(
        table,
        read_feed(spark, inbox),
        aggregate_batch,
        interval,
        frozen_model.describe(),
    )


def _movie_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    keys = [MOVIE.key]
    return UpsertTable(
        spark,
        folder,
        _MOVIE_SCHEMA,
        keys,
        lambda totals: sum_by(totals, keys, "n", "total"),
    )


def _merge_user_totals(totals: DataFrame, lam: float) -> DataFrame:
    train_aggs = [F.max(name).alias(name) for name in ("n_train", "train_error")]
    feed_aggs = [F.sum(name).alias(name) for name in ("n_new", "error")]
    return _with_user_effect(
        totals.groupBy("user_id").agg(*train_aggs, *feed_aggs), lam
    )


def _with_user_effect(totals: DataFrame, lam: float) -> DataFrame:
    n = col("n_train") + col("n_new")
    effect = (col("train_error") + col("error")) / (n + lam)
    return totals.withColumns({"n": n, USER.symbol: effect})
