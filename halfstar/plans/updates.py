"""Batch jobs that apply the incremental ``new_ratings`` feed to tables and models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from halfstar.functions.ratings import is_valid_rating, invalid_rating_reason, utc_date
from halfstar.models.effects import DEFAULT_PENALTY, EffectModel, fit_effects
from halfstar.models.grid import MOVIE, MOVIE_AND_USER, USER
from halfstar.operators.enrich import enrich_with_movies
from halfstar.operators.frames import union_with_label, sum_by, union_all
from halfstar.operators.upsert import latest_per_pair, merge_ratings
from halfstar.sources.running import UpsertTable
from halfstar.sources.snapshot import load_tables
from halfstar.sources.tables import (
    FEED_SCHEMA,
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    RATING_SCHEMA,
    literal_table,
)
from halfstar.sources.versions import Version, VersionedFolder

STATE_FOLDER = "state"
_STATE_SCHEMA = f"{FEED_SCHEMA}, n BIGINT"
_FEED_COLUMNS = (*RATING_COLUMNS, "received_at")


def fit_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    lam: float = DEFAULT_PENALTY,
) -> Version:
    """Fit the four-effect model with the given penalty and save it for scoring and streaming."""
    [train] = load_tables(spark, input_folder, "train_ratings")
    return fit_effects(train, lam=lam).save(output_folder)


def score_feed(
    spark: SparkSession, input_folder: str, output_folder: str, model_folder: str
) -> Version:
    """Score the feed with a saved model into ``scored``; ``is_cold`` flags unseen users or movies."""
    feed, movies = load_tables(spark, input_folder, "new_ratings", "movies")
    model = EffectModel.load(spark, model_folder)
    is_cold_start = isnull(USER.symbol) | isnull(MOVIE.symbol)
    scored_df = model.predict(
        enrich_with_movies(feed, movies), allow_unseen=True
    ).select(*RATING_COLUMNS, "prediction", is_cold_start.alias("is_cold"))
    return VersionedFolder(spark, output_folder).publish({"scored": scored_df})


def merge_feed(spark: SparkSession, input_folder: str, output_folder: str) -> Version:
    """Upsert the feed into a table keyed by user and movie, and quarantine invalid rows.

    The first run initialises the table from the input's stored ratings. Each batch is written as a
    separate part, so the cost scales with the batch size. Read the table with ``read_merged_ratings``
    and the invalid rows of all batches with ``read_quarantine``. Invalid rows from a redelivered
    batch are not quarantined again.
    """
    table = _open_merged_table(spark, output_folder)
    for name in (
        ["ratings", "new_ratings"] if table.progress() is None else ["new_ratings"]
    ):
        [batch_df] = load_tables(spark, input_folder, name)
        batch_id = 0 if table.progress() is None else table.progress() + 1
        latest_df = latest_per_pair(batch_df.filter(is_valid_rating())).withColumn(
            "delivery", lit(batch_id)
        )
        invalid_df = union_all(
            [literal_table(spark, [], FEED_SCHEMA), batch_df.filter(~is_valid_rating())]
        )
        seen_fingerprints = (
            VersionedFolder(spark, output_folder).note("fingerprints") or []
        )
        [fingerprint] = batch_df.agg(_fingerprint(batch_df.columns)).first()
        invalid_df = invalid_df.filter(lit(fingerprint not in seen_fingerprints))
        metadata = {"fingerprints": sorted({*seen_fingerprints, fingerprint})}
        version = table.upsert(
            latest_df,
            batch_id,
            metadata,
            quarantine=invalid_df.withColumn("reason", invalid_rating_reason()),
        )
    return version


def read_merged_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user-movie pair's current ``rating`` and ``ts``, and the last batch's ``action``."""
    table = _open_merged_table(spark, folder)
    unchanged_df, unmerged_df = table.read_apart()
    is_latest_batch = col("delivery") == (table.progress() or -1)
    merged_df = merge_ratings(
        unmerged_df.filter(~is_latest_batch), unmerged_df.filter(is_latest_batch)
    )
    return merged_df.unionByName(
        unchanged_df.select(*RATING_COLUMNS, lit("unchanged").alias("action"))
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows rejected by ``merge_feed`` or ``ingest_rating_files``, with a ``reason``."""
    return VersionedFolder(spark, folder).require_current().read_appended("quarantine")


def refresh_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    lam: float = DEFAULT_PENALTY,
) -> Version:
    """Update a movie and user model from the feed in monthly increments, and save it.

    A new rating changes the global mean and therefore every effect. The ``state`` subfolder holds
    the training ratings aggregated per user-movie pair and each feed row with its duplicate count,
    which yields the same model as a full refit. Months with an unchanged fingerprint are skipped.
    Other months add only the rows and duplicates missing from the state, so batches may overlap
    arbitrarily.
    """
    state = UpsertTable(
        spark,
        f"{output_folder}/{STATE_FOLDER}",
        _STATE_SCHEMA,
        _FEED_COLUMNS,
        _sum_duplicate_counts,
    )
    if state.progress() is None:
        [train] = load_tables(spark, input_folder, "train_ratings")
        pair_stats_df = train.groupBy(*USER_MOVIE_KEY).agg(
            avg("rating").alias("rating"), count("rating").alias("n")
        )
        state.upsert(
            union_all([literal_table(spark, [], _STATE_SCHEMA), pair_stats_df]),
            progress={},
        )

    [feed] = load_tables(spark, input_folder, "new_ratings")
    feed = feed.filter(is_valid_rating()).dropna(subset="received_at")
    for month, start_micros, end_micros, fingerprint in _list_monthly_batches(feed):
        applied_fingerprints = state.progress()
        if applied_fingerprints.get(month) != fingerprint:
            in_month = col("received_at").between(
                *(timestamp_micros(lit(t)) for t in (start_micros, end_micros))
            )
            signed_count_dfs = [feed.withColumn("n", lit(1))]
            if month in applied_fingerprints:
                signed_count_dfs.append(
                    state.read_unmerged().withColumn("n", -col("n"))
                )
            missing_df = _sum_duplicate_counts(
                union_all(signed_count_dfs).filter(in_month)
            ).filter("n > 0")
            state.upsert(
                missing_df, progress={**applied_fingerprints, month: fingerprint}
            )
    return fit_effects(state.read_unmerged(), MOVIE_AND_USER, lam, weight="n").save(
        output_folder
    )


def model_parameters(model: EffectModel) -> DataFrame:
    """Return movie and user effects as ``effect``, ``id``, ``n``, ``b``, plus a global mean row."""
    columns = ("id", "n", "b")
    dfs_by_effect = {
        effect.name: model.table(effect).toDF(*columns) for effect in MOVIE_AND_USER
    }
    dfs_by_effect["mean"] = literal_table(
        model.spark, [(None, model.n_train, model.mu)], "id BIGINT, n BIGINT, b DOUBLE"
    )
    return union_with_label("effect", dfs_by_effect)


def _open_merged_table(spark: SparkSession, folder: str) -> UpsertTable:
    deduplicate = partial(latest_per_pair, precedence=("ts", "delivery", "rating"))
    return UpsertTable(
        spark, folder, f"{RATING_SCHEMA}, delivery INT", USER_MOVIE_KEY, deduplicate
    )


def _list_monthly_batches(feed: DataFrame) -> list[tuple[str, int, int, str]]:
    """List each UTC month in order, with its min and max arrival (microseconds) and fingerprint."""
    received_micros = unix_micros("received_at")
    month = trunc(utc_date(unix_seconds("received_at")), "month").cast("string")
    months_df = feed.groupBy(month).agg(
        F.min(received_micros), F.max(received_micros), _fingerprint(_FEED_COLUMNS)
    )
    return sorted(months_df.collect())


def _fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate combining the row count with an order-independent checksum."""
    checksum = F.sum(xxhash64(isnull("ts"), *columns).cast("decimal(28)"))
    return concat_ws("/", count("*"), checksum)


def _sum_duplicate_counts(rows: DataFrame) -> DataFrame:
    return sum_by(rows, _FEED_COLUMNS, "n")
