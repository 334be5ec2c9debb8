"""Jobs that update served models from the feed: champion/challenger retraining and user fold-in."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds

from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import SECONDS_PER_DAY, is_valid_rating
from halfstar.models.effects import EffectModel
from halfstar.models.factors import (
    FOLD_IN_PENALTY,
    FactorSettings,
    ResidualMatrix,
    fold_in,
)
from halfstar.models.grid import (
    ALL_EFFECTS,
    MOVIE,
    USER,
    EffectGrid,
    Variant,
    fit_grid,
    with_effect_keys,
)
from halfstar.models.tuning import PENALTIES, SCORE_DECIMALS, select_best_penalty
from halfstar.operators.enrich import enrich_with_movies
from halfstar.operators.frames import union_with_label, store, temporary_tables
from halfstar.operators.lookup import Dimension, join_dimensions
from halfstar.session import run_concurrently
from halfstar.sources.snapshot import load_tables
from halfstar.sources.tables import SPLIT_TABLES, literal_table
from halfstar.sources.versions import Version, VersionedFolder

TEST_DAYS = 7

_TRAINING_FILTERS = {"current": "NOT from_feed", "candidate": "true"}
_SCORE_SCHEMA = (
    "model STRING, n_fit BIGINT, mu DOUBLE, lam DOUBLE, validation_rmse DOUBLE, n_test BIGINT,"
    " test_rmse DOUBLE, serving BOOLEAN"
)


class _ScoredModel(NamedTuple):
    model: EffectModel
    validation_rmse: float | None
    n_test: int
    test_rmse: float | None


def retrain_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    test_days: int = TEST_DAYS,
) -> Version:
    """Retune and refit with the feed, and serve the new model only if its test RMSE is lower.

    The test set is the feed's last ``test_days`` UTC days by arrival time. The 'current' model is
    fitted on the training table, and the 'candidate' also on the rest of the feed. Both are published
    with their ``scores`` in one version, from which ``EffectModel.load`` loads the serving model.
    """
    train, validation, feed, movies = load_tables(
        spark, input_folder, *SPLIT_TABLES, "new_ratings", "movies"
    )
    feed = feed.filter(is_valid_rating())
    max_received_at = feed.agg(F.max(unix_seconds("received_at"))).first()[0] or 0
    test_start = (max_received_at // SECONDS_PER_DAY - test_days + 1) * SECONDS_PER_DAY
    is_test = col("received_at") >= timestamp_seconds(lit(test_start))
    with temporary_tables(spark):
        feed = store(
            _select_training_columns(
                enrich_with_movies(feed, movies),
                is_test.eqNullSafe(True).alias("is_test"),
            )
        )
        train_feed, test = (
            feed.filter(condition).drop("is_test")
            for condition in ("NOT is_test", "is_test")
        )
        scored_models = _train_and_score_models(train, train_feed, validation, test)
    serving_name = (
        "candidate"
        if _outperforms(scored_models["candidate"], scored_models["current"])
        else "current"
    )

    scores = [
        (name, model.n_train, model.mu, model.lam, *metrics, name == serving_name)
        for name, (model, *metrics) in scored_models.items()
    ]
    with VersionedFolder(spark, output_folder).draft() as version:
        for name, scored_model in scored_models.items():
            scored_model.model.write_to(version, name)
        version.write({"scores": literal_table(spark, scores, _SCORE_SCHEMA)})
        version.notes[EffectModel.SERVED] = version.notes[serving_name]
    return version


def fold_in_users(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    lam: float = FOLD_IN_PENALTY,
) -> Version:
    """Write ``vectors`` for users who appear only in the feed, holding the movie factors fixed.

    The first run fits the global mean and the movie factors and saves them in the ``frozen``
    subfolder. Every run loads them from there and includes them unchanged in its output table.
    """
    train, feed = load_tables(spark, input_folder, "train_ratings", "new_ratings")
    frozen_folder = VersionedFolder(spark, f"{output_folder}/frozen")
    frozen_version = frozen_folder.current() or _publish_movie_factors(
        train, frozen_folder
    )
    mu = frozen_version.notes["mu"]
    movie_factors = frozen_version.read("movies")
    known_users = Dimension.pin(train.select(USER.key).distinct(), USER.key)
    new_user_ratings = join_dimensions(
        feed.filter(is_valid_rating()), known_users, how="left_anti"
    )
    user_factors = fold_in(
        new_user_ratings,
        mu,
        Dimension.measure(movie_factors, MOVIE.key),
        frozen_version.notes["length"],
        lam,
    )

    mean_df = literal_table(
        spark,
        [(None, frozen_version.notes["n"], mu, [])],
        "id BIGINT, n BIGINT, bias DOUBLE, factors ARRAY<DOUBLE>",
    )
    dfs_by_kind = {
        "mean": mean_df,
        "movie": movie_factors.toDF(*mean_df.columns),
        "user": user_factors.toDF(*mean_df.columns),
    }
    vectors_df = union_with_label("kind", dfs_by_kind).withColumn(
        "lam", lit(float(lam))
    )
    return VersionedFolder(spark, output_folder).publish(
        {"vectors": vectors_df}, frozen=frozen_version.name
    )


def _publish_movie_factors(train: DataFrame, folder: VersionedFolder) -> Version:
    matrix = ResidualMatrix.build(train)
    model = matrix.factorise(FactorSettings())
    counts_df = matrix.baseline.table(MOVIE).select(MOVIE.key, "n")
    movie_factors = counts_df.join(model.tables[MOVIE].frame, MOVIE.key)
    return folder.publish(
        {"movies": movie_factors},
        mu=model.mu,
        n=matrix.baseline.n_train,
        length=model.length,
    )


def _select_training_columns(ratings: DataFrame, flag_col: Column) -> DataFrame:
    keys = (effect.key for effect in ALL_EFFECTS)
    return with_effect_keys(ratings, ALL_EFFECTS).select(*keys, "rating", flag_col)


def _train_and_score_models(
    train: DataFrame, feed: DataFrame, validation: DataFrame, test: DataFrame
) -> dict[str, _ScoredModel]:
    """Tune and score both four-effect models, treating the effect of any unseen level as 0.

    Both are fitted as variants of one grid, so their shared training rows are shuffled only once.
    """
    combined_df = _select_training_columns(train, lit(False).alias("from_feed"))
    combined_df = combined_df.unionByName(feed.withColumn("from_feed", lit(True)))
    variants = [
        Variant((lam,) * len(ALL_EFFECTS), {"model": name, "lam": lam}, condition)
        for name, condition in _TRAINING_FILTERS.items()
        for lam in PENALTIES
    ]
    grid = fit_grid(combined_df, ALL_EFFECTS, variants)
    curves = {name: {} for name in _TRAINING_FILTERS}
    for name, lam, score in grid.rmse(validation, allow_unseen=True).collect():
        curves[name][lam] = score
    scoring_tasks = [
        partial(_score_model, grid, _TRAINING_FILTERS[name], curves[name], test)
        for name in curves
    ]
    return dict(
        zip(curves, run_concurrently(train.sparkSession, scoring_tasks), strict=True)
    )


def _score_model(
    grid: EffectGrid, fitted_on: str, curve: dict[float, float | None], test: DataFrame
) -> _ScoredModel:
    model = EffectModel.from_grid(
        grid, select_best_penalty(curve) or PENALTIES[0], fitted_on
    )
    residuals_df = model.residuals(test, allow_unseen=True)
    return _ScoredModel(
        model,
        curve[model.lam],
        *residuals_df.agg(count("*"), rmse(col("error"))).first(),
    )


def _outperforms(candidate: _ScoredModel, current: _ScoredModel) -> bool:
    if candidate.test_rmse is None or current.test_rmse is None:
        return False
    return round(candidate.test_rmse, SCORE_DECIMALS) < round(
        current.test_rmse, SCORE_DECIMALS
    )
