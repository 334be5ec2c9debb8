"""Tests for the models' shuffle and disk usage, and that optimising it preserves results."""

import time
import tracemalloc
from contextlib import nullcontext
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from halfstar.models import grid
from halfstar.models.effects import EffectModel, fit_effects
from halfstar.models.grid import ALL_EFFECTS, MOVIE_AND_USER, USER
from halfstar.models.tuning import (
    FINE_PENALTIES,
    ablate_effects,
    cross_validate_penalty,
    sweep_penalty,
)
from halfstar.operators import clustering, frames
from halfstar.operators.lookup import Gathered
from halfstar.plans.retraining import retrain_model
from halfstar.queries import feeds
from halfstar.session import ensure_checkpoint_folder, run_concurrently
from halfstar.sources.tables import read_train
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
)


@pytest.fixture
def shuffle_bytes(spark):
    """Return a function that measures the size of the test's shuffle files still on disk."""
    block_manager = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv").get().blockManager()
    )
    local_dirs = [
        Path(path) for path in block_manager.diskBlockManager().localDirsString()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def measure_bytes():
        # Spark deletes shuffle files asynchronously.
        time.sleep(1)
        return sum(
            file.stat().st_size for file in list_shuffle_files() - existing_files
        )

    existing_files = list_shuffle_files()
    return measure_bytes


def make_four_entries_per_user(spark, n_users, n_movies):
    movie_expr = f"pmod(xxhash64(id DIV 4) DIV 2 + id % 4, {n_movies}) AS movie_id"
    columns = "0 AS fold", "id DIV 4 AS user_id", movie_expr, "sin(id) AS residual"
    return frames.store(spark.range(4 * n_users).selectExpr(*columns))


def test_concurrent_jobs_clean_up_shuffle_files_and_preserve_session_config(
    spark, shuffle_bytes
):
    original_setting = spark.conf.get(frames._SHUFFLE_CLEANUP)
    dfs = [spark.range(20_000 * n).repartition(4, "id") for n in range(1, 5)]
    jobs = list(map(partial, [frames.pin, frames.store] * 2, dfs))
    materialized_dfs = run_concurrently(spark, jobs)
    assert shuffle_bytes() == 0
    assert spark.conf.get(frames._SHUFFLE_CLEANUP) == original_setting
    assert [df.count() for df in materialized_dfs] == [20_000, 40_000, 60_000, 80_000]


@pytest.fixture
def moved_bytes(monkeypatch, shuffle_bytes):
    """Disable shuffle cleanup and return a function that measures the total bytes shuffled."""
    monkeypatch.setattr(frames, "_shuffle_cleanup", nullcontext, raising=False)
    return shuffle_bytes


@pytest.fixture
def scattered(spark, no_broadcasts):
    """Yield 20,000 synthetic ratings where a user's rows rarely share a partition after a join."""
    movie_expr = "pmod(xxhash64(id), 500)"
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(20_000, numPartitions=2).selectExpr(
            "id DIV 8 AS user_id",
            f"{movie_expr} AS movie_id",
            "(1 + pmod(hash(id), 10)) / 2 AS rating",
            "id AS ts",
            f"concat('Film (', 1990 + {movie_expr} % 2, ')') AS title",
            f"concat('Genre ', {movie_expr} % 3) AS genres",
        )


def test_cross_validation_shuffles_per_user_sums_for_55_fold_penalty_pairs(
    scattered, moved_bytes
):
    assert len(cross_validate_penalty(scattered).collect()) == 11
    assert moved_bytes() < 20_000 * 250


def test_grouped_ratings_match_broadcast_join_for_skewed_and_null_users(
    spark, scattered
):
    user_expr = (
        "CASE ts % 7 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE user_id END AS user_id"
    )
    train = scattered.selectExpr(user_expr, *scattered.columns[1:])
    grouped_scores = collect_rows(
        cross_validate_penalty(train, penalties=[0, 3], folds=2)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        assert_same_rows(
            grouped_scores, cross_validate_penalty(train, penalties=[0, 3], folds=2)
        )


def test_four_effect_sweep_shuffles_ratings_once_per_id_column(scattered, moved_bytes):
    assert (
        len(
            sweep_penalty(scattered, scattered.filter("ts < 99"), ALL_EFFECTS).collect()
        )
        == 11
    )
    assert moved_bytes() < 20_000 * 100


def test_nearest_centroids_are_exact_without_densifying_points():
    rng = np.random.default_rng(0)
    indices = rng.integers(0, 256, (5000, 4))
    values = rng.normal(size=(5000, 4))
    dense = np.zeros((5000, 256))
    np.add.at(
        dense,
        (np.arange(5000)[:, None], indices),
        np.rint(values * clustering._FIXED_POINT_SCALE),
    )
    batch = pa.record_batch({"axes": indices.tolist(), "values": values.tolist()})
    tracemalloc.start()
    try:
        clusters, distances = clustering._SparsePointBatch(batch, 256).nearest(
            dense[:10]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.stack(
        [np.square(dense - centroid).sum(axis=1) for centroid in dense[:10]]
    )
    assert clusters.tolist() == expected.argmin(axis=0).tolist()
    assert distances == pytest.approx(expected.min(axis=0), rel=1e-12, abs=0)
    assert peak_bytes < dense.nbytes / 3


def test_sweep_shuffles_per_user_sums_for_41_penalties(scattered, moved_bytes):
    scores = sweep_penalty(
        scattered, scattered.filter("ts < 99"), MOVIE_AND_USER, FINE_PENALTIES
    )
    assert len(scores.collect()) == 41
    assert moved_bytes() < 20_000 * 120


def test_ablation_reuses_lookups_across_both_effect_orders(scattered, moved_bytes):
    assert len(ablate_effects(scattered, scattered.filter("ts < 99")).collect()) == 6
    assert moved_bytes() < 20_000 * 120


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the tables the test has stored and not yet released."""
    checkpoint_dir = Path(urlparse(ensure_checkpoint_folder(spark)).path)
    existing_tables = set(checkpoint_dir.glob("table-*"))
    return lambda: set(checkpoint_dir.glob("table-*")) - existing_tables


def test_retraining_groups_ratings_once_for_both_models(
    spark, tiny_data, tmp_path, monkeypatch
):
    grouping_keys = []

    def gathered_spy(df, key, *args):
        grouping_keys.append(key)
        return Gathered(df, key, *args)

    monkeypatch.setattr(grid, "Gathered", gathered_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        version = retrain_model(spark, tiny_data, str(tmp_path))
    assert grouping_keys == [USER.key]
    assert_same_rows(
        version.read("scores"), run_sql(feeds.RETRAIN_AND_PROMOTE_SQL, tiny_data)
    )
    current_model = EffectModel.read_from(version, "current")
    standalone_model = fit_effects(read_train(spark, tiny_data), lam=current_model.lam)
    assert_same_rows(current_model.levels(), standalone_model.levels())


def test_extra_penalties_for_last_effect_do_not_increase_shuffle_size(
    scattered, moved_bytes
):
    sweep = partial(sweep_penalty, scattered, scattered, MOVIE_AND_USER)
    coarse_scores = sweep(FINE_PENALTIES[:2])
    assert len(coarse_scores.collect()) == 2
    coarse_bytes = moved_bytes()
    fine_scores = sweep(FINE_PENALTIES)
    assert len(fine_scores.collect()) == 41
    assert moved_bytes() < 2.05 * coarse_bytes


@pytest.mark.parametrize(
    "user", ["user_id", "IF(ts % 3 = 0, -1, user_id)", "nullif(user_id, 5)"]
)
def test_partition_local_sums_match_broadcast_join_for_any_user_distribution(
    spark, scattered, user
):
    ratings_df = scattered.selectExpr(f"{user} AS user_id", *scattered.columns[1:])
    sweep = partial(sweep_penalty, ratings_df, ratings_df, MOVIE_AND_USER, [0, 3])
    partition_local_scores = collect_rows(sweep())
    assert all(score > 0 for _, score in partition_local_scores)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        assert_same_rows(partition_local_scores, sweep())


def test_second_movie_effect_is_fitted_from_aggregates_despite_inconsistent_titles(
    spark, scattered, monkeypatch
):
    title_expr = "IF(ts % 11 = 0, NULL, title) AS title"
    ratings_df = scattered.selectExpr(*scattered.drop("title").columns, title_expr)
    grouping_keys = []

    def gathered_spy(df, key, *args):
        grouping_keys.append(key)
        return Gathered(df, key, *args)

    monkeypatch.setattr(grid, "Gathered", gathered_spy)
    preaggregated_scores = collect_rows(
        ablate_effects(ratings_df, ratings_df.filter("ts < 999"))
    )
    assert grouping_keys == [USER.key]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64m"}):
        assert_same_rows(
            preaggregated_scores,
            ablate_effects(ratings_df, ratings_df.filter("ts < 999")),
        )
