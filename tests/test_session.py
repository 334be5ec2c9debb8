"""Tests for session configuration and shared storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from halfstar.operators.frames import release, store, temporary_tables
from halfstar.session import (
    allow_local_checkpoints,
    get_broadcast_threshold,
    ensure_checkpoint_folder,
    new_temp_path,
    run_concurrently,
)
from tests.support import session_settings


def make_mock_cluster_session(settings, master="yarn"):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_temp_path(session, "job").startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_fallback_requires_local_mode_and_opt_in(monkeypatch, master):
    monkeypatch.setattr("halfstar.session._local_fallbacks", [])
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(make_mock_cluster_session({}, "local[2]"))
    allow_local_checkpoints(lambda: "scratch")
    assert (
        ensure_checkpoint_folder(make_mock_cluster_session({}, "local[2]")) == "scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(make_mock_cluster_session({}, master))


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("-1", -1), ("1000", 1000), ("10485760b", 10 << 20), ("2MB", 2 << 20)],
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, setting, expected):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == expected


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_temporary_tables_are_deleted_on_exit_unless_retained(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    initial_conf = dict(spark.conf.getAll)
    with temporary_tables(spark) as retain:
        temp_df = store(source_df.distinct())
        retained_df = retain(store(temp_df))
        release(source_df)
    paths = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (source_df, retained_df, temp_df)
    ]
    assert [path.exists() for path in paths] == [
        True,
        True,
        False,
    ] and retained_df.count() == 3
    release(retained_df)
    assert not paths[1].exists()
    assert "true" not in {
        value for key, value in spark.conf.getAll.items() if key not in initial_conf
    }
