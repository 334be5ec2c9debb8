"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from tests.samples import make_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Disable the JVM's optimizing JIT compiler, which only adds overhead for short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start workers outside the repository so that, as on a cluster, they cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("halfstar tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def supplied_odd_data() -> str:
    """Return the path of the small dataset with nulls and duplicates, or else the regular one."""
    return (
        _get_test_data_path("odd")
        if os.path.isdir(_get_test_data_path("odd"))
        else _get_test_data_path("sf0.01")
    )


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to simulate tables that exceed the broadcast threshold."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
