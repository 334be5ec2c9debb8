"""Spark session setup, configuration helpers and shared temporary storage."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
RECOMMENDED_SETTINGS = {
    # The JVM and Python each hold several off-heap copies of an Arrow batch.
    ARROW_BATCH_SETTING: "7m",
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_JOBS = 8

_checkpoint_lock = threading.Lock()
_local_fallbacks: list[Callable[[], str]] = []


def build_session(
    name: str = "halfstar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAppName(name).setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> bool:
    """Set the recommended Arrow batch size if none is configured; return True if it was applied."""
    if is_unset := spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING])
    return is_unset


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_arrow_batches` for the duration of a ``with`` block."""
    was_unset = limit_arrow_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(ARROW_BATCH_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def allow_local_checkpoints(make_folder: Callable[[], str]) -> None:
    """Name a source of folders for single-machine sessions without ``spark.checkpoint.dir``."""
    _local_fallbacks[:] = [make_folder]


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, activating it if needed.

    A cluster must have that setting, because intermediate tables have to outlive any one machine.
    """
    context = spark.sparkContext
    with _checkpoint_lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder and not (
                _local_fallbacks and re.match(r"local($|\[)", context.master)
            ):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(folder or _local_fallbacks[0]())
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for this application's temporary files."""
    return f"{ensure_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
