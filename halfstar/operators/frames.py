"""Helpers to materialise, aggregate and union DataFrames."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from halfstar.session import (
    ensure_checkpoint_folder,
    new_temp_path,
    get_shuffle_partitions,
)
from halfstar.sources.files import FileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_storage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_frames: ContextVar[list[DataFrame]] = ContextVar("temporary")
_cleanup_lock = threading.Lock()
# Per-session stack of the original cleanup setting, with one entry per active override.
_session_overrides: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job. Thread-safe."""
    with _cleanup_lock:
        saved_settings = _session_overrides.setdefault(spark, [])
        saved_settings.append(
            saved_settings[0] if saved_settings else spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            original_setting = saved_settings.pop()
            if not saved_settings:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss.

    Upstream shuffle files are deleted immediately, so they do not accumulate in long jobs.
    """
    ensure_checkpoint_folder(frame.sparkSession)
    with _shuffle_cleanup(frame.sparkSession):
        # A DataFrame captures the cleanup setting when it is created, so create a new one here.
        return frame.select("*").checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, which is cheaper than :func:`pin` for ratings-sized data.

    The temporary folder is deleted when the DataFrame is released or the application exits.
    """
    folder = new_temp_path(frame.sparkSession, "table")
    with _shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(folder)
    FileSystem(frame.sparkSession, folder).release_at_exit(folder)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    _storage_folders[stored] = folder
    _temporary_frames.get([]).append(stored)
    return stored


def release(frame: DataFrame) -> None:
    """Delete the files of a DataFrame returned by :func:`store`. No-op for any other DataFrame."""
    if folder := _storage_folders.pop(frame, None):
        FileSystem(frame.sparkSession, folder).release(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release tables stored within the block on exit, and delete shuffle files after each job.

    Yields a ``keep`` function that moves a stored table to the enclosing scope, so that it
    outlives the block.
    """

    def keep(stored: DataFrame) -> DataFrame:
        scope_frames.remove(stored)
        parent_frames.append(stored)
        return stored

    scope_frames = []
    parent_frames = _temporary_frames.get([])
    token = _temporary_frames.set(scope_frames)
    try:
        with _shuffle_cleanup(spark):
            yield keep
    finally:
        _temporary_frames.reset(token)
        for stored in scope_frames:
            release(stored)


def pin_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint with :func:`pin`, collecting global aggregates in the same pass."""
    observation = Observation()
    return pin(frame.observe(observation, *alias_columns(aggregates))), observation.get


def store_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise with :func:`store`, collecting global aggregates in the same pass."""
    observation = Observation()
    return (
        store(frame.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def repartition_by_hash(frame: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions. Use before a step that expands rows."""
    return frame.repartition(
        get_shuffle_partitions(frame.sparkSession), xxhash64(*columns)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_by(frame: DataFrame, keys: Iterable[str], *columns: str) -> DataFrame:
    """Group by ``keys`` and sum ``columns``, preserving their names."""
    return frame.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_with_label(label: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(
        frame.select(lit(name).alias(label), "*") for name, frame in frames.items()
    )
