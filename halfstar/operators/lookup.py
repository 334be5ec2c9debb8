"""Skew-aware joins of a large fact table to dimension tables of movies, users or fitted effects.

Dimensions grow with the data, so each one's size is estimated first. Those within the session's
broadcast threshold are broadcast. Larger ones use a shuffle join with hot keys salted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructType

from halfstar.operators.frames import (
    alias_columns,
    pin_with_metrics,
    store_with_metrics,
)
from halfstar.session import get_broadcast_threshold, get_shuffle_partitions
from halfstar.sources.tables import USER_MOVIE_KEY

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the result.
SKEW_PROBE_FRACTION = 0.01

# Maximum build-side bytes per task for a shuffle hash join; above this, use a sort-merge join.
HASH_BYTES_PER_TASK = 128 * 2**20

# Gathered uses few, large partitions, so later partial aggregation by other keys is effective.
GATHERED_ROWS_PER_TASK = 2**21

_WORD_BYTES = 8
_fan_out_cache: WeakKeyDictionary = WeakKeyDictionary()


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its join ``keys`` and an upper bound on its ``size`` in bytes.

    If ``null_keys`` is false, joins use plain equality, which is cheaper than null-safe equality.
    If ``loads`` holds the fact table's row count per key, joins skip sampling for hot keys.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    size: int
    null_keys: bool = True
    observed: dict[str, Any] = field(default_factory=dict)
    loads: DataFrame | None = None

    @classmethod
    def pin(cls, frame: DataFrame, *keys: str, **aggregates: Column) -> Self:
        """Checkpoint a DataFrame, collecting its size and any ``aggregates`` in the same pass."""
        return cls._of(
            keys,
            *pin_with_metrics(frame, **_dimension_metrics(frame, keys), **aggregates),
        )

    @classmethod
    def store(cls, frame: DataFrame, *keys: str, **aggregates: Column) -> Self:
        """Like :meth:`pin`, but materialise as Parquet, for ratings-sized tables."""
        return cls._of(
            keys,
            *store_with_metrics(frame, **_dimension_metrics(frame, keys), **aggregates),
        )

    @classmethod
    def measure(cls, frame: DataFrame, *keys: str) -> Self:
        """Build a dimension from an already materialised table, which is cheap to rescan."""
        return cls._of(
            keys,
            frame,
            frame.agg(*alias_columns(_dimension_metrics(frame, keys)))
            .collect()[0]
            .asDict(),
        )

    @classmethod
    def _of(
        cls, keys: tuple[str, ...], frame: DataFrame, metrics: dict[str, Any]
    ) -> Self:
        return cls(
            frame,
            keys,
            metrics.pop("size") or 0,
            bool(metrics.pop("null_keys")),
            metrics,
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> Self:
        """Select the keys and ``columns``. Rows must not get wider, as ``size`` is not updated."""
        return replace(self, frame=self.frame.select(*self.keys, *columns))

    def counted(self, count: Column | str) -> Self:
        """Use ``count`` as the fact table's row count per key when detecting hot keys."""
        if self.is_small:
            return self
        key_counts = self.frame.select(expr(_key_hash(self)), count).toDF("key", "n")
        return replace(self, loads=key_counts)

    def narrowed(self, rows: DataFrame) -> Self:
        """Prune to the keys in a small batch, so that the dimension is scanned but not shuffled."""
        if self.is_small:
            return self
        batch_keys = self.pin(rows.select(*self.keys).distinct(), *self.keys)
        if not batch_keys.is_small:
            return self
        return self.pin(
            join_dimensions(self.frame, batch_keys, how="left_semi"), *self.keys
        )

    def keyed_by(self, *keys: str) -> Self:
        """Return a copy with different join keys."""
        return replace(self, keys=keys, null_keys=True, loads=None)

    def renamed(self, **names: str) -> Self:
        """Rename columns, including join keys."""
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(self, frame=self.frame.withColumnsRenamed(names), keys=keys)


def join_dimensions(
    rows: DataFrame,
    *dimensions: Dimension,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each dimension to ``rows`` on its keys, using null-safe equality.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Hot keys are detected in ``rows``; pass
    ``skewed_like`` to sample that instead when ``rows`` is expensive to compute or is a stream.
    """
    skew_source = rows if skewed_like is None else skewed_like
    joined = rows
    for dimension in dimensions:
        if not dimension.is_small and (
            fan_outs := find_hot_keys(skew_source, dimension)
        ):
            fan_out = _fan_out(dimension, fan_outs)
            salted_rows = joined.withColumn(
                "_salt", pmod(_salt_hash(rows, dimensions), fan_out)
            )
            joined = _salted_join(salted_rows, dimension, fan_out, how)
        else:
            joined = _join_dimension(joined, dimension, how)
    return joined


class RepeatedLookup:
    """Joins the same rows to successive versions of a dimension, as in an iterative fit.

    If the dimension is too large to broadcast, the rows are salted, repartitioned and cached once,
    so later joins shuffle only the dimension. ``rows`` must be materialised and have no null keys.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._dealt: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._dealt is not None:
            self._dealt.unpersist()

    def join(self, dimension: Dimension) -> DataFrame:
        """Inner join the rows to ``dimension``."""
        dimension = replace(dimension, null_keys=False, loads=None)
        if dimension.is_small:
            return _join_dimension(self._rows, dimension, "inner")
        fan_out = _fan_out(dimension, find_hot_keys(self._rows, dimension))
        if self._dealt is None:
            salted_rows = self._rows.withColumn(
                "_salt", pmod(_salt_hash(self._rows, [dimension]), fan_out)
            )
            n_partitions = get_shuffle_partitions(salted_rows.sparkSession)
            self._dealt = salted_rows.repartition(
                n_partitions, *dimension.keys, "_salt"
            ).persist()
        return _salted_join(self._dealt, dimension, fan_out, "inner")


class Gathered:
    """Rows partitioned once by a key, for aggregating by that key and joining the results back.

    When a key's rows span many partitions, Spark would shuffle all partial sums for nearly every
    row. This class shuffles only ``columns``. Hot keys are detected in ``skewed_like``, which has
    the same keys and is cheaper to scan, and are salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        columns: Sequence[str],
        n_rows: int,
        skewed_like: DataFrame,
    ):
        spark = rows.sparkSession
        key_dimension = Dimension(skewed_like, (key,), 0)
        self._key = key
        self._hot = find_hot_keys(skewed_like, key_dimension)
        self._fan_out = _fan_out(key_dimension, self._hot)
        salt = pmod(_salt_hash(rows, [key_dimension]), self._fan_out).alias("_salt")
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_partitions = parallelism * max(
            1, math.ceil(n_rows / GATHERED_ROWS_PER_TASK / parallelism)
        )
        self._dealt_by = (key, "_salt") if self._hot else (key,)
        self._dealt = rows.select(*columns, salt).repartition(
            n_partitions, *self._dealt_by
        )
        self._n_rows = n_rows
        self._skewed_like = skewed_like

    def __enter__(self) -> Self:
        """Persist the rows eagerly; Spark reuses their partitioning only once they are cached."""
        self._dealt.persist(StorageLevel.DISK_ONLY).count()
        return self

    def __exit__(self, *_) -> None:
        self._dealt.unpersist()

    def totals(self, *aggregates: Column) -> DataFrame:
        """Compute the aggregates for each key, including the null key."""
        unsalted_groups = self._dealt.filter(self._fan_out == 1).groupBy(
            *self._dealt_by
        )
        totals = unsalted_groups.agg(*aggregates).drop("_salt")
        if not self._hot:
            return totals
        return totals.union(
            self._dealt.filter(self._fan_out > 1).groupBy(self._key).agg(*aggregates)
        )

    def totals_in_place(self, *aggregates: Column) -> Dimension:
        """Return numeric :meth:`totals` as a lazy dimension, intended for a single join.

        The totals are never materialised, so the join recomputes them. Unless a key is hot or null
        they are not shuffled either, as the other side is shuffled to match their partitioning.
        """
        size = self._n_rows * _WORD_BYTES * (len(aggregates) + 2)
        has_null_keys = not self._skewed_like.filter(isnull(self._key)).isEmpty()
        return Dimension(self.totals(*aggregates), (self._key,), size, has_null_keys)

    def join(self, dimension: Dimension) -> DataFrame:
        """Left join a dimension on the partition key, without reshuffling the rows.

        Joining the rows' own :meth:`totals` shuffles neither side, unless a key is hot or null.
        """
        if dimension.is_small or not self._hot:
            return _join_dimension(self._dealt.drop("_salt"), dimension, "left")
        return _salted_join(self._dealt, dimension, self._fan_out, "left")


def find_hot_keys(rows: DataFrame, dimension: Dimension) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if it fills more than half of an average shuffle partition, so there are at most
    twice as many hot keys as partitions. Key counts come from ``dimension.loads`` if available, and
    otherwise from a sample of ``rows``. The result is cached for repeated joins.
    """
    key_counts = dimension.loads
    key_hash = _key_hash(dimension)
    cache = _fan_out_cache.setdefault(rows if key_counts is None else key_counts, {})
    if key_hash not in cache:
        n_buckets = 2 * get_shuffle_partitions(rows.sparkSession)
        key_counts = _probe(rows, key_hash) if key_counts is None else key_counts
        totals = key_counts.rollup("key").agg(zeroifnull(F.sum("n")).alias("n"))
        top_counts = dict(
            totals.orderBy(desc("n"), "key").limit(n_buckets + 1).collect()
        )
        total = top_counts.pop(None, 0)
        cache[key_hash] = {
            key: math.ceil(n * n_buckets / total)
            for key, n in top_counts.items()
            if n * n_buckets > total
        }
    return cache[key_hash]


def _probe(rows: DataFrame, key_hash: str) -> DataFrame:
    return rows.selectExpr(f"{key_hash} AS key", "1 AS n").sample(
        SKEW_PROBE_FRACTION, seed=0
    )


def _fan_out(dimension: Dimension, fan_outs: dict[int, int]) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    if not fan_outs:
        return lit(1)
    key_hash = _key_hash(dimension)
    hot_keys = ", ".join(f"{key}L" for key in fan_outs)
    map_entries = ", ".join(
        f"{key}L, {n_buckets}" for key, n_buckets in fan_outs.items()
    )
    return expr(f"IF({key_hash} IN ({hot_keys}), map({map_entries})[{key_hash}], 1)")


def _salted_join(
    salted_rows: DataFrame, dimension: Dimension, fan_out: Column, how: str
) -> DataFrame:
    """Join on the keys and ``_salt``, replicating each dimension row once per salt bucket."""
    replicated = dimension.frame.withColumn(
        "_salt", explode(sequence(lit(0), fan_out - 1))
    )
    salted_dimension = replace(
        dimension, frame=replicated, keys=(*dimension.keys, "_salt")
    )
    return _join_dimension(salted_rows, salted_dimension, how).drop("_salt")


def _key_hash(dimension: Dimension) -> str:
    """Return SQL to hash the keys, cast to the dimension's types (INT and BIGINT hashes differ)."""
    dtypes = dict(dimension.frame.dtypes)
    return f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in dimension.keys)})"


def _salt_hash(rows: DataFrame, dimensions: Sequence[Dimension]) -> Column:
    """Return a hash that varies between rows with the same key and is stable across task retries.

    It reads only ids and join keys, so that other columns can still be pruned from the scan. The
    partition id spreads out rows that are identical in all of those columns.
    """
    salt_columns = set(USER_MOVIE_KEY).union(
        *(dimension.keys for dimension in dimensions)
    )
    return F.hash(
        spark_partition_id(), *(name for name in rows.columns if name in salt_columns)
    )


def _join_dimension(rows: DataFrame, dimension: Dimension, how: str) -> DataFrame:
    aliases = {key: f"_matched_{key}" for key in dimension.keys}
    equality_op = "<=>" if dimension.null_keys else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    right = dimension.frame.withColumnsRenamed(aliases).hint(
        _choose_join_strategy(dimension)
    )
    return rows.join(right, expr(condition), how).drop(*aliases.values())


def _choose_join_strategy(dimension: Dimension) -> str:
    if dimension.is_small:
        return "broadcast"
    bytes_per_task = dimension.size / get_shuffle_partitions(
        dimension.frame.sparkSession
    )
    return "shuffle_hash" if bytes_per_task <= HASH_BYTES_PER_TASK else "merge"


def _dimension_metrics(frame: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return {"size": _total_bytes(frame), "null_keys": expr(f"bool_or({has_null_key})")}


def _total_bytes(frame: DataFrame) -> Column:
    """Estimate a table's uncompressed size. Arrays must hold strings or fixed-width values."""
    row_bytes = lit(_WORD_BYTES * (len(frame.columns) + 1))
    for column in frame.schema:
        if isinstance(column.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(column.name)) + _WORD_BYTES
        elif isinstance(column.dataType, ArrayType):
            element_type = column.dataType.elementType
            element_words = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            if isinstance(element_type, StringType):
                element_words = 2
                row_bytes = row_bytes + octet_length(concat_ws("", column.name))
            row_bytes += (
                zeroifnull(array_size(column.name)) * element_words + 2
            ) * _WORD_BYTES
        elif not isinstance(column.dataType, AtomicType):
            raise TypeError(f"Cannot measure column {column.simpleString()}")
    return F.sum(row_bytes)
