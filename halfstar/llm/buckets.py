"""Group large numbers of small records, such as one per shingle, without a Spark row per record.

Records are serialized into one binary packet per bucket and map-side block, shuffled, and then
reduced one bucket at a time with NumPy. The bucket count scales with the record count, so bucket
size stays bounded as long as the caller salts or pre-aggregates hot keys.

With a very high bucket count, packets would shrink to single records. In that case they are built
per shuffle partition instead, and split into buckets after the shuffle by a local sort, which may
spill.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.llm.arrays import coalesce_arrays, runs
from halfstar.session import get_shuffle_partitions

RECORDS_PER_BLOCK = 2**19
RECORDS_PER_BUCKET = 2**19
# Up to this bucket count, each bucket gets its own packets, even with few shuffle partitions.
DIRECT_BUCKETS = 2**10
# Maximum number of hot keys that a caller broadcasts to every task.
MAX_HOT_KEYS = 2**19

PACKET_SCHEMA = "lane BIGINT, kind INT, records BINARY, buckets BINARY"

# Buckets are hash-partitioned, which is only balanced if each partition gets several of them.
_BUCKETS_PER_PARTITION = 4
_SHORT_BYTES = 3

Emitter = Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]]
Reducer = Callable[[Iterator[list[np.ndarray]]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class StructSerializer:
    """Serializer for structured arrays. Bytes are transposed for better compression."""

    layout: np.dtype

    def pack(self, rows: np.ndarray) -> bytes:
        """Serialize a byte matrix with one row per record into a packet."""
        return rows.T.tobytes()

    def unpack(self, packet: bytes) -> np.ndarray:
        """Deserialize a packet into a byte matrix with one row per record."""
        return np.frombuffer(packet, np.uint8).reshape(self.layout.itemsize, -1).T


class VarintSerializer(StructSerializer):
    """Varint serializer for rows of ``width`` integers. The first column is delta-encoded.

    Each value uses up to three bytes with seven payload bits and a continuation bit each. Any
    remaining high bits are stored in eight more bytes.
    """

    def __init__(self, width: int):
        super().__init__(np.dtype((np.int64, (width,))))

    def pack(self, rows: np.ndarray) -> bytes:
        columns = rows.view(np.uint64).T.copy()
        columns[0, 1:] = np.diff(columns[0])
        values = columns.ravel()
        planes = [len(rows).to_bytes(4)]
        for _ in range(_SHORT_BYTES):
            has_more = values >= 0x80
            planes.append(values.astype(np.uint8) | has_more.view(np.uint8) << 7)
            values = values.take(np.flatnonzero(has_more)) >> 7
        return b"".join([*planes, values.view(np.uint8).reshape(-1, 8).T.tobytes()])

    def unpack(self, packet: bytes) -> np.ndarray:
        [width], data = self.layout.shape, np.frombuffer(packet, np.uint8, offset=4)
        size = width * int.from_bytes(packet[:4])
        planes = []
        for _ in range(_SHORT_BYTES):
            continued_indices = np.flatnonzero(data[:size] >= 0x80)
            planes.append((data[:size] & 0x7F, continued_indices))
            data, size = data[size:], len(continued_indices)
        values = data.reshape(8, -1).T.copy().view(np.uint64).ravel()
        for plane, continued_indices in reversed(planes):
            values, high_bits = plane.astype(np.uint64), values << 7
            values[continued_indices] |= high_bits
        columns = values.reshape(width, -1)
        columns[0] = columns[0].cumsum()
        return columns.T.copy().view(np.uint8)


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing configuration for a shuffle.

    ``count`` is the number of buckets, ``lanes`` is the number of distinct shuffle keys they map
    to, and ``kinds`` holds one serializer per record type.
    """

    count: int
    lanes: int
    kinds: Sequence[StructSerializer]

    def scatter(
        self, keys: np.ndarray, records: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Build ``PACKET_SCHEMA`` packets that route each record to bucket ``key % count``."""
        record_size = self.kinds[kind].layout.itemsize
        rows = np.ascontiguousarray(records).view(np.uint8).reshape(-1, record_size)
        buckets = (keys % self.count).astype(np.uint32)
        lanes = (buckets % self.lanes).astype(np.min_scalar_type(self.lanes))
        order = np.argsort(lanes, kind="stable")
        rows, (starts, sizes) = rows.take(order, axis=0), runs(lanes[order])
        slices = list(map(slice, starts, starts + sizes))
        is_shared = self.lanes < self.count
        bucket_ids = [
            buckets[order[s]].tobytes() if is_shared else None for s in slices
        ]
        return pa.record_batch(
            {
                "lane": lanes[order[starts]].astype(np.int64),
                "kind": np.full(len(starts), kind, np.int32),
                "records": pa.array(
                    [self.kinds[kind].pack(rows[s]) for s in slices], pa.binary()
                ),
                "buckets": pa.array(bucket_ids, pa.binary()),
            }
        )

    def reduce(self, packets: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Shuffle the packets and apply ``reducer`` to the buckets of each partition.

        The reducer receives an iterator of buckets, each a list with one array per record type.
        """

        def iter_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[np.ndarray]]:
            return (
                self._gather(group)
                for _, group in groupby(_rows(batches), itemgetter("lane"))
            )

        shuffled = packets.repartition("lane")
        if self.lanes < self.count:
            shuffled = packets.repartitionById(self.lanes, packets["lane"].cast("int"))
            shuffled = shuffled.sortWithinPartitions("kind").mapInArrow(
                self._split, PACKET_SCHEMA
            )
        ordered = shuffled.sortWithinPartitions("lane")
        return ordered.mapInArrow(
            lambda batches: iter(reducer(iter_buckets(batches))), schema
        )

    def _gather(self, packets: Iterable[dict]) -> list[np.ndarray]:
        rows_by_kind = [
            [np.zeros((0, kind.layout.itemsize), np.uint8)] for kind in self.kinds
        ]
        for packet in packets:
            rows_by_kind[packet["kind"]].append(self._unpack(packet))
        return [
            np.frombuffer(np.ascontiguousarray(np.concatenate(rows)), kind.layout)
            for rows, kind in zip(rows_by_kind, self.kinds, strict=True)
        ]

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split per-lane packets into per-bucket packets."""

        def unpack_with_bucket_ids(packet: dict) -> np.ndarray:
            buckets = np.frombuffer(packet["buckets"], np.uint8).reshape(-1, 4)
            return np.hstack([buckets, self._unpack(packet)])

        spec = replace(self, lanes=self.count)
        for kind, group in groupby(_rows(batches), itemgetter("kind")):
            for rows in coalesce_arrays(
                map(unpack_with_bucket_ids, group), RECORDS_PER_BLOCK
            ):
                yield spec.scatter(
                    rows[:, :4].copy().view(np.uint32).ravel(), rows[:, 4:], kind
                )

    def _unpack(self, packet: dict) -> np.ndarray:
        return self.kinds[packet["kind"]].unpack(packet["records"])


def bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return a bucket count high enough to keep buckets small and use every shuffle partition."""
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    return max(min_buckets, math.ceil(n_records / RECORDS_PER_BUCKET))


def make_bucket_spec(
    spark: SparkSession, count: int, *kinds: StructSerializer
) -> BucketSpec:
    """Create a spec for ``count`` buckets, sizing its lanes by the session's shuffle partitions."""
    return BucketSpec(
        count, min(count, max(DIRECT_BUCKETS, get_shuffle_partitions(spark))), kinds
    )


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from columns. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def reduce_buckets(
    df: DataFrame,
    buckets: BucketSpec,
    emitter: Emitter,
    reduce_fn: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Shuffle records of a single type into buckets and apply ``reduce_fn`` to each bucket.

    ``emitter`` maps a partition's batches to blocks of keys and records. ``reduce_fn`` returns the
    columns of ``schema``.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (buckets.scatter(keys, records) for keys, records in emitter(batches))

    def reduce_partition(
        groups: Iterator[list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(reduce_fn(records))).select(names)
            for [records] in groups
        )

    names = StructType.fromDDL(schema).names
    return buckets.reduce(
        df.mapInArrow(map_partition, PACKET_SCHEMA), reduce_partition, schema
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (packet for batch in batches for packet in batch.to_pylist())
