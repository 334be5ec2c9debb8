"""Approximate nearest neighbour search using learned partitions.

A router is trained on a bounded sample and assigns every vector to one partition. Each query probes
its most probable partitions and is compared exactly with all vectors in them. The probe count is
calibrated: the index measures recall against a brute-force search and picks the smallest count that
meets the target. Clustered data needs few probes; unstructured data needs most partitions.

The number of partitions grows with the square root of the vector count. When it exceeds what the
sample supports, second-level routers subdivide each top-level partition (``regions``).

Partitions are split into shards and their queries into blocks, so that neither heavily duplicated
vectors nor frequently queried regions cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    hypot,
    lit,
    median,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from halfstar.llm.distances import Vectors, nearest
from halfstar.llm.partitioning import SAMPLES_PER_PART, Router, learn_partition
from halfstar.llm.regions import Regions, partition_regions, build_broadcast_lookup
from halfstar.operators.frames import release, store
from halfstar.sources.tables import literal_table

NEIGHBOUR_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"

# A vector longer than this multiple of the median length is treated as an outlier.
OUTLIER_LENGTH_FACTOR = 4

_PAIR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, part INT"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for finding ``k`` neighbours with a mean recall of ``target_recall``.

    Each router is trained on at most ``sample_size`` vectors. Recall is measured by comparing at
    most ``trial_queries`` sampled vectors against all vectors. A task holds at most roughly
    ``shard_values`` indexed vector components, and the same number of query components.
    """

    k: int = 10
    target_recall: float = 0.97
    sample_size: int = 16_384
    trial_queries: int = 400
    shard_values: int = 2**21


@dataclass(frozen=True)
class VectorIndex:
    """All valid ``vectors`` with their partition assignments, and the size of each partition.

    ``recall[p - 1]`` is the measured recall of a search that probes ``p`` partitions. Queries may
    have up to ``query_width`` components.

    If ``regions`` is set, ``router`` ranks regions instead of partitions. A search then probes at
    most the top ``region_probes`` regions, and ``p // n`` partitions in the n-th region.
    """

    vectors: DataFrame
    part_sizes: np.ndarray
    router: Router | None
    recall: np.ndarray
    settings: IndexSettings
    query_width: int = 0
    regions: Regions | None = None
    region_probes: int = 0

    @property
    def probes(self) -> int:
        """The minimum number of partitions to probe to reach the target recall."""
        return min(
            len(self.recall), 1 + int(np.sum(self.recall < self.settings.target_recall))
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the vectors that pass :func:`filter_valid_vectors`, zero-padding shorter ones.

    Length outliers do not widen the index. Their excess components are replaced by their norm,
    which preserves the distance to every non-outlier vector. Outliers cannot be used as queries.
    """
    vectors = filter_valid_vectors(embeddings)
    length = F.size("embedding")
    n_vectors, median_length, max_length = vectors.agg(
        count("*"), median(length), F.max(length)
    ).first()
    if not n_vectors:
        return VectorIndex(vectors, np.zeros(0), None, np.zeros(0), settings)
    width = query_width = min(
        max_length, math.floor(OUTLIER_LENGTH_FACTOR * median_length)
    )
    if max_length > query_width:
        vectors = vectors.withColumn("embedding", _truncate_embedding(query_width))
        width = query_width + 1
    sample = np.unique(
        _sample_vectors(vectors, n_vectors, settings.sample_size, width, seed=0).matrix,
        axis=0,
    )
    target_parts = max(1, round(math.sqrt(n_vectors) / 4))
    n_parts = max(1, min(target_parts, len(sample) // SAMPLES_PER_PART))
    router = learn_partition(sample, n_parts, settings.k)
    regions = None
    indexed = store(_route_vectors(vectors, router, probes=1))
    sizes = _part_sizes(indexed, n_parts)
    if target_parts > n_parts:
        regions = partition_regions(
            indexed,
            sizes,
            np.ceil(sizes * target_parts / n_vectors).astype(np.int64),
            width=width,
            k=settings.k,
            sample_size=settings.sample_size,
            vectors_per_task=max(1, settings.shard_values // width),
        )
        by_region = indexed
        indexed = store(regions.refine(indexed, sizes, probes=1))
        release(by_region)
        sizes = _part_sizes(indexed, n_parts * regions.fan_out)
    eval_queries = _sample_vectors(
        indexed, n_vectors, settings.trial_queries, width, seed=1
    )
    recall, region_probes = _measure_recall(
        indexed, router, regions, eval_queries, settings
    )
    return VectorIndex(
        indexed, sizes, router, recall, settings, query_width, regions, region_probes
    )


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance, with ties broken by the smaller id. Rows with the
    query's own id are excluded; other duplicate rows count as separate candidates. Queries are
    deduplicated by id, keeping the smallest vector. Invalid queries, queries longer than the index
    allows and searches of an empty index return no rows. Other columns are ignored.
    """
    if index.router is None:
        return literal_table(queries.sparkSession, [], NEIGHBOUR_SCHEMA)
    width = len(index.router.centre)
    k = index.settings.k
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("embedding") <= index.query_width
    )
    valid_queries = valid_queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    valid_queries = _route_queries(index, valid_queries)
    vectors_per_task = max(1, index.settings.shard_values // width)
    salt_counts = build_broadcast_lookup(
        queries.sparkSession,
        "part",
        n_shards=index.part_sizes / vectors_per_task,
        n_blocks=_part_sizes(valid_queries, len(index.part_sizes)) / vectors_per_task,
    )

    def rerank(query_block: pa.Table, vector_shard: pa.Table) -> pa.Table:
        return _find_neighbour_pairs(Vectors.of(query_block, width), vector_shard, k)

    group_keys = ("part", "shard", "block")
    salted_queries = _salt_and_replicate(
        valid_queries, salt_counts, own="block", every="shard"
    )
    salted_vectors = _salt_and_replicate(
        index.vectors, salt_counts, own="shard", every="block"
    )
    cogrouped = salted_queries.groupBy(*group_keys).cogroup(
        salted_vectors.groupBy(*group_keys)
    )
    return _top_k_per_query(cogrouped.applyInArrow(rerank, _PAIR_SCHEMA), k).drop(
        "part"
    )


def _truncate_embedding(width: int) -> Column:
    vector = col("embedding").cast("array<double>")
    tail_norm = aggregate(F.slice(vector, width + 1, F.size(vector)), lit(0.0), hypot)
    return array_append(F.slice(vector, 1, width), tail_norm)


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, width: int, seed: int
) -> Vectors:
    """Sample the ``size`` rows with the lowest hashes, prefiltering to keep task output small."""
    row_hash = xxhash64(lit(seed), "vec_id", "embedding")
    candidates = vectors.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * size + 100) / n_vectors
    )
    rows = candidates.orderBy(row_hash).limit(size).toArrow()
    return Vectors.of(
        rows if len(rows) else vectors.orderBy(row_hash).limit(1).toArrow(), width
    )


def _route_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Materialise the ``parts`` each query probes, covering at least k rows besides its own."""
    router = index.router
    regions = index.regions
    min_rows = index.settings.k + 1
    if regions is None:
        return store(
            _route_vectors(queries, router, index.probes, index.part_sizes, min_rows)
        )
    region_sizes = index.part_sizes.reshape(-1, regions.fan_out).sum(axis=1)
    n_regions = min(index.probes, index.region_probes)
    by_region = store(
        _route_vectors(queries, router, n_regions, region_sizes, min_rows)
    )
    query_counts = _part_sizes(by_region, len(region_sizes))
    routed = store(
        regions.refine(
            by_region, query_counts, index.probes, index.part_sizes, min_rows
        )
    )
    release(by_region)
    return routed


def _route_vectors(
    vectors: DataFrame,
    router: Router,
    probes: int,
    part_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add ``parts``: the top ``probes`` partitions, extended until they hold ``min_rows`` rows."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = router.likeliest(batch, probes, part_sizes, min_rows)
            yield batch.append_column("parts", parts)

    return vectors.mapInArrow(route, f"{vectors.schema.toDDL()}, parts ARRAY<INT>")


def _explode_probes(routed: DataFrame) -> DataFrame:
    return routed.select("vec_id", "embedding", explode("parts").alias("part"))


def _part_sizes(routed: DataFrame, n_parts: int) -> np.ndarray:
    counts = dict(_explode_probes(routed).groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(n_parts)])


def _salt_and_replicate(
    routed: DataFrame, salt_counts: DataFrame, own: str, every: str
) -> DataFrame:
    """Salt each probe on the ``own`` column and replicate it across all values of ``every``."""
    salt = pmod(F.hash("vec_id"), f"n_{own}s").alias(own)
    replicas = explode(sequence(lit(0), col(f"n_{every}s") - 1)).alias(every)
    return (
        _explode_probes(routed)
        .join(salt_counts, "part")
        .select("vec_id", "embedding", "part", salt, replicas)
    )


def _measure_recall(
    indexed: DataFrame,
    router: Router,
    regions: Regions | None,
    eval_queries: Vectors,
    settings: IndexSettings,
) -> tuple[np.ndarray, int]:
    """Find the true neighbours by brute force and measure how their partitions are ranked.

    Return the recall for each probe count and the maximum number of regions to probe. Skipped
    regions may account for up to half of the misses that the target recall allows.
    """
    k = settings.k
    ids, first_indices = np.unique(eval_queries.ids, return_index=True)
    eval_queries = Vectors(ids, eval_queries.matrix[first_indices])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_neighbour_pairs(eval_queries, batch, k).to_batches()

    ground_truth = _top_k_per_query(
        _explode_probes(indexed).mapInArrow(scan, _PAIR_SCHEMA), k
    ).toArrow()
    query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    parts = ground_truth["part"].to_numpy()
    region_ranks = np.argsort(router.ranking(eval_queries.matrix), axis=1)
    n_regions = region_ranks.shape[1]
    fan_out = regions.fan_out if regions else 1
    probe_ranks = region_ranks[query_idx, parts // fan_out]
    recall = np.bincount(probe_ranks, minlength=n_regions).cumsum() / max(
        1, len(probe_ranks)
    )
    if regions is None or not len(probe_ranks):
        return recall, n_regions
    region_probes = min(
        n_regions, 1 + int(np.sum(recall < (1 + settings.target_recall) / 2))
    )
    required_probes = (probe_ranks + 1) * _ranks_in_regions(
        regions, eval_queries.matrix[query_idx], parts
    )
    hits = np.bincount(
        required_probes[probe_ranks < region_probes] - 1, minlength=n_regions * fan_out
    )
    return hits.cumsum() / len(probe_ranks), region_probes


def _ranks_in_regions(
    regions: Regions, queries: np.ndarray, parts: np.ndarray
) -> np.ndarray:
    """Return the 1-based rank each query gives its entry in ``parts`` within that region."""
    region_ids = parts // regions.fan_out
    columns = {
        "vec_id": np.arange(len(parts)),
        "embedding": list(queries),
        "parts": list(region_ids[:, None]),
    }
    queries_df = regions.routers.sparkSession.createDataFrame(pa.table(columns))
    ranked = regions.refine(
        queries_df, np.bincount(region_ids), regions.fan_out
    ).select("vec_id", "parts")
    rankings = ranked.toArrow().sort_by("vec_id")["parts"].to_pylist()
    return np.array(
        [1 + ranking.index(part) for ranking, part in zip(rankings, parts, strict=True)]
    )


def _find_neighbour_pairs(
    queries: Vectors, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    points = Vectors.of(candidates, queries.matrix.shape[1])
    query_idx, point_idx, distances = nearest(queries, points, k)
    columns = [
        queries.ids[query_idx],
        points.ids[point_idx],
        distances,
        candidates["part"].take(point_idx),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "part"])


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score", "part")
    return ranked.filter(col("rank") <= k)
