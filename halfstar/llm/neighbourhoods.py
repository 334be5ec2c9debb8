"""Block a corpus into neighbourhoods so that similar texts always fall in the same one.

Two similar shingle sets share several shingles among their lowest hashes (the prefix filter of
Wang, Li and Feng, 2012). When those prefixes are ordered by document frequency, the rarest shared
shingle precedes the last few entries of both. Each text therefore uses its shared shingles, except
the most frequent ones, as blocking keys. Texts connected through these keys form a neighbourhood.

Most texts have no blocking keys, and boilerplate alone never connects texts. No candidate pairs are
generated.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from halfstar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    coalesce_arrays,
    concat_ranges,
    runs,
)
from halfstar.llm.buckets import (
    MAX_HOT_KEYS,
    RECORDS_PER_BLOCK,
    StructSerializer,
    bucket_count,
    make_bucket_spec,
    build_records,
    reduce_buckets,
)
from halfstar.llm.components import connected_components
from halfstar.llm.shingles import Similarity, shingle_sets
from halfstar.llm.words import iter_text_slices
from halfstar.operators.lookup import SKEW_PROBE_FRACTION

# Shingles have 32-bit fingerprints within a bucket. A collision can only enlarge a neighbourhood.
_POSTING = np.dtype(
    [("mark", "<u4"), ("hot", "?"), ("owner", "<i8"), ("needed", "<u4")]
)
_SHARED_SCHEMA = (
    "owner BIGINT, frequency BIGINT, anchor BIGINT, n BIGINT, needed BIGINT"
)
_HOT_FREQUENCY = 2**40
_LEAST_SAMPLED = 4


class PrefixFilter(NamedTuple):
    """Prefix filter covering as many shingles as a match may lack, plus the fraction ``extra``."""

    similarity: Similarity
    extra: float

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated prefixes, their lengths and the prefix overlap a match needs."""
        hashes, sizes = shingle_sets(texts, self.similarity.width)
        min_overlap = self.similarity.least_overlap(sizes)
        lengths = sizes - min_overlap + self._surplus(sizes)
        return (
            mix64(hashes[concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)]),
            lengths,
            self._surplus(min_overlap),
        )

    @property
    def share(self) -> float:
        """The fraction of all shingles included in a prefix."""
        return min(1.0, 1 - self.similarity.percent / 100 + self.extra)

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        extension = 1 + (sizes * self.extra).astype(np.int64)
        return np.minimum(extension, self.similarity.least_overlap(sizes))


def find_neighbourhoods(
    texts: DataFrame, n_shingles: int, prefix_filter: PrefixFilter
) -> DataFrame:
    """Return the ``neighbourhood`` of each ``owner`` whose ``text`` may be similar to another.

    ``n_shingles`` is the total size of all shingle sets. An owner may have several texts.
    """
    shared = _count_shared_shingles(
        texts, n_shingles * prefix_filter.share, prefix_filter
    )
    owner_window = Window.partitionBy("owner")
    running_count = F.sum("n").over(owner_window.orderBy(desc("frequency"), "anchor"))
    blocking_keys = shared.withColumn(
        "signed", running_count >= F.min("needed").over(owner_window)
    ).where("signed")
    edges = blocking_keys.select(
        col("owner").alias("a"), _shingle_class().alias("b")
    ).distinct()
    return connected_components(edges).toDF("owner", "neighbourhood")


def _shingle_class() -> Column:
    """Map shingles with the same frequency and minimum owner to one node, removing most edges."""
    return xxhash64("frequency", "anchor")


def _count_shared_shingles(
    texts: DataFrame, n_postings: float, prefix_filter: PrefixFilter
) -> DataFrame:
    """Count each owner's prefix shingles as ``n``, by ``frequency`` (2 or more) and minimum owner.

    Postings of hot shingles are bucketed by owner to avoid skew. They always rank last, so their
    exact frequency is not needed.
    """
    spark = texts.sparkSession
    n_buckets = bucket_count(spark, n_postings)
    hot_shingles = pd.Index(
        _find_hot_shingles(texts, prefix_filter, n_postings, n_buckets)
    )
    hot_shingles = spark.sparkContext.broadcast(hot_shingles)
    bucketed_dtype = np.dtype([("bucket", "<u4"), ("posting", _POSTING)])

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        shingles, lengths, min_overlap = prefix_filter.of(batch["text"])
        owners = np.repeat(batch["owner"].to_numpy(), lengths)
        hot_rank = hot_shingles.value.get_indexer(shingles)
        is_hot = hot_rank >= 0
        fingerprints = np.where(
            is_hot, hot_rank, (shingles >> np.uint64(32)).view(np.int64)
        )
        buckets = (
            np.where(is_hot, mix64(owners.view(np.uint64)), shingles).astype(np.uint32)
            % n_buckets
        )
        postings = build_records(
            _POSTING,
            mark=fingerprints,
            hot=is_hot,
            owner=owners,
            needed=np.repeat(min_overlap, lengths),
        )
        return build_records(bucketed_dtype, bucket=buckets, posting=postings)

    def emit(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in coalesce_arrays(
            map(build_postings, iter_text_slices(batches)), RECORDS_PER_BLOCK
        ):
            yield block["bucket"], block["posting"].copy()

    bucket_spec = make_bucket_spec(spark, n_buckets, StructSerializer(_POSTING))
    return reduce_buckets(
        texts, bucket_spec, emit, _count_shared_postings, _SHARED_SCHEMA
    )


def _count_shared_postings(postings: np.ndarray) -> dict[str, np.ndarray]:
    shingle_ids, unique_shingles = pd.factorize(
        postings["mark"] + (postings["hot"].astype(np.int64) << 32)
    )
    min_owners = np.full(len(unique_shingles), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, shingle_ids, postings["owner"].copy())
    hot_frequency = _HOT_FREQUENCY - postings["mark"].astype(np.int64)
    columns = {
        "owner": postings["owner"],
        "frequency": np.where(
            postings["hot"], hot_frequency, np.bincount(shingle_ids)[shingle_ids]
        ),
        "anchor": np.where(postings["hot"], 0, min_owners[shingle_ids]),
        "needed": postings["needed"].astype(np.int64),
    }
    shared = np.stack(list(columns.values()))[:, columns["frequency"] > 1]
    shared = shared[:, np.lexsort(shared)]
    starts, counts = runs(*shared)
    return dict(zip(columns, shared[:, starts].copy(), strict=True), n=counts)


def _find_hot_shingles(
    texts: DataFrame, prefix_filter: PrefixFilter, n_postings: float, n_buckets: int
) -> np.ndarray:
    """Return shingles estimated from a sample to fill half a bucket, most frequent first.

    The choice of hot shingles only affects bucket balance, not which similar texts are found.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, counts = np.unique(
                prefix_filter.of(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles.view(np.int64), "n": counts})

    sampled = texts.sample(SKEW_PROBE_FRACTION, seed=0).mapInArrow(
        count_shingles, "shingle BIGINT, n BIGINT"
    )
    min_count = max(_LEAST_SAMPLED, SKEW_PROBE_FRACTION * n_postings / n_buckets / 2)
    counts = (
        sampled.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_count)
    )
    most_frequent = counts.orderBy(desc("n"), "shingle").limit(
        min(2 * n_buckets, MAX_HOT_KEYS)
    )
    return most_frequent.toArrow()["shingle"].to_numpy().view(np.uint64)
