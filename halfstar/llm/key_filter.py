"""A fixed-size Bloom filter over a table of 64-bit hashes, for use in NumPy.

It is purely an optimisation. The false positive rate grows with the number of keys, but there are
no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from halfstar.llm.arrays import coalesce_arrays
from halfstar.llm.buckets import (
    PACKET_SCHEMA,
    RECORDS_PER_BLOCK,
    VarintSerializer,
    bucket_count,
    make_bucket_spec,
)

FILTER_WORDS = 2**21

_BIT_CHOICES = 2**12


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key's high bits select a word, and its low 12 two bits within it."""

    words: Broadcast

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is True for every key in the table, with possible false positives."""
        words, masks = self.words.value, _bit_masks(keys)
        return words[(keys >> 12) & (len(words) - 1)] & masks == masks


def build_bloom_filter(keys_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from the ``key`` column of a materialised DataFrame.

    If there are more keys than bits, the filter matches everything.
    """
    spark = keys_df.sparkSession
    n_words = FILTER_WORDS
    n_keys = keys_df.count()
    if not 0 < n_keys <= 64 * n_words:
        return BloomFilter(
            spark.sparkContext.broadcast(np.full(1, -1 if n_keys else 0))
        )
    buckets = make_bucket_spec(spark, bucket_count(spark, n_keys), VarintSerializer(1))
    words_per_stripe = math.ceil(n_words / buckets.count)

    def partition_by_stripe(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in coalesce_arrays(
            (batch["key"].to_numpy() for batch in batches), RECORDS_PER_BLOCK
        ):
            truncated_keys = np.sort(keys % (n_words * _BIT_CHOICES))
            yield buckets.scatter(
                truncated_keys // _BIT_CHOICES // words_per_stripe, truncated_keys
            )

    def build_stripes(
        bucket_contents: Iterator[list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for [truncated_keys] in bucket_contents:
            stripe_idx, word_idx = np.divmod(
                truncated_keys // _BIT_CHOICES, words_per_stripe
            )
            stripe = np.zeros(words_per_stripe, np.int64)
            np.bitwise_or.at(
                stripe, word_idx.ravel(), _bit_masks(truncated_keys.ravel())
            )
            yield pa.record_batch(
                {"number": stripe_idx[0], "words": [stripe.tobytes()]}
            )

    packets_df = keys_df.select("key").mapInArrow(partition_by_stripe, PACKET_SCHEMA)
    words = np.zeros((buckets.count, words_per_stripe), np.int64)
    stripes_df = buckets.reduce(
        packets_df, build_stripes, "number BIGINT, words BINARY"
    )
    for row in stripes_df.toArrow().to_pylist():
        words[row["number"]] = np.frombuffer(row["words"], np.int64)
    return BloomFilter(spark.sparkContext.broadcast(words.ravel()[:n_words]))


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return 1 << (keys & 63) | 1 << (keys >> 6 & 63)
