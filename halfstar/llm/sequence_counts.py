"""Exact word counts and frequent n-gram counts for a corpus.

N-grams of all lengths are counted in one pass. Each block of texts shuffles its distinct windows by
routing key (see ``windows``), and each bucket counts progressively longer suffixes for as long as
they stay frequent. The few hot n-grams get partial counts, which Spark then sums.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.llm.arrays import runs
from halfstar.llm.buckets import (
    PACKET_SCHEMA,
    VarintSerializer,
    bucket_count,
    make_bucket_spec,
)
from halfstar.llm.key_filter import BloomFilter, build_bloom_filter
from halfstar.llm.windows import (
    BLANK,
    NgramKeys,
    encode_windows,
    estimate_tokens_and_hot_keys,
    iter_token_blocks,
    window_keys,
)
from halfstar.operators.frames import store, sum_by, union_all

_TOKENS_PER_BATCH = 2**21
_SCHEMA = (
    "key BIGINT, n BIGINT, context BIGINT, suffixes ARRAY<BIGINT>, partial BOOLEAN"
)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``key`` and count ``n`` of each distinct token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in iter_token_blocks(batches, _TOKENS_PER_BATCH):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["key", "n"]
            )

    return sum_by(
        texts_df.mapInArrow(count_tokens, "key BIGINT, n BIGINT"), ["key"], "n"
    )


def count_sequences(
    texts_df: DataFrame,
    n_tokens: int,
    words_df: DataFrame,
    vocab: pd.Index,
    width: int,
    min_count: int,
) -> DataFrame:
    """Return ``key`` and ``n`` for n-grams of 2 to ``width`` words seen ``min_count`` or more times.

    ``context`` is the key of all but the last word, and ``suffixes`` holds the keys of all proper
    suffixes. ``words_df`` has the tokens that reach ``min_count``, and ``vocab`` is the ranked
    index of tokens that get short codes.
    """
    spark = texts_df.sparkSession
    frequent_filter = build_bloom_filter(words_df)
    buckets = make_bucket_spec(
        spark, bucket_count(spark, n_tokens), VarintSerializer(width + 1)
    )
    indexes = spark.sparkContext.broadcast(
        (vocab, estimate_tokens_and_hot_keys(texts_df, width)[1])
    )

    def scatter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in iter_token_blocks(batches):
            yield buckets.scatter(
                *_count_distinct_windows(tokens, width, frequent_filter, *indexes.value)
            )

    def count_buckets(
        bucket_contents: Iterator[list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for record_arrays in bucket_contents:
            yield from _count_frequent_suffixes(
                record_arrays.pop(), min_count, *indexes.value
            )

    counts_df = store(
        buckets.reduce(
            texts_df.mapInArrow(scatter_windows, PACKET_SCHEMA), count_buckets, _SCHEMA
        )
    )
    hot_df = sum_by(counts_df.where("partial"), ["key", "context", "suffixes"], "n")
    hot_df = store(hot_df.where(col("n") >= min_count))
    return union_all([counts_df.where("NOT partial").drop("partial"), hot_df])


def _count_distinct_windows(
    tokens: np.ndarray,
    width: int,
    frequent_filter: BloomFilter,
    vocab: pd.Index,
    hot_keys: pd.Index,
) -> tuple[np.ndarray, np.ndarray]:
    """Return routing keys and (codes, count) records for windows, truncated at rare words."""
    ngrams = NgramKeys.of(tokens, width)
    positions = np.arange(len(tokens))
    last_rare = np.maximum.accumulate(
        np.where(frequent_filter.may_hold(tokens), -width, positions)
    )
    lengths = np.minimum(ngrams.reach, positions - last_rare)
    ranks = vocab.get_indexer(tokens)
    positions = np.flatnonzero(lengths > 1)
    full_keys = ngrams.keys[lengths[positions] - 1, positions]

    # Sort by the last word, then by some bits of the key. The lowest bits hold the row index.
    row_mask = 2 ** len(positions).bit_length() - 1
    order = np.sort(
        (ranks[positions] << 43 | full_keys & (2**43 - 1)) & ~row_mask
        | np.arange(len(positions))
    )
    starts, counts = runs(full_keys[order & row_mask])
    positions = positions[order[starts] & row_mask]

    distinct = NgramKeys(ngrams.keys.take(positions, axis=1), lengths[positions] - 1)
    routing_keys = distinct.keys[
        distinct.follow(hot_keys.get_indexer)[0], np.arange(len(positions))
    ]
    return routing_keys, np.column_stack(
        [*encode_windows(tokens, ranks, positions, lengths, width), counts]
    )


def _count_frequent_suffixes(
    records: np.ndarray, min_count: int, vocab: pd.Index, hot_keys: pd.Index
) -> Iterator[pa.RecordBatch]:
    keys = window_keys(records[:, :-1], vocab)
    active_rows = np.arange(len(records))
    for depth in range(1, len(keys)):
        active_rows = active_rows[records[active_rows, depth] != BLANK]
        ngram_ids, distinct_keys = pd.factorize(keys[depth, active_rows])
        counts = np.bincount(ngram_ids, records[active_rows, -1]).astype(np.int64)
        is_partial = hot_keys.get_indexer(distinct_keys) >= 0
        example_rows = np.empty(len(distinct_keys), np.int64)
        example_rows[ngram_ids] = active_rows
        keep_mask = is_partial | (counts >= min_count)
        active_rows = active_rows[keep_mask[ngram_ids]]
        example_rows = example_rows[keep_mask]
        offsets = np.arange(len(example_rows) + 1, dtype=np.int32) * depth
        yield pa.record_batch(
            {
                "key": distinct_keys[keep_mask],
                "n": counts[keep_mask],
                "context": window_keys(records[example_rows, 1 : depth + 1], vocab)[-1],
                "suffixes": pa.ListArray.from_arrays(
                    offsets, keys[:depth, example_rows].T.ravel()
                ),
                "partial": is_partial[keep_mask],
            }
        )
