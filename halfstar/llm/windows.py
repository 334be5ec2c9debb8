"""Sliding token windows, each containing all n-grams that end at its last token.

An n-gram's key is a hash of its first word and the key of its remaining suffix, so a window has one
key per length, from the final unigram to the full window. Windows are partitioned by the shortest
n-gram whose key is not hot. All longer n-grams with that suffix go to the same partition, so one
shuffled record serves every length. Words are encoded as frequency ranks, which take a byte or two
in the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull

from halfstar.llm.arrays import GOLDEN_GAMMA, mix64, coalesce_arrays, concat_ranges
from halfstar.llm.buckets import MAX_HOT_KEYS, bucket_count
from halfstar.llm.words import Words, iter_text_slices
from halfstar.operators.frames import store_with_metrics, sum_by
from halfstar.operators.lookup import SKEW_PROBE_FRACTION

# Hash of the end-of-text token, which also serves as the context of a text's first word.
END = -1
# Padding code for positions beyond a window's valid length.
BLANK = 0
# A task needs about 200 bytes of memory per token in a block.
TOKENS_PER_BLOCK = 2**18

_PROBE_STRIDE = 17
_LEAST_SAMPLED = 4
_HOT_SHARE_OF_BUCKET = 0.125


def iter_token_blocks(
    batches: Iterable[pa.RecordBatch], size: int = TOKENS_PER_BLOCK
) -> Iterator[np.ndarray]:
    """Yield blocks of about ``size`` lowercased word hashes. Texts stay whole and end in ``END``."""
    slices = (Words.of(batch["text"]) for batch in iter_text_slices(batches))
    tokens = (
        np.insert(w.hashes(lower=True).view(np.int64), w.offsets[1:], END)
        for w in slices
    )
    return coalesce_arrays(tokens, size)


def ngram_keys(words: Iterable[np.ndarray]) -> np.ndarray:
    """Hash words given in reverse order, so that row ``k`` has the keys of the last ``k + 1``."""
    rows = (row.view(np.uint64) for row in words)
    keys = accumulate(
        rows,
        lambda suffix_keys, first_words: mix64(
            first_words + suffix_keys * GOLDEN_GAMMA
        ),
    )
    return np.stack(list(keys)).view(np.int64)


@dataclass(frozen=True)
class NgramKeys:
    """One column of :func:`ngram_keys` per window, of which the first ``reach`` keys are valid."""

    keys: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, width: int) -> Self:
        """Compute keys for a block of whole texts. Windows stop at the previous text's ``END``."""
        reach = np.minimum(concat_ranges(2, text_lengths(tokens)), width)
        return cls(ngram_keys(np.roll(tokens, lag) for lag in range(width)), reach)

    def follow(
        self, lookup: Callable[[np.ndarray], np.ndarray], start: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each window's valid keys from row ``start`` until ``lookup`` is negative.

        Returns the row at which each window stopped and the lookup results up to that row.
        """
        matches = np.full(self.keys.shape, -1, np.int32)
        depth = start + np.zeros_like(self.reach)
        for row, keys in enumerate(self.keys):
            active = np.flatnonzero((depth == row) & (self.reach > row))
            matches[row, active] = lookup(keys[active])
            depth += matches[row] >= 0
        return depth, matches


def text_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each text of a block, including ``END``."""
    return np.diff(np.flatnonzero(tokens == END), prepend=-1)


def encode_windows(
    tokens: np.ndarray,
    ranks: np.ndarray,
    positions: np.ndarray,
    reach: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Encode the windows at ``positions``, using each word's 1-based rank or, if none, its hash."""
    codes, reach = np.where(ranks < 0, tokens, ranks + 1), reach[positions]
    lagged_codes = (codes.take(positions - lag, mode="wrap") for lag in range(width))
    return [
        np.where(lag < reach, words, BLANK) for lag, words in enumerate(lagged_codes)
    ]


def window_keys(windows: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Return the :func:`ngram_keys` of :func:`encode_windows` output, given one window per row."""
    hashes = np.append(BLANK, vocabulary)
    return ngram_keys(
        np.where(
            codes.view(np.uint64) < len(hashes), hashes.take(codes, mode="clip"), codes
        )
        for codes in map(np.ascontiguousarray, windows.T)
    )


def estimate_tokens_and_hot_keys(
    texts_df: DataFrame, width: int
) -> tuple[int, pd.Index]:
    """Estimate the total token count and the hot keys, which would fill a large share of a bucket.

    Both come from a sample. They affect only partitioning, never a count or a score.
    """

    def count_sampled_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in iter_token_blocks(batches):
            ngrams = NgramKeys.of(tokens, width)
            is_sampled = (
                mix64(np.arange(len(tokens), dtype=np.uint64)) % _PROBE_STRIDE == 1
            )
            keys = ngrams.keys[is_sampled & (np.arange(width)[:, None] < ngrams.reach)]
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "n"]
            )

    sample_df = texts_df.select("text").sample(SKEW_PROBE_FRACTION, seed=0)
    counts_df = sum_by(
        sample_df.mapInArrow(count_sampled_keys, "key BIGINT, n BIGINT"), ["key"], "n"
    )
    counts_df, metrics = store_with_metrics(
        counts_df, n_probed=zeroifnull(F.sum("n")) / width
    )
    n_tokens = round(metrics["n_probed"] * _PROBE_STRIDE / SKEW_PROBE_FRACTION)
    samples_per_bucket = metrics["n_probed"] / bucket_count(
        texts_df.sparkSession, n_tokens
    )
    hot_keys_df = counts_df.where(
        col("n") >= max(_LEAST_SAMPLED, _HOT_SHARE_OF_BUCKET * samples_per_bucket)
    )
    hot_keys_df = hot_keys_df.where(
        top_frequency_condition(hot_keys_df, MAX_HOT_KEYS)
    ).select("key")
    return n_tokens, pd.Index(hot_keys_df.toArrow()["key"].to_numpy())


def top_frequency_condition(counts_df: DataFrame, limit: int) -> Column:
    """Return a filter with the lowest threshold on ``n`` that keeps at most ``limit`` rows."""
    cumulative_rows = 0
    for n, n_rows in (
        counts_df.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).collect()
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return col("n") > n
    return lit(True)
