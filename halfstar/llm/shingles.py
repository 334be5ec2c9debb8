"""Word shingle sets for texts, and the Jaccard similarity threshold used to match them."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from halfstar.llm.words import Words, iter_text_slices


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    @property
    def worth(self) -> int:
        """Overlap weight: two sets match if ``worth * overlap`` reaches their summed :meth:`needs`."""
        return 2 * (100 + self.percent)

    def needs(
        self, sizes: np.ndarray, n_missing: int = 0, n_consensus: int = 0
    ) -> np.ndarray:
        """Return each set's integer contribution to a pair's weighted overlap threshold.

        For sets missing ``n_missing`` shingles of a consensus set, the threshold applies to the
        overlap of their differences from the consensus. Contributions may then be negative.
        """
        return 2 * self.percent * sizes + (100 + self.percent) * (
            2 * n_missing - n_consensus
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a match, which is also a match's minimum size."""
        return -(-sizes * self.percent // 100)


class ShingleSets(NamedTuple):
    """Concatenated 64-bit shingle ``hashes``, sorted within each set, and the set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each text, with A to Z lowercased.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    slices = iter_text_slices(pa.table({"text": texts}).to_batches())
    slice_sets = [
        _build_shingle_sets(Words.of(batch["text"]), width) for batch in slices
    ]
    return ShingleSets(
        *(np.concatenate(columns) for columns in zip(*slice_sets, strict=True))
    )


def _build_shingle_sets(words: Words, width: int) -> ShingleSets:
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes(lower=True)
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes = mix64(
            window_hashes + padded[offset : offset + len(window_hashes)] + GOLDEN_GAMMA
        )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    text_ids = segment_ids(counts)
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct_idx, _ = runs(text_ids, hashes)
    return ShingleSets(
        hashes[distinct_idx], np.bincount(text_ids[distinct_idx], minlength=len(counts))
    )
