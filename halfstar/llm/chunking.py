"""Content-defined chunking of texts with a gear rolling hash.

The 32-bit hash is updated as ``h = (h << 2) + gear[byte]``, so it covers a 16-byte window. A text
is split after each word whose end has the minimum hash among ``MAX_CHUNK_WORDS`` consecutive words.
Unlike a zero-bit mask test with a forced split at a maximum size, this rule bounds the chunk size
while depending only on local content. An insertion does not shift boundaries a few words away.
"""

from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from halfstar.llm.words import Words, is_space

MAX_CHUNK_WORDS = 8
WINDOW_BYTES = 16

# Maximum number of words that chunk matching can miss at both ends of a duplicate passage combined.
EDGE_WORDS = 2 * (MAX_CHUNK_WORDS - 1) + WINDOW_BYTES // 2

_SHIFT = 32 // WINDOW_BYTES
_BYTES = np.arange(256, dtype=np.uint64)
# All whitespace bytes share one gear value, so rewrapping lines does not shift chunk boundaries.
GEAR_TABLE = mix64(np.where(is_space(_BYTES), 0x20, _BYTES) + GOLDEN_GAMMA).astype(
    np.uint32
)


class Chunks(NamedTuple):
    """Per-chunk arrays: text index, first word's index within that text, word count and digest."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    digest: np.ndarray


def gear_hashes(words: Words) -> np.ndarray:
    """Return the rolling hash at each word's end, left-padding texts with a window of spaces."""
    text_ids = segment_ids(words.counts)
    pad_positions = np.repeat(words.text_offsets[:-1], WINDOW_BYTES)
    hashes = GEAR_TABLE[np.insert(words.data, pad_positions, 0x20)]
    # Each pass doubles the number of bytes covered by the hash at each position.
    for stride in (2**step for step in range(WINDOW_BYTES.bit_length() - 1)):
        hashes[stride:] += hashes[:-stride] << np.uint32(_SHIFT * stride)
    return hashes[words.ends - 1 + WINDOW_BYTES * (text_ids + 1)]


def split_into_chunks(words: Words) -> Chunks:
    """Split all texts into chunks of one to ``MAX_CHUNK_WORDS`` words.

    Each digest includes the rolling hash at the chunk's start, so a short chunk such as "of the"
    only matches when preceded by the same bytes.
    """
    text_ids = segment_ids(words.counts)
    rolling_hashes = gear_hashes(words)
    is_boundary = np.zeros(len(text_ids) + 1, bool)
    is_boundary[words.offsets] = True
    is_boundary[_window_minima(rolling_hashes, text_ids) + 1] = True
    offsets = np.flatnonzero(is_boundary)
    first_word = offsets[:-1]
    length = np.diff(offsets)
    start = first_word - words.offsets[text_ids[first_word]]
    positional_hashes = mix64(
        words.hashes() + concat_ranges(1, length).astype(np.uint64) * GOLDEN_GAMMA
    )
    context = np.where(start > 0, rolling_hashes[first_word - 1], 0).astype(np.uint64)
    return Chunks(
        text_ids[first_word],
        start,
        length,
        mix64(segment_sums(positional_hashes, offsets) + context),
    )


def _window_minima(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window within a single text."""
    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(text_ids), dtype=np.uint64
    )
    for stride in (2**step for step in range(MAX_CHUNK_WORDS.bit_length() - 1)):
        minima = np.minimum(minima[:-stride], minima[stride:])
    in_same_text = text_ids[: len(minima)] == text_ids[MAX_CHUNK_WORDS - 1 :]
    return minima[in_same_text].astype(np.uint32).astype(np.int64)
