"""Vectorised word tokenisation and hashing of Arrow text batches, with no per-word Python objects."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
)

# Process texts in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [256**length - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)
_ROW_OVERHEAD_BYTES = 32


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[row_slice] for row_slice in slices_by_size(sizes, max_bytes))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``text_offsets[t]`` and at word ``offsets[t]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_offsets = text_bytes(texts)
        space_mask = is_space(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = space_mask[1:] != space_mask[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
        ends = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word, ASCII-lowercased if ``lower`` is set."""
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        if lower:
            padded |= ((padded >= ord("A")) & (padded <= ord("Z"))) * np.uint8(0x20)
        lane_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_lanes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            content = (
                lane_view[starts]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            return mix64(
                mix64(content) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_lanes(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _LANE_BYTES)
        n_tail_lanes = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _LANE_BYTES
        word_idx = np.repeat(long_words, n_tail_lanes)
        tail_hashes = hash_lanes(
            self.starts[word_idx] + _LANE_BYTES * concat_ranges(1, n_tail_lanes),
            self.ends[word_idx],
        )
        hashes[long_words] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_lanes)
        )
        return hashes
