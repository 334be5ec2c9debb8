"""Split texts into passages and compute a fixed-length feature vector for each passage."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from halfstar.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids, concat_ranges
from halfstar.llm.words import Words

PASSAGE_WORDS = 64

# Each byte group is one class; all remaining bytes share one additional class.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASSES = np.array(
    [
        next(
            (
                class_id
                for class_id, group in enumerate(_BYTE_GROUPS, 1)
                if byte in group
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 32
_REPETITION_FEATURES = 4

N_FEATURES = (
    len(_BYTE_GROUPS) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + _REPETITION_FEATURES
)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``N_FEATURES`` values per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without words
    yields one passage. Features are the square roots of the proportions of byte classes, word
    lengths, word hash buckets, and words that repeat the previous word, an earlier word in the
    passage or an earlier trigram in the text.
    """
    words = Words.of(texts)
    n_passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_idx = segment_ids(n_passages)
    passage_idx = concat_ranges(0, n_passages)
    first_word = (
        words.offsets[text_idx]
        + passage_idx * words.counts[text_idx] // n_passages[text_idx]
    )
    first_byte = np.where(
        passage_idx,
        np.append(words.starts, 0)[first_word],
        words.text_offsets[text_idx],
    )
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(words.data))

    hashes = words.hashes()
    prev_hashes = _lag_within_text(hashes, words)
    trigram_hashes = (
        mix64(mix64(_lag_within_text(prev_hashes, words)) + prev_hashes) + hashes
    )
    repeat_flags = [
        hashes == prev_hashes,
        _is_repeat(hashes, n_words),
        _is_repeat(trigram_hashes, words.counts),
    ]
    proportions = [
        _class_proportions(_BYTE_CLASSES[words.data], n_bytes, len(_BYTE_GROUPS) + 1),
        _class_proportions(
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            n_words,
            _MAX_WORD_LENGTH,
        ),
        _class_proportions(
            (hashes % _WORD_BUCKETS).astype(np.uint8), n_words, _WORD_BUCKETS
        ),
        *(_class_proportions(flags, n_words, 2)[:, 1:] for flags in repeat_flags),
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(proportions), dtype=np.float32), n_passages


def _class_proportions(
    classes: np.ndarray, lengths: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the proportion of each sequence's elements in each class."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_classes, lengths) + classes
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _lag_within_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value, or 0 for the first word of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[words.offsets] = 0
    return shifted[:-1]


def _is_repeat(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return whether each hash occurred earlier in its sequence."""
    return pd.Index(
        hashes + segment_ids(lengths).astype(np.uint64) * GOLDEN_GAMMA
    ).duplicated()
