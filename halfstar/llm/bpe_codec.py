"""Byte-level BPE codec that applies a tokenizer file to the Arrow batches of one task.

The ``tokenizers`` library is used only for normalisation and pre-tokenisation, so that its own
Unicode tables define word boundaries. Texts are first split into runs that no word spans, and each
distinct run is passed to the library at most once per batch. Merges are applied by ``bpe_trie``.
"""

import codecs
import json
import re
import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    slices_by_count,
)
from halfstar.llm.bpe_trie import TrieEncoder
from halfstar.llm.words import SLICE_BYTES, is_space, text_bytes

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from 256 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Offset added to a character's code point to form its end-of-word symbol.
_WORD_END_SHIFT = 0x1000
# A special token is a single-symbol word whose code point is this offset plus the token id.
_SPECIAL_SYMBOLS = 0x10000
# Lowercase Latin, Greek and Cyrillic letters. A plain run is a space followed by these letters.
_WORD_LETTERS = string.ascii_lowercase + "".join(
    map(
        chr,
        [
            *range(0xDF, 0xF7),
            *range(0xF8, 0x100),
            *range(0x3AC, 0x3CF),
            *range(0x430, 0x450),
        ],
    )
)
_WORD_LIST_TYPE = pa.list_(pa.string())
_RUNS_PER_BATCH = 2**14


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary."""
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    printable = {chr(byte): byte for byte in _VISIBLE_BYTES}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def validate_definition(definition: str) -> None:
    """Raise ValueError if the tokenizer uses features that :class:`Codec` does not support."""
    spec = json.loads(definition)
    model = spec["model"]
    decoder = spec["decoder"]
    pre_tokenizer = json.dumps(spec["pre_tokenizer"])
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "no byte-level step": '"ByteLevel"' not in pre_tokenizer,
        "a prefix space": '"add_prefix_space": true' in pre_tokenizer,
        "a decoder that is not byte-level": decoder and decoder["type"] != "ByteLevel",
        "added tokens that are not matched literally": any(
            token["normalized"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"[\s.,]", token["content"])
            for token in spec["added_tokens"]
        ),
    } | {name: model.get(name) for name in options}
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"The tokenizer has {', '.join(violations)}")


class Codec:
    """Encoder and decoder equivalent to the tokenizer with the given JSON ``definition``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        suffix = model.get("end_of_word_suffix") or ""
        char_to_byte = byte_alphabet()
        self._closing = {
            c: chr(ord(c) + _WORD_END_SHIFT) if suffix else c for c in char_to_byte
        }
        alphabet = {c: vocab[c] for c in char_to_byte}
        alphabet |= {symbol: vocab[c + suffix] for c, symbol in self._closing.items()}
        alphabet |= {
            chr(_SPECIAL_SYMBOLS + token): token for token in self._special.values()
        }
        self._shown = "".join(sorted(char_to_byte, key=char_to_byte.get))
        self._plain_lead = self._lead_of_plain_runs()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._encoder = TrieEncoder(alphabet, merges)

        self._joins_bytes = spec["decoder"] is not None
        token_bytes: list[bytes | None] = [None] * (
            1 + max((vocab | self._special).values())
        )
        for text, token in (vocab | self._special).items():
            as_bytes = self._joins_bytes and all(c in char_to_byte for c in text)
            token_bytes[token] = (
                bytes(map(char_to_byte.get, text)) if as_bytes else text.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield a row slice and its token ids for each chunk of texts; nulls have no tokens."""
        data, text_offsets = text_bytes(texts)
        boundaries = _run_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        run_tokens = self._encode_runs(runs.dictionary)
        first_run_indices = np.searchsorted(boundaries, text_offsets.astype(np.int32))
        for chunk in slices_by_size(np.diff(text_offsets) + 1, SLICE_BYTES):
            offsets = first_run_indices[chunk.start : chunk.stop + 1]
            run_ids = runs.indices[offsets[0] : offsets[-1]].to_numpy()
            tokens, offsets = _gather_and_concat(
                *run_tokens, run_ids, offsets - offsets[0]
            )
            yield chunk, pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)

    def decode(self, token_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. Null lists decode to ``""``."""
        tokens = token_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (tokens < 0) | (tokens >= len(self._spellings))
        pieces = self._spellings.take(pa.array(tokens, mask=is_unknown))
        offsets = lengths_to_offsets(
            token_lists.value_lengths().fill_null(0).to_numpy()
        )
        if pieces.null_count:
            offsets = lengths_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(b"" if self._joins_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, pieces.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the runs and return a flat array of token ids with per-run offsets."""
        slices = slices_by_count(len(runs), _RUNS_PER_BATCH)
        word_chunks = [
            pa.array(self._words_of(runs[chunk]), _WORD_LIST_TYPE) for chunk in slices
        ]
        word_lists = pa.chunked_array(word_chunks, _WORD_LIST_TYPE).combine_chunks()
        words = word_lists.flatten()
        unique_words = pc.unique(words).sort()
        encodings = self._encoder.encode(
            unique_words.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return _gather_and_concat(
            *_flatten(encodings), pc.index_in(words, unique_words).to_numpy(), offsets
        )

    def _words_of(self, runs: pa.Array) -> Iterator[list[str]]:
        """Yield each run's words as symbols. Plain runs are single words and bypass the library."""
        prefix = self._plain_lead
        end_symbols = self._closing
        plain_mask = pc.match_substring_regex(runs, f"^ [{_WORD_LETTERS}]+$")
        columns = (
            column.to_numpy(zero_copy_only=False).tolist()
            for column in (runs, plain_mask)
        )
        for run, is_plain in zip(*columns, strict=True):
            if is_plain and prefix is not None:
                word = codecs.charmap_decode(run.encode(), "strict", self._shown)[0]
                yield [prefix + word[1:-1] + end_symbols[word[-1]]]
            else:
                yield list(self._library_words(run))

    def _library_words(self, run: str) -> Iterator[str]:
        for piece in self._special_pattern.split(run):
            if piece in self._special:
                yield chr(_SPECIAL_SYMBOLS + self._special[piece])
            else:
                for word, _ in self._split(self._normalise(piece)):
                    yield word[:-1] + self._closing[word[-1]]

    def _lead_of_plain_runs(self) -> str | None:
        """Return the prefix replacing a plain run's space, or None if letters change or split."""
        letters = "".join(self._shown[byte] for byte in _WORD_LETTERS.encode())
        words = [word for word, _ in self._split(self._normalise(f" {_WORD_LETTERS}"))]
        is_preserved = len(words) == 1 and words[0].endswith(letters)
        return words[0].removesuffix(letters) if is_preserved else None


def _run_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: before whitespace, and between a letter and a full stop or comma."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _flatten(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64))
    return np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets


def _gather_and_concat(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the segments at ``indices`` and concatenate them per ``group_offsets`` range."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return (
        values[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )
