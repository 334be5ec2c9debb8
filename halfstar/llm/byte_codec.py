"""Per-task codec for ``byte_bpe``: encodes Arrow strings to token ids and decodes ids to bytes.

The ``tokenizers`` library merges characters, so all 256 bytes are mapped to printable characters.
"""

import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm.arrays import lengths_to_offsets, slices_by_size
from halfstar.llm.words import is_space, text_bytes

# Printable Latin-1 bytes map to themselves. The rest map to code points starting at U+0100.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES_PER_CALL = 2**16
# ASCII, Chinese or Japanese punctuation after a letter or digit, which always starts a pre-token.
_SIGN_AFTER_WORD = re.compile(r"(?<=[^\W_])[!-/:-@\[-`{-~、。！，：；？]")


def byte_characters() -> str:
    """Return the byte-to-character mapping as a string indexed by byte value."""
    code_points = count(0x100)
    return "".join(
        chr(byte if byte in _VISIBLE else next(code_points)) for byte in range(256)
    )


class ByteCodec:
    """A tokenizer with a lookup table from token id to bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        # Reserve one extra, empty entry for all unknown ids.
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self._contents = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._contents).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, tokenizing each distinct text segment only once."""
        data, text_offsets = text_bytes(texts)
        boundaries = _add_punctuation_boundaries(
            data, _find_safe_boundaries(data, text_offsets)
        )
        segments = binary_array_from_offsets(data, boundaries).dictionary_encode()
        ids = self._encode_each(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def decode(self, tokens: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        token_bytes = self._contents.take(self._known(tokens))
        data, offsets = text_bytes(token_bytes)
        return binary_array_from_offsets(data, offsets[_list_offsets(tokens)])

    def spans(self, tokens: pa.ListArray) -> pa.ListArray:
        """Return the ``start`` and ``end`` of each token in code points.

        A character whose bytes are split across several tokens is included in each one's span.
        """
        data, byte_offsets = text_bytes(self._contents.take(self._known(tokens)))
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        offsets = _list_offsets(tokens)
        text_starts = np.repeat(
            char_offsets[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        bounds = char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]
        spans = [(bound - text_starts).astype(np.int32) for bound in bounds]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        )

    def _encode_each(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        sizes = pc.binary_length(segments).to_numpy()
        id_arrays = [np.zeros(0, np.int32)]
        for batch_slice in slices_by_size(sizes, _BYTES_PER_CALL):
            batch = (
                segments[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch.tolist()], is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_arrays)
        offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]), lengths_to_offsets(sizes)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _known(self, tokens: pa.ListArray) -> np.ndarray:
        ids = tokens.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._lengths) - 1
        return np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))


def binary_array_from_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the split pattern starts a new match regardless of context.

    This holds wherever ASCII whitespace follows a character that is not Unicode whitespace.
    """
    is_whitespace = is_space(data)
    is_boundary = np.append(is_whitespace, True)
    is_boundary[1:-1] &= ~is_whitespace[:-1]
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, or E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _add_punctuation_boundaries(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Split long segments without whitespace, such as minified code, at punctuation.

    The ``tokenizers`` library needs over a hundred bytes of memory per byte of a segment.
    """
    splits = []
    for i in np.flatnonzero(np.diff(boundaries) > _BYTES_PER_CALL):
        byte_pos, char_pos = boundaries[i], 0
        text = data[byte_pos : boundaries[i + 1]].tobytes().decode()
        while match := _SIGN_AFTER_WORD.search(text, char_pos + _BYTES_PER_CALL // 4):
            byte_pos = byte_pos + len(text[char_pos : match.start()].encode())
            char_pos = match.start()
            splits.append(byte_pos)
    return (
        np.insert(boundaries, np.searchsorted(boundaries, splits), splits)
        if splits
        else boundaries
    )
