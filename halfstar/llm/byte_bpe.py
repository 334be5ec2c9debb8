"""Lossless byte-level BPE encoding and decoding of documents.

The vocabulary is loaded from a file of ranked byte strings and converted to a ``tokenizers`` model.
Tokenization runs map-side on Arrow batches, without a shuffle.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from halfstar.llm.arrays import slices_by_size
from halfstar.llm.byte_codec import (
    ByteCodec,
    binary_array_from_offsets,
    byte_characters,
)
from halfstar.llm.words import SLICE_BYTES, iter_text_slices

# Pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace. Merges never
# cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Size of the text block within which words are deduplicated before encoding. Bounds task memory.
BLOCK_BYTES = 8 * 2**20

_OFFSETS_SCHEMA = "offsets ARRAY<STRUCT<start: INT, end: INT>>"


def read_ranks(filename: str, directory: str | None = None) -> str:
    """Load a rank file from ``directory`` (default ``TOKENIZER_DIR``) and return tokenizer JSON.

    Each line holds a base64-encoded token and its rank, which is also its id. Every single byte
    must be a token. Merges are prioritized by the rank of the resulting token.
    """
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    alphabet = byte_characters()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, _, rank in (line.rpartition(b" ") for line in lines if line)
    }
    if not ranks.keys() >= set(alphabet):
        raise ValueError(
            f"{filename} lacks a token for some byte, so it cannot encode every text"
        )
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def encode(
    documents: DataFrame, tokenizer_json: str, offsets: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    If ``offsets`` is true, an ``offsets`` column holds each token's zero-based ``start`` and
    ``end`` in code points. A character split across several tokens is included in each one's span.

    There are no special tokens, so their literal strings are encoded as ordinary text. Each input
    row produces one output row, including duplicates and rows with a null id, and empty input gives
    empty output. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Other
    columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(tokenizer_json)
        for rows, tokens in _encode_batches(batches, codec):
            rows = rows.append_column("token_ids", tokens)
            yield (
                rows.append_column("offsets", codec.spans(tokens)) if offsets else rows
            )

    columns = [
        "n_tokens BIGINT",
        "token_ids ARRAY<INT>",
        *([_OFFSETS_SCHEMA] if offsets else []),
    ]
    return _select_valid_utf8(documents).mapInArrow(
        encode_partition, _schema(documents, *columns)
    )


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id``, the exact ``bytes`` and their ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If
    a token list was split mid-character, ``text`` has U+FFFD for the fragment, but the ``bytes`` of
    both parts still concatenate to the original. Null and unknown ids are skipped, and a null list
    is treated as empty. Each input row produces one output row, and other columns are ignored.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(tokenizer_json)
        for batch in batches:
            for rows in (batch[s] for s in _slice_token_lists(batch["token_ids"])):
                decoded_bytes = codec.decode(rows["token_ids"]).cast(pa.binary())
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "bytes": decoded_bytes}
                )

    schema = _schema(encoded, "bytes BINARY")
    decoded = encoded.select("doc_id", "token_ids").mapInArrow(decode_partition, schema)
    return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def round_trip(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, with the same edge-case handling.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` and the decoded ``bytes``. The ids are packed
    as little-endian 32-bit integers, the format that training jobs read.
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(tokenizer_json)
        for rows, tokens in _encode_batches(batches, codec):
            ids = tokens.flatten().to_numpy().astype("<u4")
            offsets = tokens.offsets.to_numpy()
            packed = binary_array_from_offsets(
                ids, (offsets - offsets[0]).astype(np.int64) * ids.itemsize
            )
            rows = rows.append_column("packed_ids", packed.cast(pa.binary()))
            yield rows.append_column("bytes", codec.decode(tokens).cast(pa.binary()))

    schema = _schema(documents, "n_tokens BIGINT", "packed_ids BINARY", "bytes BINARY")
    return _select_valid_utf8(documents).mapInArrow(round_trip_partition, schema)


def _select_valid_utf8(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", make_valid_utf8("text").alias("text"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: ByteCodec
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for block in iter_text_slices(batches, BLOCK_BYTES):
        tokens = codec.encode(block["text"])
        counts = tokens.value_lengths().cast(pa.int64())
        rows = pa.record_batch({"doc_id": block["doc_id"], "n_tokens": counts})
        yield from ((rows[s], tokens[s]) for s in _slice_token_lists(tokens))


def _slice_token_lists(tokens: pa.ListArray) -> Iterator[slice]:
    return slices_by_size(
        tokens.value_lengths().fill_null(0).to_numpy() + 1, SLICE_BYTES
    )


def _schema(df: DataFrame, *columns: str) -> str:
    return ", ".join([f"doc_id {df.select('doc_id').dtypes[0][1]}", *columns])
