"""Encode documents to token ids and decode them using a pretrained BPE vocabulary.

Partitions are processed independently, without a shuffle. Within a block of texts, each distinct
word and each shared prefix is encoded only once.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import slices_by_size
from halfstar.llm.bpe_codec import Codec, validate_definition
from halfstar.llm.words import SLICE_BYTES, iter_text_slices

# Size of a text block whose words share one trie. Bounds memory usage per task.
BLOCK_BYTES = 8 * 2**20


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file from ``folder`` (default: ``TOKENIZER_DIR``).

    The tokenizer must be a byte-level BPE, with or without an end-of-word suffix. Its words may
    contain whitespace only at the start, and no full stop or comma after a letter. Truncation and
    padding settings are ignored.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    validate_definition(definition)
    return definition


def encode(
    documents: DataFrame, tokenizer: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise ``text`` without truncation and return ``keys``, ``n_tokens`` and ``token_ids``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Each input
    row produces one output row, including duplicates and rows with a null id; empty input produces
    empty output. A null text is treated as empty. Other columns are not read.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens in _encode_batches(batches, Codec(tokenizer)):
            yield rows.append_column("token_ids", tokens)

    schema = f"{documents.select(*keys).schema.toDDL()}, n_tokens BIGINT, token_ids ARRAY<INT>"
    return documents.select(*keys, "text").mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer)
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in (
                batch[chunk] for chunk in slices_by_size(lengths + 1, SLICE_BYTES)
            ):
                yield rows.select(["doc_id"]).append_column(
                    "text", codec.decode(rows["token_ids"])
                )

    schema = _schema(encoded_df, "text STRING")
    return encoded_df.select("doc_id", "token_ids").mapInArrow(decode_partition, schema)


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id, n_tokens, packed_ids, decoded``.

    The ids are packed as little-endian 32-bit integers, the format that training jobs read.
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer)
        for rows, tokens in _encode_batches(batches, codec):
            id_arrays = np.split(
                tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()[1:-1]
            )
            packed = pa.array([ids.tobytes() for ids in id_arrays], pa.binary())
            rows = rows.append_column("packed_ids", packed)
            yield rows.append_column("decoded", codec.decode(tokens))

    schema = _schema(documents, "n_tokens BIGINT, packed_ids BINARY, decoded STRING")
    return documents.select("doc_id", "text").mapInArrow(round_trip_partition, schema)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], codec: Codec
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for block in iter_text_slices(batches, BLOCK_BYTES):
        for chunk, tokens in codec.encode(block["text"]):
            counts = tokens.value_lengths().cast(pa.int64())
            yield block[chunk].drop_columns("text").append_column(
                "n_tokens", counts
            ), tokens


def _schema(source_df: DataFrame, columns_ddl: str) -> str:
    return f"doc_id {source_df.select('doc_id').dtypes[0][1]}, {columns_ddl}"
