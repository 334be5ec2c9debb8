"""Test byte-level BPE against ``tiktoken`` and check that round trips are lossless."""

import base64
import hashlib
import os
import sys
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import byte_bpe, byte_codec, queries
from halfstar.llm.byte_codec import ByteCodec
from halfstar.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e.,!'sdtA1é€漢ひ🦩",
    "'ll",
    "  ",
    "aaa",
]


def load_tiktoken_encoding(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.read_ranks(queries.RANK_FILE)


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    return ByteCodec(byte_bpe.read_ranks(request.param)), load_tiktoken_encoding(
        request.param
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(max_size=9)
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference = codecs
    tokens = codec.encode(pa.array(texts, pa.string()))
    assert tokens.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(tokens).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in batch)
        for batch in batched(code_points, 99)
    ]
    actual = ByteCodec(tokenizer).encode(pa.array(texts)).to_pylist()
    assert actual == load_tiktoken_encoding(queries.RANK_FILE).encode_ordinary_batch(
        texts
    )


def test_chunking_at_punctuation_preserves_ids_after_any_character(codecs, monkeypatch):
    monkeypatch.setattr(byte_codec, "_BYTES_PER_CALL", 4)
    (codec, reference), punctuation = codecs, ["'s", ",", "。", '":', "_", "！"]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 50),
    ]
    texts = [
        "".join(
            chr(code_point) + punctuation[code_point % 6] for code_point in code_points
        )
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode_ordinary_batch(
        texts
    )


@pytest.mark.parametrize("unit", ['{"key":[12,"it\'s"]},', "漢字とかな，没有空格。"])
def test_long_texts_without_spaces_are_encoded_in_bounded_chunks(
    codecs, monkeypatch, unit
):
    (codec, reference), chunk_sizes, original_encode_each = (
        codecs,
        [],
        ByteCodec._encode_each,
    )

    def encode_each_spy(self, chunks):
        chunk_sizes.extend(map(len, chunks.to_pylist()))
        return original_encode_each(self, chunks)

    monkeypatch.setattr(ByteCodec, "_encode_each", encode_each_spy)
    texts = ["short", unit * 30_000, "", f"a {unit * 9000} b"]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode_ordinary_batch(
        texts
    )
    assert max(chunk_sizes) <= byte_codec._BYTES_PER_CALL


def test_offsets_match_tokenizers_including_multi_token_characters(spark, tokenizer):
    texts = ["", "a 🦩 flamingo", "漢字 é\n\n x", "plain words", None]
    reference = Tokenizer.from_str(tokenizer)
    rows = sorted(
        byte_bpe.encode(documents(spark, texts), tokenizer, offsets=True).collect()
    )
    assert [row.offsets for row in rows] == [
        reference.encode(text or "").offsets for text in texts
    ]
    assert sum(start <= 2 < end for start, end in rows[1].offsets) > 1


def test_decode_preserves_bytes_when_ids_are_split_mid_character(spark, tokenizer):
    reference = load_tiktoken_encoding(queries.RANK_FILE)
    ids = reference.encode_ordinary("a🦩b")
    id_lists = [ids, ids[:2], ids[2:], None, [None, -1, 10**6, ids[0]]]
    encoded_df = literal_table(
        spark, enumerate(id_lists), "doc_id INT, token_ids ARRAY<INT>"
    )
    full, prefix, suffix, null, unknown = sorted(
        byte_bpe.decode(encoded_df, tokenizer).collect()
    )
    assert full.text == "a🦩b" and prefix.bytes + suffix.bytes == full.bytes
    assert [prefix.text, suffix.text] == [
        reference.decode(ids[:2]),
        reference.decode(ids[2:]),
    ]
    assert prefix.text == "a\ufffd" and (null.text, unknown.text) == ("", "a")


def test_edge_case_rows_round_trip_losslessly(spark, tokenizer):
    rows = make_edge_case_documents()
    reference = load_tiktoken_encoding(queries.RANK_FILE)
    encoded_df = byte_bpe.encode(
        add_conflicting_columns(table(spark, "documents", rows)), tokenizer
    )
    expected = [(row[0], reference.encode_ordinary(row[1] or "")) for row in rows]
    assert_same_rows(
        encoded_df, [(doc_id, len(tokens), tokens) for doc_id, tokens in expected]
    )
    decoded_df = byte_bpe.decode(add_conflicting_columns(encoded_df), tokenizer).select(
        "doc_id", "text"
    )
    assert_same_rows(decoded_df, [(row[0], row[1] or "") for row in rows])


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        byte_bpe.round_trip(corrupted_df, tokenizer).first().bytes
        == "a\ufffdb".encode()
    )


def test_query_digests_match_tiktoken_without_shuffle(spark, supplied_odd_data):
    expected = []
    reference = load_tiktoken_encoding(queries.RANK_FILE)
    for row in read_stored_rows(supplied_odd_data, "documents"):
        ids = reference.encode_ordinary(row["text"] or "")
        payloads = np.array(ids, "<u4").tobytes(), reference.decode_bytes(ids)
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.byte_bpe_round_trip(spark, supplied_odd_data)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        byte_bpe.read_ranks("ranks", str(tmp_path))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), tokenizer), tokenizer
        ).count()
        == 0
    )
