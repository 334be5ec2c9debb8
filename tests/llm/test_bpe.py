"""Test the trie encoder against sequential merges, and the operators against ``tokenizers``."""

import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import bpe, queries
from halfstar.llm.bpe_codec import Codec, validate_definition
from halfstar.llm.bpe_trie import TrieEncoder, build_trie, traverse_depth_first
from halfstar.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x85\xa0\u2003\u3000\u0301'sStΣİß1é.,<",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, BYTE_BPE_FILE])
def both_codecs(request):
    definition = bpe.read_tokenizer(request.param)
    return Codec(definition), Tokenizer.from_str(definition)


def reference_apply_merges(tokens, merges):
    for left, right, result in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == (left, right):
                merged[-1] = result
            else:
                merged.append(token)
        tokens = merged
    return tuple(tokens)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", max_size=14), unique=True)
)
def test_trie_encoder_matches_sequential_merges(rng, words):
    merges = [
        (rng.randrange(token), rng.randrange(token), token) for token in range(2, 14)
    ]
    expected = [
        reference_apply_merges(["ab".index(c) for c in word], merges) for word in words
    ]
    assert TrieEncoder({"a": 0, "b": 1}, merges).encode(words) == expected


def test_each_shared_prefix_is_visited_once():
    words = ["tea", "to", "team", "ten", "a", "teammate", "te"]
    n_visited = sum(
        len(words[index]) - depth
        for index, depth in traverse_depth_first(build_trie(words))
    )
    assert n_visited == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_codec_matches_tokenizers_on_arbitrary_text(both_codecs, texts):
    codec, reference = both_codecs
    [(_, tokens)] = codec.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokens.to_pylist() == expected
    assert codec.decode(tokens).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("tables", ["small_data", "odd_corpus"])
def test_round_trip_digests_match_tokenizers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = Tokenizer.from_str(bpe.read_tokenizer(queries.TOKENIZER_FILE))
    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = bpe.read_tokenizer(BYTE_BPE_FILE)
    rows = make_edge_case_documents()
    encoded_df = bpe.encode(
        add_conflicting_columns(table(spark, "documents", rows)), tokenizer
    )
    assert_same_rows(
        bpe.decode(encoded_df, tokenizer), [(row[0], row[1] or "") for row in rows]
    )


def test_decode_skips_invalid_token_ids(spark):
    # Deliberately corrupted IDs: null, negative, out of range, and a partial UTF-8 character.
    rows = [(1, None), (2, [64, None, -1, 99_999, 65]), (3, [127])]
    encoded_df = literal_table(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    decoded_df = bpe.decode(encoded_df, bpe.read_tokenizer(BYTE_BPE_FILE))
    assert_same_rows(decoded_df, [(1, ""), (2, "ab"), (3, "\ufffd")])


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(documents(spark, []), bpe.read_tokenizer(BYTE_BPE_FILE)).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_options():
    spec = json.loads(bpe.read_tokenizer(BYTE_BPE_FILE))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        validate_definition(json.dumps(spec))
