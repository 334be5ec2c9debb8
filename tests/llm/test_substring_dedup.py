"""Tests for Gear-hash chunking and substring deduplication."""

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm import queries
from halfstar.llm.chunking import (
    EDGE_WORDS,
    GEAR_TABLE,
    MAX_CHUNK_WORDS,
    split_into_chunks,
    gear_hashes,
)
from halfstar.llm.substring_dedup import PASSAGE_WORDS, remove_repeated_passages
from halfstar.llm.words import Words
from tests.llm.corpus import (
    make_document_rows,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def chunk_texts(*texts):
    return split_into_chunks(Words.of(pa.array(texts, pa.string())))


def remove_spans(text, spans):
    removed_indices = {i for span in spans for i in range(span.start, span.end)}
    return [
        word for i, word in enumerate(split_words(text)) if i not in removed_indices
    ]


def reference_duplicate_spans(text, seen_chunks):
    """Return long spans of consecutive duplicate chunks, adding each chunk to ``seen_chunks``."""
    data = b" " * 16 + (text or "").encode()
    rolling_hashes = list(
        accumulate(
            data, lambda h, byte: (4 * h + int(GEAR_TABLE[byte])) % 2**32, initial=0
        )
    )
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    hashes = [rolling_hashes[match.end()] for match in matches]
    windows = (
        range(end - MAX_CHUNK_WORDS, end)
        for end in range(MAX_CHUNK_WORDS, len(words) + 1)
    )
    boundaries = {0, len(words)} | {
        1 + min(window, key=hashes.__getitem__) for window in windows
    }
    spans = []
    for start, end in pairwise(sorted(boundaries)):
        chunk = (start and hashes[start - 1], *words[start:end])
        if chunk in seen_chunks:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
        seen_chunks.add(chunk)
    return [
        (start, end)
        for start, end in spans
        if end - start >= PASSAGE_WORDS - EDGE_WORDS
    ]


def test_removed_spans_match_reference_on_edge_cases(spark, no_broadcasts):
    texts = [(20 + n, edited(generate_text(500, 200), n, n % 6)) for n in range(40)]
    rows = make_edge_case_documents() + make_document_rows(
        [*texts, (70, f"{generate_text(70, 45)} " * 4), (71, "x " * 99)]
    )
    seen_chunks, expected = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: row[0] or 2**62
    ):
        expected[doc_id, text] = reference_duplicate_spans(text, seen_chunks)
    actual = remove_repeated_passages(table(spark, "documents", rows)).collect()
    assert sum(map(len, expected.values())) > 60
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.removed_spans))) for row in actual],
        [(row[0], expected[row[:2]]) for row in rows],
    )


def test_vectorised_gear_hash_matches_rolling_hash():
    texts = [generate_text(1, 40), "", "é", generate_text(2, 30)]
    expected = []
    for text in texts:
        rolling_hash = 0
        data = b" " * 16 + text.encode() + b" "
        for byte, next_byte in zip(data, data[1:], strict=False):
            rolling_hash = ((rolling_hash << 2) + int(GEAR_TABLE[byte])) % 2**32
            if byte not in b" \n" and next_byte in b" \n":
                expected.append(rolling_hash)
    assert gear_hashes(Words.of(pa.array(texts))).tolist() == expected


def test_chunks_cover_text_and_are_stable_under_insertion():
    words = generate_text(1, 2000).split()
    before = chunk_texts(" ".join(words))
    after = chunk_texts(
        "other text", " ".join([*words[:700], "quite", "new", *words[700:]])
    )
    assert before.length.sum() == 2000 and before.length.max() <= MAX_CHUNK_WORDS
    assert len(set(before.length)) > 4
    assert len(np.setdiff1d(before.digest, after.digest)) <= 4


def test_removes_only_injected_duplicate_passages(spark, no_broadcasts):
    passages = [generate_text(n, PASSAGE_WORDS) for n in range(100)]
    texts = [
        f"{generate_text(100 + n, 30)} {passage} {generate_text(200 + n, 30)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{generate_text(300 + n, 40)}\n{passages[n % 100]} {generate_text(900 + n, 9)}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text(2000 + n, 50)} {generate_text(5000, 20)} {generate_text(3000 + n, 50)}"
        for n in range(100)
    ]
    for row in remove_repeated_passages(documents(spark, texts)).collect():
        if 100 <= row.doc_id < 400:
            [span] = row.removed_spans
            assert 40 <= span.start and span.end <= 40 + PASSAGE_WORDS
            assert (
                row.n_removed_words
                == span.end - span.start
                >= PASSAGE_WORDS - EDGE_WORDS
            )
            assert split_words(row.text) == remove_spans(
                texts[row.doc_id], row.removed_spans
            )
        else:
            assert (row.text, row.n_removed_words, row.removed_spans) == (
                texts[row.doc_id],
                0,
                [],
            )
        assert row.n_chars == len(row.text)


def test_removes_long_duplicates_and_keeps_unique_text_in_supplied_corpus(
    spark, small_data
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_data, "documents")
    }
    seen_passage_hashes = set()
    seen_bigrams = set()
    n_docs_with_duplicates = 0
    for row in sorted(queries.deduplicated_passages(spark, small_data).collect()):
        words = tuple(split_words(texts[row.doc_id]))
        removed_indices = {
            i for span in row.removed_spans for i in range(span.start, span.end)
        }
        for i in range(len(words)):
            passage = words[i : i + PASSAGE_WORDS]
            bigram = words[max(0, i - 1) : i + 1]
            if len(passage) == PASSAGE_WORDS and hash(passage) in seen_passage_hashes:
                assert i + PASSAGE_WORDS // 2 in removed_indices
            assert i not in removed_indices or bigram in seen_bigrams
            seen_passage_hashes.add(hash(passage))
            seen_bigrams.add(bigram)
        assert split_words(row.text) == remove_spans(
            texts.pop(row.doc_id), row.removed_spans
        )
        n_docs_with_duplicates += bool(removed_indices)
    assert n_docs_with_duplicates and not texts


def test_preserves_columns_and_empties_only_duplicate_text_on_edge_cases(spark):
    rows = make_edge_case_documents()
    actual = remove_repeated_passages(
        add_conflicting_columns(table(spark, "documents", rows))
    ).collect()
    duplicate_doc = (None, generate_text(10, 70))
    expected = [
        (None, "", "en", "web", 0) if row[:2] == duplicate_doc else row for row in rows
    ]
    assert sorted((row[:5] for row in actual), key=repr) == sorted(expected, key=repr)
    assert {(row["spans"], row["row"], row["odd.name"]) for row in actual} == {
        ("mine",) * 3
    }
    assert sum(len(row.removed_spans) for row in actual) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
