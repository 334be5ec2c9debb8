"""Tests comparing spelling variants with a brute-force edit lookup. All words are synthetic."""

import random
from itertools import permutations

import numpy as np
import pytest

from halfstar.llm import spelling
from halfstar.llm.letter_tree import LetterKDTree, encode_letter_counts
from halfstar.llm.spelling import SpellingConfig, group_spelling_variants, extract_words
from halfstar.sources.tables import literal_table
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def make_words_df(spark, words):
    return literal_table(spark, [(word,) for word in words], "word STRING").repartition(
        3
    )


def make_similar_words():
    """Generate similar words covering a small alphabet, anagrams, a shared prefix and a large alphabet."""
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(900)]
    words += map("".join, permutations("abcde"))
    suffixes = ("".join(rng.choices("xyz", k=rng.randint(2, 5))) for _ in range(400))
    words += [f"commonstart{suffix}" for suffix in suffixes]
    words += [f"{chr(0x4E00 + n)}🦩{chr(0x4E00 + n % 7)}" for n in range(150)]
    return [word for word in words for _ in range(rng.choice([1, 1, 1, 2, 7, 30]))]


def test_range_search_matches_brute_force():
    letters = np.random.default_rng(0).integers(0, 7, (600, 8))
    counts = np.stack([np.bincount(word, minlength=7) for word in letters])
    points = encode_letter_counts(letters.ravel(), np.full(len(letters), 8))
    query_indices, match_indices = LetterKDTree(points).search(points, fewer=1, more=1)
    expected = np.argwhere(np.abs(counts[:, None] - counts).sum(axis=2) <= 2)
    assert sorted(zip(query_indices, match_indices, strict=True)) == list(
        map(tuple, expected)
    )
    assert len(expected) < len(letters) ** 2 / 20


@pytest.mark.parametrize("words_per_tree", [spelling.WORDS_PER_TREE, 40])
def test_variants_match_brute_force(spark, no_broadcasts, words_per_tree):
    words = make_similar_words()
    config = SpellingConfig(min_length=1, min_count=1, dominance=2)
    expected = plain.variants(words, config)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert_same_rows(
        group_spelling_variants(make_words_df(spark, words), config, words_per_tree),
        expected,
    )


def test_ties_chains_and_thresholds_match_worked_example(spark):
    counts = {
        "spelling": 200,
        "speling": 20,
        "spelinq": 2,
        "zpelinq": 20,
        "spelink": 21,
    }
    counts |= {"sepling": 2, "spellin": 1, "spelin": 50}
    words = [word for word, n in counts.items() for _ in range(n)]
    expected = [
        ("spelling", None, "spelling", 200, 1, None),
        ("speling", "spelling", "spelling", 20, 3, 200),
        ("spelinq", "spelink", "spelink", 2, 3, 21),
        ("spelink", None, "spelink", 21, 2, None),
        ("zpelinq", None, "zpelinq", 20, 1, None),
        ("sepling", None, "sepling", 2, 0, None),
    ]
    assert_same_rows(group_spelling_variants(make_words_df(spark, words)), expected)
    tied_df = group_spelling_variants(
        make_words_df(spark, [word for word in words if word != "spelink"])
    )
    assert_same_rows(
        tied_df.filter("word = 'spelinq'"),
        [("spelinq", "speling", "spelling", 2, 2, 20)],
    )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [(1, "ÉCOLE-Straße x2y×z ΟΔΟΣ"), (None, "Abc"), (2, None), (3, "")]
    expected = [(1, "École"), (1, "straße"), (1, "y×z"), (None, "abc")]
    assert_same_rows(
        extract_words(add_conflicting_columns(documents(spark, texts)), min_length=3),
        expected,
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "x" * 70_000
    rows = make_edge_case_documents() + [
        (20, f"{long_word} {long_word}y {long_word}y", None, None, None)
    ]
    extracted_df = extract_words(table(spark, "documents", rows))
    words_df = add_conflicting_columns(
        extracted_df.drop("doc_id").union(make_words_df(spark, [None, None, "", ""]))
    )
    expected = plain.variants(
        row.word for row in extracted_df.collect() if len(row.word) < len(long_word)
    )
    expected += [
        (word, None, word, 2, 1, None) for word in (long_word, f"{long_word}y")
    ]
    assert_same_rows(group_spelling_variants(words_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).count() == 0
