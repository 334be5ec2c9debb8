"""Test the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import buckets, key_filter, language_model, queries, windows
from halfstar.llm.language_model import TreeSettings, fit_language_model, score_texts
from halfstar.llm.suffix_tree import DISCOUNT
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

END = " "


class ReferenceContextTree:
    def __init__(self, texts, settings):
        self.counts = Counter(
            (*context[start:], token)
            for text in texts
            for context, token in self.events(text, settings.max_depth)
            for start in range(len(context) + 1)
        )
        unigram_counts = [n for ngram, n in self.counts.items() if len(ngram) == 1]
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1
        self.depth = settings.max_depth
        self.listed = {}
        for (*context, token), n in self.counts.items():
            if context and n >= settings.min_count:
                probability = (n - DISCOUNT) / self.counts[tuple(context)]
                self.listed.setdefault(tuple(context), {})[token] = probability
        retained_contexts = [
            ctx
            for ctx, token_probs in self.listed.items()
            if self.gain(ctx) > settings.min_gain * len(token_probs)
        ]
        self.states = {()} | {
            context[start:]
            for context in retained_contexts
            for start in range(len(context))
        }

    @staticmethod
    def events(text, depth):
        tokens = (END, *split_words(text, lower=True), END)
        return [
            (tokens[max(0, i - depth) : i], tokens[i]) for i in range(1, len(tokens))
        ]

    def backoff(self, context):
        token_probs = self.listed[context]
        return (1 - sum(token_probs.values())) / (
            1 - sum(self.probability(context[1:], t) for t in token_probs)
        )

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 1) / self.denominator
        explicit_prob = self.listed[context].get(token)
        return explicit_prob or self.backoff(context) * self.probability(
            context[1:], token
        )

    def gain(self, context):
        token_probs = self.listed[context]
        explicit_gain = sum(
            p * math.log(p / self.probability(context[1:], t))
            for t, p in token_probs.items()
        )
        return self.counts[context] * (
            explicit_gain
            + (1 - sum(token_probs.values())) * math.log(self.backoff(context))
        )

    def row(self, doc_id, text):
        events = [
            (
                next(
                    context[i:]
                    for i in range(self.depth + 1)
                    if context[i:] in self.states
                ),
                token,
            )
            for context, token in self.events(text, self.depth)
        ]
        return (
            doc_id,
            len(events),
            sum((token,) in self.counts for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
            sum(len(state) for state, _ in events) / len(events),
        )


def make_context_dependent_texts(seed, n_texts):
    """Generate texts in which the word after "big apple" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "The big apple pie",
        "a big apple tree",
        "green apple juice",
        "big deal",
        "x",
        "y",
        "z",
    ]
    return [
        " ".join(
            [*rng.choices(phrases, k=rng.randrange(12)), f"rare{rng.randrange(300)}"]
        )
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, make_context_dependent_texts(0, 400)))


def test_scores_match_reference(spark, model, no_broadcasts):
    reference = ReferenceContextTree(
        make_context_dependent_texts(0, 400), TreeSettings()
    )
    texts = make_context_dependent_texts(1, 80)
    assert ("the", "big", "apple") in reference.states
    assert ("x", "z") in reference.listed.keys() - reference.states
    expected = [reference.row(n, text) for n, text in enumerate(texts)]
    assert_same_rows(score_texts(documents(spark, texts), model), expected)


@pytest.mark.parametrize("head_entries, filter_words", [(0, 2**12), (20, 1)])
def test_small_head_or_saturated_bloom_filter_does_not_change_scores(
    spark, no_broadcasts, monkeypatch, head_entries, filter_words
):
    monkeypatch.setattr(language_model, "HEAD_ENTRIES", head_entries)
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_words)
    train_texts = make_context_dependent_texts(0, 400) + [""] * 20
    texts = [*make_context_dependent_texts(1, 80), "", None]
    reference = ReferenceContextTree(train_texts, TreeSettings())
    scored_df = score_texts(
        documents(spark, texts), fit_language_model(documents(spark, train_texts))
    )
    assert_same_rows(
        scored_df, [reference.row(n, text) for n, text in enumerate(texts)]
    )


def test_learns_phrase_seen_eight_times_in_nine_million_tokens(spark):
    phrases = ["one two three four", "five six seven eight"]
    train_texts = ["x " * 100_000] * 90 + phrases * 7 + phrases[:1]
    scored_df = score_texts(
        documents(spark, phrases), fit_language_model(documents(spark, train_texts))
    )
    seen_eight_times, seen_seven_times = scored_df.orderBy("doc_id").collect()
    assert seen_eight_times.mean_context >= 1 > seen_seven_times.mean_context
    assert seen_eight_times.score == pytest.approx(
        math.log10((8 - DISCOUNT) ** 5 / 105 / 8**4)
    )


def test_every_next_word_distribution_sums_to_one(model):
    entries = model.entries.toArrow().to_pandas().set_index("key")
    words = entries[entries.is_word & (entries.n >= TreeSettings().min_count)]
    unknown_key = -2
    unigram_probs = (words.n + 1) / model.denominator
    root_log_probs = np.log10([*unigram_probs, 1 - unigram_probs.sum()])
    symbols = np.arange(-1, len(unigram_probs))
    grid = np.stack(np.meshgrid(*[symbols] * 4, indexing="ij")).reshape(4, -1)[::-1]
    scores = root_log_probs[grid[0]]
    depths = np.zeros(grid.shape[1], int)
    tokens = np.append(words.index, unknown_key)[grid]
    keys_by_depth = windows.ngram_keys(tokens[1:]), windows.ngram_keys(tokens)[1:]
    for context_keys, ngram_keys in zip(*keys_by_depth, strict=True):
        backoff = entries.backoff.reindex(context_keys).to_numpy()
        scores += np.nansum(
            [backoff, entries.lift.reindex(ngram_keys).to_numpy()], axis=0
        )
        depths += ~np.isnan(backoff)
    assert depths.max() == 3
    assert np.allclose((10**scores).reshape(-1, len(symbols)).sum(axis=1), 1)


def test_hot_keys_and_multi_bucket_batches_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(windows, "SKEW_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(buckets, "DIRECT_BUCKETS", 1)
    monkeypatch.setattr(language_model, "HEAD_ENTRIES", 5)
    train_texts = make_context_dependent_texts(0, 400)
    texts = (
        make_context_dependent_texts(1, 80)
        + ["green apple juice of unseen words"] * 300
    )
    assert len(windows.estimate_tokens_and_hot_keys(documents(spark, texts), 4)[1]) > 20
    reference = ReferenceContextTree(train_texts, TreeSettings())
    scored_df = score_texts(
        documents(spark, texts), fit_language_model(documents(spark, train_texts))
    )
    assert_same_rows(
        scored_df, [reference.row(n, text) for n, text in enumerate(texts)]
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, small_data):
    held_out = queries.language_scores(spark, small_data).where("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_fits_and_scores_every_edge_case_row(spark):
    rows = make_edge_case_documents()
    settings = TreeSettings(min_count=3)
    input_df = add_conflicting_columns(table(spark, "documents", rows))
    reference = ReferenceContextTree([r[1] for r in rows], settings)
    scored_df = score_texts(input_df, fit_language_model(input_df, settings))
    assert_same_rows(
        scored_df, [reference.row(*row[:2]) for row in rows], tolerance=1e-5
    )


def test_model_fitted_on_empty_input_scores_zero(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), empty_model).count() == 0
    assert_same_rows(
        score_texts(documents(spark, ["a b"]), empty_model), [(0, 3, 0, 0.0, 0.0, 0.0)]
    )
