"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import re
import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.attention import AttentionModel
from halfstar.llm.learning import sigmoid
from halfstar.llm.passages import N_FEATURES, PASSAGE_WORDS, passage_features
from halfstar.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    filter_high_quality,
    score_quality,
)
from halfstar.llm.words import Words
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic, deliberately corrupted text.
SPAM = " ".join(["BUY!!! $$$"] * (PASSAGE_WORDS // 2))


def make_text_with_spam(seed, spam_index, n_passages=8):
    passages = [
        generate_text(1000 * seed + n, PASSAGE_WORDS) for n in range(n_passages)
    ]
    return " ".join(
        SPAM if n == spam_index else passage for n, passage in enumerate(passages)
    )


def make_labelled_texts(n):
    """Return texts and document-level labels. Even IDs are clean; odd IDs have one spam passage."""
    texts = [
        make_text_with_spam(seed, seed // 2 % 8 if seed % 2 else None)
        for seed in range(n)
    ]
    return texts, [(seed, 1 - seed % 2, 0) for seed in range(n)]


def reference_features(text):
    """Yield one feature vector per passage, using non-vectorised word and byte counts."""
    data = text.encode()
    hashes = Words.of(pa.array([text])).hashes().tolist()
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    n_passages = max(1, -(-len(matches) // 64))
    first_index_by_trigram = {}
    byte_classes = [rb"[a-z\xc0-\xff]", b"[A-Z]", b"[0-9]", b" ", b"\n"]
    byte_classes += [re.escape(char).encode() for char in string.punctuation]
    for start, end in pairwise(
        n * len(words) // n_passages for n in range(n_passages + 1)
    ):
        byte_end = matches[end].start() if end < len(matches) else None
        passage = data[start and matches[start].start() : byte_end]
        byte_counts = [len(re.findall(pattern, passage)) for pattern in byte_classes]
        byte_ratios = [
            n / max(1, len(passage))
            for n in (len(passage) - sum(byte_counts), *byte_counts)
        ]
        word_counts = np.zeros(16 + 32 + 3)
        for i, word in enumerate(words[start:end], start):
            first_index = first_index_by_trigram.setdefault(
                tuple(words[max(0, i - 2) : i + 1]), i
            )
            word_counts[[min(len(word), 16) - 1, 16 + hashes[i] % 32]] += 1
            word_counts[-3:] += [
                i > 0 and word == words[i - 1],
                word in words[start:i],
                first_index < i,
            ]
        yield np.sqrt(
            [
                *byte_ratios,
                *word_counts / max(1, end - start),
                (end - start) / PASSAGE_WORDS,
            ]
        )


def reference_score(text, model):
    weights = model.weights
    encodings = []
    attention_weights = []
    for features in reference_features(text or ""):
        standardised = (features - model.centre) / model.scale
        encodings.append(
            np.tanh(standardised @ weights["encoder"] + weights["encoder_bias"])
        )
        content, gate = (encodings[-1] @ weights[name] for name in ("content", "gate"))
        attention_weights.append(
            np.exp(np.tanh(content) / (1 + np.exp(-gate)) @ weights["attention"])
        )
    logit = np.average(encodings, axis=0, weights=attention_weights) @ weights["output"]
    return 1 / (1 + np.exp(-logit - weights["output_bias"][0]))


@pytest.fixture(scope="module")
def spam_model(spark):
    texts, labels = make_labelled_texts(200)
    return fit_quality_model(documents(spark, texts), table(spark, "labels", labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    model = AttentionModel.fit(features, sizes, np.ones(3))
    model.weights.update(
        {name: rng.normal(0, 0.4, w.shape) for name, w in model.weights.items()}
    )

    def compute_perturbed_loss(name, delta):
        model.weights[name] += delta
        scores = model.forward(features, sizes).scores
        model.weights[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, sizes, labels).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [row[1] for row in make_edge_case_documents()]
    unbatched_features = [
        passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        passage_features(pa.array(texts))[0], np.vstack(unbatched_features)
    )


def test_attention_locates_spam_passage_even_at_end_of_long_text(spark, spam_model):
    texts = [
        make_text_with_spam(900, None, 30),
        make_text_with_spam(901, 2),
        make_text_with_spam(902, 29, 30),
    ]
    clean, early_spam, late_spam = sorted(
        score_quality(documents(spark, texts), spam_model).collect()
    )
    assert clean.score > 0.7 and max(early_spam.score, late_spam.score) < 0.3
    assert (np.argmax(early_spam.attention), np.argmax(late_spam.attention)) == (2, 29)
    assert sum(late_spam.attention) == pytest.approx(1, abs=1e-5)


def test_scores_match_reference_on_edge_cases(spark, spam_model):
    rows = make_edge_case_documents() + make_document_rows(
        [(20, SPAM), (21, make_text_with_spam(21, 3))]
    )
    scored_df = score_quality(table(spark, "documents", rows), spam_model).drop(
        "attention"
    )
    assert_same_rows(
        scored_df, [(row[0], reference_score(row[1], spam_model)) for row in rows], 1e-5
    )


def test_quality_threshold_is_inclusive(spark):
    model = AttentionModel.fit(np.zeros((0, N_FEATURES)), np.zeros(0), np.zeros(0))
    logits = (
        np.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)) + np.arange(-8, 9) * 1e-16
    )
    model.weights["output_bias"] = logits[sigmoid(logits) == QUALITY_THRESHOLD][:1]
    assert (
        score_quality(documents(spark, ["a"]), model).first().score == QUALITY_THRESHOLD
    )
    assert filter_high_quality(documents(spark, ["a"]), model).count() == 1


def test_predicts_held_out_labels(spark, small_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(small_data, "labels")
    }
    rows = queries.quality_scores(spark, small_data).collect()
    assert len(rows) == len(read_stored_rows(small_data, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_and_sources_do_not_affect_scores(spark, tmp_path_factory):
    texts, labels = make_labelled_texts(40)
    flipped_labels = [
        (n, q ^ (zlib.crc32(str(n).encode()) % 4 == 2), t) for n, q, t in labels
    ]
    data_dirs = [
        write_corpus(
            spark, tmp_path_factory.mktemp("labels"), documents=rows, labels=label_rows
        )
        for rows, label_rows in [
            (make_document_rows(texts), labels),
            (make_document_rows(texts, "x")[::-1], flipped_labels),
        ]
    ]
    assert_same_rows(
        *(queries.quality_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda features, sizes, *_: (len(sizes), len(features))
    )
    texts, labels = make_labelled_texts(30)
    input_dfs = documents(spark, texts * 2), table(
        spark, "labels", labels + [(0, 0, 0), (1, 7, 0)]
    )
    assert fit_quality_model(*input_dfs) == (29, 29 * 8)
    assert fit_quality_model(*input_dfs, max_documents=10) == (10, 80)
    assert fit_quality_model(*input_dfs, max_passages=50) == (6, 48)


def test_filter_is_consistent_with_scores_on_edge_cases(spark, spam_model):
    rows = make_edge_case_documents() + make_document_rows([(20, SPAM)])
    input_df = add_conflicting_columns(table(spark, "documents", rows))
    scores = score_quality(input_df, spam_model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    filtered_df = filter_high_quality(input_df, spam_model)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in scores if row.score >= 0.7]
    )
    assert (20,) not in collect_rows(filtered_df.select("doc_id"))


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), table(spark, "labels", []))
    assert score_quality(documents(spark, []), model).count() == 0
    assert {
        row.score
        for row in score_quality(documents(spark, [None, SPAM]), model).collect()
    } == {0.5}
