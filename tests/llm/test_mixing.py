"""Tests for temperature-based source weights, token budgets and sampling order."""

import math
from collections import Counter
from itertools import count, groupby

import pytest
from pyspark.sql.functions import length

from halfstar.llm import queries
from halfstar.llm.mixing import MixtureSettings, mix_sources, source_weights
from halfstar.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    spark_hash,
    table,
    add_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan

SOURCE_SIZES = {"large": 90_000, "middle": 9_000, "small": 900, None: 100}


def collect_source_weights(spark, **settings):
    sizes_df = literal_table(
        spark, SOURCE_SIZES.items(), "source STRING, n_tokens BIGINT"
    )
    return source_weights(sizes_df, MixtureSettings(**settings)).collect()


def normalized_entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def make_skewed_rows():
    sources = ["large"] * 1500 + ["middle"] * 300 + [None] * 100
    return [
        (n, "word " * (1 + n % 40), "en", source, 0) for n, source in enumerate(sources)
    ]


def reference_source_weights(sizes, settings):
    def compute_weights(exponent):
        return {
            s: n**exponent / sum(m**exponent for m in sizes.values())
            for s, n in sizes.items()
        }

    def exceeds_max_epochs(exponent):
        epochs = (
            weight * sizes.total() / sizes[s]
            for s, weight in compute_weights(exponent).items()
        )
        return max(epochs) > settings.max_epochs

    low, high = 0.0, 1.0
    for _ in range(21):
        mid = (low + high) / 2
        meets_entropy = (
            normalized_entropy(compute_weights(mid).values()) >= settings.target_entropy
        )
        low, high = (
            (mid, high) if meets_entropy or exceeds_max_epochs(mid) else (low, mid)
        )
    return compute_weights(high if exceeds_max_epochs(low) else low)


def reference_sample_source(rows, source, size, budget, settings):
    """Yield one source's documents in epoch and block order until its token budget is used up."""
    docs_by_hash = {}
    n_blocks = math.ceil(size / settings.block_tokens)
    remaining = budget
    for doc_id, text, *_ in rows:
        doc_hash = spark_hash(
            (settings.seed, 4), None if doc_id is None else (doc_id, 8), text
        )
        docs_by_hash.setdefault(doc_hash, []).append((doc_id, len(split_words(text))))
    for epoch in count():
        sort_keys = (
            (spark_hash(source, (epoch, 4), (h % n_blocks, 8)), h) for h in docs_by_hash
        )
        for block_hash, doc_hash in sorted(sort_keys):
            n_tokens = sum(n_words for _, n_words in docs_by_hash[doc_hash])
            if 2 * remaining < n_tokens:
                return
            remaining = remaining - n_tokens
            position = (epoch + block_hash / 2**64 + 0.5) * size / budget
            for doc_id, _ in docs_by_hash[doc_hash]:
                yield doc_id, epoch, doc_hash % n_blocks, position


@pytest.mark.parametrize("max_epochs", [4.0, 1000.0])
def test_mix_matches_reference_on_edge_cases(spark, max_epochs):
    input_rows = make_edge_case_documents() + make_skewed_rows()
    settings = MixtureSettings(0.8, max_epochs, block_tokens=500)
    sizes = Counter(row[3] for row in input_rows for _ in split_words(row[1]))
    expected = []
    for source, weight in reference_source_weights(sizes, settings).items():
        rows = [row for row in input_rows if row[3] == source and split_words(row[1])]
        sampled = reference_sample_source(
            rows, source, sizes[source], round(weight * sizes.total()), settings
        )
        expected += [(*row, weight) for row in sampled]
    mixed_df = mix_sources(table(spark, "documents", input_rows), settings)
    assert_same_rows(
        mixed_df.select("doc_id", "epoch", "block", "position", "weight"), expected
    )


def test_exponent_meets_target_entropy(spark):
    rows = collect_source_weights(spark, target_entropy=0.7, max_epochs=None)
    assert 0.7 <= normalized_entropy([row.weight for row in rows]) < 0.7 + 1e-5
    total = sum(size ** rows[0].exponent for size in SOURCE_SIZES.values())
    for row in rows:
        assert row.weight == pytest.approx(
            SOURCE_SIZES[row.source] ** row.exponent / total
        )


@pytest.mark.parametrize("target_entropy", [None, 0.99])
def test_max_epochs_overrides_target_entropy(spark, target_entropy):
    rows = collect_source_weights(spark, target_entropy=target_entropy, max_epochs=3.0)
    assert 3 - 1e-4 < max(row.weight * 100_000 / row.n_tokens for row in rows) <= 3


@pytest.mark.parametrize(("target_entropy", "exponent"), [(0.1, 1.0), (None, 0.0)])
def test_exponent_is_clamped_between_zero_and_one(spark, target_entropy, exponent):
    assert (
        collect_source_weights(spark, target_entropy=target_entropy, max_epochs=None)[
            0
        ].exponent
        == exponent
    )


def test_rejects_budget_unreachable_within_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        collect_source_weights(spark, max_epochs=2.0, budget=200_001)


def test_fills_budgets_with_sequential_epochs_and_permuted_blocks(
    spark, no_broadcasts, built_ins_only
):
    rows = make_skewed_rows()
    settings = MixtureSettings(0.95, None, budget=40_000, block_tokens=300)
    mixed_df = mix_sources(table(spark, "documents", rows), settings)
    built_ins_only.append(get_physical_plan(mixed_df))
    mixed_rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert 0 <= mixed_rows[0].position and mixed_rows[-1].position < 1.25
    for source, n_documents in Counter(row[3] for row in rows).items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(
                sum(len(split_words(row.text)) for row in source_rows)
                - source_rows[0].weight * 40_000
            )
            <= 21
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert [row.epoch for row in source_rows] == [
            i // n_documents for i in range(len(source_rows))
        ]
        epoch_blocks = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(epoch_blocks) == len(set(epoch_blocks))
    first_order, second_order = (
        [block for e, block in epoch_blocks if e == epoch] for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(rows, seed):
        input_df = table(spark, "documents", rows)
        token_count = length("text")
        return set(
            mix_sources(
                input_df, MixtureSettings(seed=seed, block_tokens=2000), token_count
            ).collect()
        )

    assert (
        collect_mix(make_skewed_rows(), 0)
        == collect_mix(make_skewed_rows()[::-1], 0)
        != collect_mix(make_skewed_rows(), 1)
    )


def test_query_downsamples_dominant_source_without_shuffling_documents(spark, tmp_path):
    mixed_df = queries.source_mix(
        spark, write_corpus(spark, tmp_path, documents=make_skewed_rows())
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    counts = Counter(row.source for row in mixed_df.collect())
    assert (
        counts["large"] < 1200 and counts["middle"] > 300 and 390 <= counts[None] <= 400
    )


def test_proportional_mix_emits_each_non_blank_row_once(spark):
    rows = make_edge_case_documents()
    input_df = add_conflicting_columns(table(spark, "documents", rows))
    mixed_df = mix_sources(input_df, MixtureSettings(target_entropy=0.0))
    assert mixed_df.columns == input_df.columns
    expected = [(*row, "mine", 0) for row in rows if split_words(row[1])]
    assert_same_rows(
        mixed_df.select(*input_df.columns[:5], "ticket", "epoch"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).count() == 0
