"""Tests for quantile sketches and adaptive outlier thresholds per language and source."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from halfstar.llm import quantile_sketch, queries
from halfstar.llm.quality_rules import (
    SIGNALS,
    OutlierFences,
    assess_quality,
    filter_quality,
)
from halfstar.sources.tables import literal_table
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def make_text_with_symbols(seed):
    return generate_text(seed, 60).replace(" ", " *")


def reference_quantile(values, q, smoothing=0.0):
    """Return quantile ``q`` of the values after rounding them to sketch buckets.

    With ``smoothing``, return the mean of the quantiles within that distance of ``q``.
    """
    gamma = (1 + quantile_sketch.RELATIVE_ERROR) / (1 - quantile_sketch.RELATIVE_ERROR)
    bucket_bounds = (
        value and gamma ** math.ceil(math.log(value, gamma)) for value in values
    )
    rounded = sorted(2 * bound / (1 + gamma) for bound in bucket_bounds)
    if not smoothing:
        return next(
            (v for n, v in enumerate(rounded, 1) if n / len(rounded) >= q), None
        )
    rank_edges = np.linspace(0, 1, len(rounded) + 1).clip(q - smoothing, q + smoothing)
    return np.average(rounded, weights=np.diff(rank_edges))


def reference_outlier_bounds(signal, group_rows, language_rows, corpus_rows):
    def compute_ratios(rows):
        return [row[signal.numerator] / row[signal.denominator] for row in rows]

    def compute_spread_cap(rows):
        iqr = reference_quantile(compute_ratios(rows), 0.75, 0.1) - reference_quantile(
            compute_ratios(rows), 0.25, 0.1
        )
        sampling_error = 0.5 / math.sqrt(
            reference_quantile([row[signal.denominator] for row in rows], 0.5)
        )
        return max(
            sampling_error,
            3 * iqr if reference_quantile(compute_ratios(rows), 0.5) else 0,
        )

    parent_groups = (
        [language_rows, corpus_rows] if len(language_rows) >= 100 else [corpus_rows]
    )
    values = compute_ratios(group_rows if len(group_rows) >= 100 else parent_groups[0])
    q1 = reference_quantile(values, 0.25, 0.1)
    q3 = reference_quantile(values, 0.75, 0.1)
    p5_p95_range = reference_quantile(values, 0.95) - reference_quantile(values, 0.05)
    spread = (
        p5_p95_range
        if reference_quantile(values, 0.5)
        else reference_quantile(filter(None, values), 0.5)
    )
    margin = 3 * max(
        q3 - q1, min(spread or math.inf, *map(compute_spread_cap, parent_groups))
    )
    return q1 - margin if signal.two_sided else 0, q3 + margin


def test_merged_sketches_estimate_global_quantiles(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    rows = [(n % 7, value) for n, value in enumerate([*values, None])]
    df = literal_table(spark, rows, "day INT, x DOUBLE")
    signals = {"x": col("x")}
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["day"], signals), []
    )
    assert_same_rows(merged_df, quantile_sketch.build_sketch(df, [], signals))
    [(_, n, *estimates)] = quantile_sketch.estimate_quantiles(
        merged_df, [], a=0.05, b=0.5, c=0.99
    ).collect()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert n == len(values) and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_text_counts_match_worked_example(spark):
    line = "a b c d e f g <h>"
    [row] = assess_quality(
        documents(spark, [f"{line}\n\nÉÉ x\n{line}\n \n \n{line} a"])
    ).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_capitals) == (
        27,
        34,
        6,
        2,
    )
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words) == (4, 1, 25)
    assert row.base_failed and not row.kept


def test_outlier_thresholds_adapt_to_each_source(spark, no_broadcasts, built_ins_only):
    rows = make_document_rows(
        [(n, generate_text(n, 60)) for n in range(500)]
        + [(500, make_text_with_symbols(1))],
        "books",
    )
    rows += make_document_rows(
        [(n, make_text_with_symbols(n)) for n in range(1000, 1110)], "markup"
    )
    rows += make_document_rows(
        [(2000, make_text_with_symbols(2)), (2001, make_text_with_symbols(3))],
        "too small to judge",
    )
    rows += [
        (3000, make_text_with_symbols(4), None, "markup", 0),
        (3001, generate_text(5, 60).upper(), "en", "books", 0),
    ]
    assessed_df = assess_quality(table(spark, "documents", rows))
    built_ins_only.append(get_physical_plan(assessed_df))
    outliers_by_id = {
        row.doc_id: row.outliers for row in assessed_df.filter("NOT kept").collect()
    }
    assert outliers_by_id == dict.fromkeys([500, 2000, 2001, 3000], ["symbols"]) | {
        3001: ["capitals"]
    }


def test_threshold_for_mostly_zero_signal_adapts_to_source(spark):
    def make_text_with_duplicate_lines(seed, n_duplicates):
        unique_lines = [
            generate_text(100 * seed + i, 10) for i in range(20 - n_duplicates - 1)
        ]
        return "\n".join(
            line + "\nmenu" * (i <= n_duplicates) for i, line in enumerate(unique_lines)
        )

    rows = []
    for start_id, source, typical_count in [(0, "books", 1), (1000, "forum", 3)]:
        duplicate_counts = [6, *[typical_count] * 10, *[0] * 110]
        texts = [
            (n, make_text_with_duplicate_lines(n, count))
            for n, count in enumerate(duplicate_counts, start_id)
        ]
        rows += make_document_rows(texts, source)
    rows += make_document_rows(
        [(2000, make_text_with_duplicate_lines(2000, 2))] * 100, "copies"
    )
    dropped_df = assess_quality(table(spark, "documents", rows)).filter("NOT kept")
    assert_same_rows(
        dropped_df.select("doc_id", "outliers"), [(0, ["duplicate_lines"])]
    )


def test_sources_with_similar_markup_rates_are_filtered_consistently(spark):
    rows = []
    for start_id, percent in [(0, 24), (1000, 26), (2000, 2)]:
        texts = [
            make_text_with_symbols(n) if n % 100 < percent else generate_text(n, 60)
            for n in range(500)
        ]
        rows += make_document_rows(enumerate(texts, start_id), f"{percent}% markup")
    dropped_df = assess_quality(table(spark, "documents", rows)).filter("NOT kept")
    assert_same_rows(
        dropped_df.select("doc_id"), [(n,) for n in range(2000, 2500) if n % 100 < 2]
    )


def test_outlier_bounds_are_inclusive(spark):
    texts = [generate_text(n, 60) for n in range(20)] + [f"{generate_text(0, 60)} #"]
    assessed_df = assess_quality(
        documents(spark, texts), OutlierFences(SIGNALS[1:2], reach=0)
    )
    assert [row.kept for row in sorted(assessed_df.collect())] == [True] * 20 + [False]


@pytest.mark.parametrize("tables", ["supplied_odd_data", "odd_corpus"])
def test_verdicts_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    group_keys = {
        r["doc_id"]: (r["lang"], r["source"])
        for r in read_stored_rows(data_dir, "documents")
    }
    rows = queries.quality_verdicts(spark, data_dir).collect()
    valid_rows = [row for row in rows if not row.base_failed]
    assert not any(row.kept for row in rows if row.base_failed)
    for key in {group_keys[row.doc_id] for row in valid_rows}:
        rows_by_level = [
            [row for row in valid_rows if group_keys[row.doc_id][:n] == key[:n]]
            for n in (2, 1, 0)
        ]
        bounds = [
            (signal, *reference_outlier_bounds(signal, *rows_by_level))
            for signal in SIGNALS
        ]
        for row in rows_by_level[0]:
            within_bounds = (
                lo <= row[s.numerator] / row[s.denominator] <= hi
                for s, lo, hi in bounds
            )
            assert row.kept == all(within_bounds)


def test_outlier_rules_keep_good_documents_and_drop_bad_ones(spark, large_data):
    assessed_df = queries.quality_verdicts(spark, large_data).filter("NOT base_failed")
    kept_by_id = dict(assessed_df.select("doc_id", "kept").collect())
    labels = [
        row
        for row in read_stored_rows(large_data, "labels")
        if row["doc_id"] in kept_by_id
    ]
    bad_kept, good_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(good_kept) > 0.995 and np.mean(bad_kept) < 0.05


def test_filter_returns_passing_rows_with_all_input_columns(spark):
    input_df = add_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    filtered_df = filter_quality(input_df)
    assert filtered_df.columns == input_df.columns
    expected = [(doc_id, "mine") for doc_id in (7, 9, 9, 10, 10, 13, None, None)]
    assert_same_rows(filtered_df.select("doc_id", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).count() == 0
