"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import bpe, queries
from halfstar.llm.tables import read_corpus_table
from halfstar.operators.frames import store
from tests.llm.corpus import (
    make_document_rows,
    edited,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import session_settings

# Fictitious email address.
EMAIL_ADDRESS = "jo.doe@mail.example.com"


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rows = make_document_rows([(n, generate_text(n, 100)) for n in range(150)], "large")
    rows += make_document_rows(
        [(n, "BUY NOW!!! " * n) for n in range(150, 200)], "large"
    )
    small_source_texts = [(n, generate_text(n, 100)) for n in range(200, 230)] + [
        (230, f"{generate_text(230, 150)} {EMAIL_ADDRESS}")
    ]
    rows += make_document_rows(
        [
            *small_source_texts,
            (300, generate_text(1, 100)),
            (301, edited(generate_text(2, 100), 0, 1)),
        ],
        "small",
    )
    labels = [(n, int(n < 150), 0) for n in range(200)]
    data_dir = write_corpus(spark, tmp_path, documents=rows, labels=labels)
    docs_df = input_df = add_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())

    filtered, deduplicated, redacted, mixed, tokenised = stage_outputs
    assert {row.doc_id for row in filtered} == {*range(150), *range(200, 231), 300, 301}
    assert {row.doc_id for row in set(filtered) - set(deduplicated)} == {300, 301}
    [changed_row] = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == len(deduplicated)
        and changed_row.doc_id == 230
        and EMAIL_ADDRESS not in changed_row.text
    )
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) <= set(redacted)
        and source_counts["large"] < 120
        and source_counts["small"] > 60
    )
    reference_tokenizer = Tokenizer.from_str(bpe.read_tokenizer(queries.TOKENIZER_FILE))
    expected = [(row.doc_id, reference_tokenizer.encode(row.text).ids) for row in mixed]
    assert sorted((row.doc_id, row.token_ids) for row in tokenised) == sorted(expected)


def test_tokenised_output_interleaves_sources_and_preserves_epoch_order(
    spark, tmp_path
):
    rows = make_document_rows(
        [(n, f"page {n}" + " a" * 3000) for n in range(900)], "large"
    )
    rows += make_document_rows(
        [(n, f"page {n}" + " b" * 3000) for n in range(900, 1100)], "small"
    )
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = read_corpus_table(spark, data_dir, "documents")
        mixed_df = store(corpus_pipeline.mix(spark, docs_df, data_dir))
    tokens_pdf = (
        corpus_pipeline.tokenise(spark, mixed_df, data_dir)
        .select("position", "doc_id")
        .toPandas()
    )
    ordered_ids = tokens_pdf.sort_values("position").doc_id.reset_index(drop=True)
    assert len(mixed_df.inputFiles()) > 1 and tokens_pdf.position.is_unique
    assert all(
        0.2 < np.mean(segment >= 900) < 0.65
        for segment in np.array_split(ordered_ids.to_numpy(), 3)
    )
    epochs = ordered_ids[ordered_ids >= 900].groupby(ordered_ids).cumcount()
    assert epochs.max() == 2 and epochs.is_monotonic_increasing


@pytest.mark.parametrize("stage", [corpus_pipeline.mix, corpus_pipeline.tokenise])
def test_final_stages_accept_in_memory_edge_case_rows(spark, odd_corpus, stage):
    input_df = add_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    assert {7, None} <= {
        row.doc_id for row in stage(spark, input_df, odd_corpus).collect()
    }


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert 7 in {row.doc_id for row in rows} and not {1, 2, 8} & {
        row.doc_id for row in rows
    }
    assert all(0 < row.n_tokens == len(row.token_ids) for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[])
    )
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "position"]
        and result_df.count() == 0
    )
