"""Tests that the corpus queries match their reference SQL."""

import pytest

from halfstar.llm import queries
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows

QUERY_SQL_PAIRS = [
    (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
    (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    (queries.language_scores, queries.UNIGRAM_SCORES_SQL),
    (queries.quality_verdicts, queries.TEXT_COUNTS_SQL),
]


@pytest.mark.parametrize("tables", ["supplied_odd_data", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS],
)
def test_leading_columns_match_reference_sql(spark, request, query, statement, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_corpus_sql(statement, data_dir)
    actual = query(spark, data_dir).toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, tolerance=1e-5)
