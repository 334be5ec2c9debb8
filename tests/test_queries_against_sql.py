"""Verify that each query with a SQL equivalent returns the same result as that SQL."""

import inspect

import pytest

from halfstar.queries import available_queries
from tests.samples import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, session_settings, write_tables

QUERIES = available_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SCORING_QUERIES = [
    "saved_tables_to_leaderboard",
    "final_model",
    "predict_ratings",
    "rmse_by_genre",
    "rmse_by_movie_support",
    "prediction_calibration",
    "largest_errors",
    "effect_significance",
    "split_integrity_check",
]


def assert_matches_sql(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query_name], data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def unseen_data(spark, tmp_path_factory):
    tables = make_edge_case_tables()
    tables["validation_ratings"] += [
        (999, 3, 4.5, 1, "Twin (1999)", "Comedy|Drama"),
        (1, 999, 4.0, 1, "Unheard Of (1901)", "Mime"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("unseen"), **tables)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(spark, tiny_data, name):
    assert_matches_sql(spark, name, tiny_data)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_timezone(
    spark, odd_data, no_broadcasts, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(spark, name, odd_data)


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_matches_sql_with_validation_levels_unseen_in_training(
    spark, unseen_data, name
):
    assert_matches_sql(spark, name, unseen_data)
