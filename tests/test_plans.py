"""Physical plan tests for column pruning, predicate pushdown and shuffle avoidance."""

import re

import pytest

from halfstar.operators import lookup
from halfstar.queries import available_queries
from tests.support import get_physical_plan, session_settings

QUERIES = available_queries()


@pytest.fixture
def plan(spark, tiny_data):
    def explain(name, condition="true"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(QUERIES[name](spark, tiny_data).where(condition))

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("rating_summary", "rating:double"),
        ("user_rating_stats", "user_id:bigint,rating:double"),
        ("genre_vocabulary", "genres:string"),
        ("year_trend_smooth", "rating:double,title:string"),
        ("genre_rating_stats", "movie_id:bigint,rating:double,genres:string"),
    ],
)
def test_single_scan_reads_only_required_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["scan_ratings", "filter_genre", "enrich_ratings", "union_rows"]
)
def test_ratings_are_not_shuffled_when_other_side_is_small(plan, name):
    assert "hashpartitioning" not in plan(name)


@pytest.mark.parametrize("name", ["enrich_ratings", "filter_genre", "predict_ratings"])
def test_downstream_filter_is_pushed_down_to_scan(plan, name):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(user_id,7\)", plan(name, "user_id = 7")
    )


@pytest.mark.parametrize("name", ["attach_effects"])
def test_uses_only_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan(name))


@pytest.mark.parametrize("name", ["user_effect"])
def test_skips_hot_key_probe_when_counts_are_precomputed(
    plan, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(
        lookup, "_probe", lambda *_: pytest.fail("The ratings were probed")
    )
    assert plan(name)


@pytest.mark.parametrize("name", ["enrich_ratings", "attach_effects"])
def test_unbounded_tables_are_not_broadcast_above_threshold(plan, no_broadcasts, name):
    assert "Broadcast" not in plan(name)
