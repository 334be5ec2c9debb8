"""Tests that lookup joins broadcast only small tables, by measured size, and otherwise salt hot keys."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from halfstar.operators.lookup import (
    Dimension,
    RepeatedLookup,
    find_hot_keys,
    join_dimensions,
)
from halfstar.operators.ranking import top_k_per_group, with_position
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows, get_physical_plan, session_settings

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return (
        spark.range(0, N_ROWS, numPartitions=4)
        .withColumn("key", key)
        .toDF("user_id", "key")
    )


@pytest.fixture
def labels(spark):
    rows = [(key, f"label {key}") for key in [None, *range(400)]] + [
        (7, "second label")
    ]
    return Dimension.pin(literal_table(spark, rows, "key BIGINT, label STRING"), "key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, no_broadcasts, how):
    right_df = labels.frame.withColumnRenamed("key", "other")
    expected = skewed.join(right_df, col("key").eqNullSafe(col("other")), how).drop(
        "other"
    )
    salted_df = join_dimensions(skewed, labels, how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, expected)


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_hot_keys_match_across_integer_types(
    spark, skewed, no_broadcasts, row_type, table_type
):
    fact_df = skewed.withColumn("key", col("key").cast(row_type))
    dimension = Dimension.pin(literal_table(spark, [(7,)], f"key {table_type}"), "key")
    assert (
        join_dimensions(fact_df, dimension, how="inner").count()
        == fact_df.filter("key = 7").count()
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, labels, no_broadcasts):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert len(find_hot_keys(skewed, labels)) == 2
        partition_sizes = (
            join_dimensions(skewed, labels)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < N_ROWS / 5


def test_finds_hot_keys_from_precomputed_counts(skewed, no_broadcasts):
    key_counts = Dimension.pin(skewed.groupBy("key").count(), "key").counted("count")
    assert list(find_hot_keys(skewed.limit(0), key_counts).values()) == [3, 3]


def test_repeated_lookup_shuffles_only_dimension(skewed, labels, no_broadcasts):
    fact_df = skewed.dropna()
    with RepeatedLookup(fact_df) as lookup:
        assert_same_rows(
            lookup.join(labels), join_dimensions(fact_df, labels, how="inner")
        )
        assert get_physical_plan(lookup.join(labels)).count("ENSURE_REQUIREMENTS") == 1


def test_broadcast_depends_on_measured_size(spark, skewed, labels):
    for threshold, should_broadcast in ((labels.size, True), (labels.size - 1, False)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(join_dimensions(skewed, labels))
            ) == should_broadcast


def test_large_dimension_is_broadcastable_when_filtered_to_batch_keys(spark, labels):
    batch_df = literal_table(spark, zip([7, 7, None, 9999]), "key BIGINT")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_labels = labels.narrowed(batch_df)
        assert filtered_labels.is_small and not labels.is_small
        assert_same_rows(
            join_dimensions(batch_df, filtered_labels),
            join_dimensions(batch_df, labels),
        )


def test_uses_sort_merge_join_when_too_large_for_hash_join(skewed, labels):
    assert "SortMergeJoin" in get_physical_plan(
        join_dimensions(skewed, replace(labels, size=2**50))
    )


def test_measured_size_includes_string_bytes(spark):
    df = literal_table(spark, [(1, "é" * 1000), (2, None)], "key INT, text STRING")
    assert 2000 < Dimension.measure(df, "key").size == Dimension.pin(df, "key").size


def test_position_is_cumulative_sum_of_preceding_weights(spark):
    df = spark.range(0, 500, numPartitions=5).withColumn("weight", col("id") % 4)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = with_position(df, [desc("id")], "weight").select("id", "position")
        assert_same_rows(
            actual, [(i, sum(j % 4 for j in range(i + 1, 500))) for i in range(500)]
        )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_group(skewed, ["key"], ["user_id"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]
