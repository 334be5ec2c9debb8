"""Tests for stratified sampling and the train/validation split, which avoids cold-start ids."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, isnull, lit, when

from halfstar.operators.split import (
    sample_stratified_holdout,
    split_by_condition,
    split_ratings,
)
from halfstar.operators.strata import quantile_strata
from halfstar.operators.tickets import with_sample_keys
from halfstar.queries import feeds, loading, splitting
from halfstar.sources.tables import (
    ENRICHED_COLUMNS,
    RATING_SCHEMA,
    literal_table,
    read_table,
)
from tests.support import assert_same_rows, run_sql


def expected_strata(ratings):
    finite_ratings = [r for r in ratings if r is not None and math.isfinite(r)]
    inner_bounds = np.unique(np.quantile(finite_ratings, [0, 0.25, 0.5, 0.75, 1]))[1:-1]
    return [
        (
            int(np.searchsorted(inner_bounds, r))
            if r is not None and math.isfinite(r)
            else None
        )
        for r in ratings
    ]


def assert_exact_stratified_sample(rows):
    strata = expected_strata([row.rating for row in rows])
    sample_sizes = {
        s: math.ceil(n / 10) for s, n in Counter(strata).items() if s is not None
    }
    assert (
        Counter(s for s, row in zip(strata, rows, strict=True) if row.drawn)
        == sample_sizes
    )


def assert_valid_split(rows):
    assert_exact_stratified_sample(rows)
    train_users = {row.user_id for row in rows if not row.drawn}
    train_movies = {row.movie_id for row in rows if not row.drawn}
    for row in rows:
        is_validation = (
            row.drawn and row.user_id in train_users and row.movie_id in train_movies
        )
        assert row.split == ("validation" if is_validation else "train")


@pytest.mark.parametrize("max_collected", [1, 10_000], ids=["distributed", "collected"])
@pytest.mark.parametrize(
    "ratings",
    [
        [3.0] * 5,
        [1.0, 5.0],
        [1.0] * 9 + [2.0],
        [1.0, 2.0, 2.0, 2.0, 3.0, 5.0, None, math.nan, math.inf, -math.inf],
        list(np.random.default_rng(0).normal(size=203)),
    ],
    ids=["constant", "two rows", "nearly constant", "not all finite", "continuous"],
)
def test_strata_match_interpolated_quartiles(spark, ratings, max_collected):
    df = literal_table(spark, zip(ratings), "rating DOUBLE")
    strata = quantile_strata(df, "rating", max_collected=max_collected)
    actual = [row[0] for row in df.select(strata.index_of(col("rating"))).collect()]
    assert actual == expected_strata(ratings)
    assert strata.sizes == [
        actual.count(stratum) for stratum in range(len(strata.sizes))
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_holdout_preserves_rows_and_samples_exact_count_per_stratum(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rows = splitting.stratified_holdout(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], read_table(spark, data_dir, "ratings"))
    assert [row.stratum for row in rows] == expected_strata(
        [row.rating for row in rows]
    )
    assert_exact_stratified_sample(rows)


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark, odd_data):
    ratings_df = read_table(spark, odd_data, "ratings")
    repartitioned_df = ratings_df.repartition(3).sortWithinPartitions(desc("ts"))
    baseline = Counter(sample_stratified_holdout(ratings_df).collect())
    assert Counter(sample_stratified_holdout(repartitioned_df).collect()) == baseline
    assert Counter(sample_stratified_holdout(ratings_df, seed=2).collect()) != baseline


def test_heavily_duplicated_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    user_id = when(col("id") % 3 != 0, col("id"))
    ratings_df = spark.range(90_000).select(
        user_id.alias("user_id"), lit(4.0).alias("rating")
    )
    counts = (
        sample_stratified_holdout(ratings_df)
        .filter("drawn")
        .groupBy(isnull("user_id"))
        .count()
        .collect()
    )
    assert sum(dict(counts).values()) == 9000
    assert dict(counts)[True] == pytest.approx(3000, abs=200)


def test_sample_keys_distinguish_duplicates_and_null_positions_for_any_chunk_size(
    spark,
):
    df = literal_table(spark, [(1, None)] * 25 + [(None, 1)] * 4, "a BIGINT, b BIGINT")
    unchunked_rows = with_sample_keys(df, seed=1).collect()
    assert len({row.ticket for row in unchunked_rows}) == 29
    assert_same_rows(with_sample_keys(df, seed=1, copies_per_task=4), unchunked_rows)


def test_sample_size_is_unaffected_by_floating_point_error(spark):
    ratings_df = spark.range(100).withColumn("rating", lit(1.0))
    assert (
        sample_stratified_holdout(ratings_df, fraction=0.07).filter("drawn").count()
        == 7
    )


@pytest.mark.parametrize("fraction", [0, 1.5])
def test_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_stratified_holdout(spark.range(1), fraction)


def test_split_by_condition_treats_null_as_false(spark):
    df = literal_table(spark, zip([True, False, None]), "flag BOOLEAN")
    assert [split_df.count() for split_df in split_by_condition(df, col("flag"))] == [
        1,
        2,
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_split_preserves_rows_and_has_no_cold_start_ids(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = splitting.train_validation_split(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_sql(loading.ENRICH_RATINGS_SQL, data_dir)
    )
    assert_valid_split(rows)


def test_sampled_rows_of_single_rating_users_are_assigned_to_train(spark):
    ratings_df = literal_table(
        spark, [(user, 1, 3.0, 0) for user in range(30)], RATING_SCHEMA
    )
    actual = split_ratings(ratings_df).groupBy("drawn", "split").count()
    assert_same_rows(actual, [(True, "train", 3), (False, "train", 27)])


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_snapshot_splits_all_well_formed_lines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    snapshot_df = splitting.prepare_snapshot(spark, data_dir)
    expected = run_sql(feeds.STREAM_INGEST_RATING_FILES_SQL, data_dir)
    assert_same_rows(snapshot_df.select(*ENRICHED_COLUMNS), expected)
    assert_valid_split(snapshot_df.collect())
