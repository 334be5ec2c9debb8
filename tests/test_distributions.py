"""Tests for histogram binning, LOESS trends, sketches and bootstrap confidence intervals."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from halfstar.models.bootstrap import bootstrap_rmse_interval
from halfstar.operators.histograms import Binning, histograms
from halfstar.operators.sketches import find_heavy_hitters
from halfstar.queries import distributions, evaluation, profiling
from halfstar.sources.tables import literal_table, read_split
from tests import brute_force
from tests.samples import EXAMPLE_TRAIN, make_enriched_rows
from tests.support import assert_same_rows, make_ratings_df

VALUES_SCHEMA = "series STRING, x DOUBLE, n BIGINT"


def test_bins_are_right_closed_and_gaps_are_zero_filled(spark):
    rows = [("a", x, 1) for x in (0.5, 0.75, 2.0, None, math.nan, math.inf)] + [
        ("other", 9.0, 1)
    ]
    binnings = {"a": Binning(width=0.5), "absent": Binning()}
    expected = [
        ("a", k, k / 2 - 0.25, k / 2 + 0.25, n) for k, n in enumerate([2, 0, 0, 1], 1)
    ]
    assert_same_rows(
        histograms(literal_table(spark, rows, VALUES_SCHEMA), binnings), expected
    )


def test_first_bin_includes_left_edge(spark):
    values_df = literal_table(spark, [("a", 0.5, 3), ("a", 1.5, 4)], VALUES_SCHEMA)
    assert_same_rows(
        histograms(values_df, {"a": Binning(width=1)}), [("a", 1, 0.5, 1.5, 7)]
    )


def test_constant_series_gets_single_narrow_bin(spark):
    values_df = literal_table(spark, [("a", -2.0, 5)], VALUES_SCHEMA)
    assert_same_rows(
        histograms(values_df, {"a": Binning()}), [("a", -20, -2.05, -1.95, 5)]
    )


def exact_loess_weights(years, target):
    """Compute the local quadratic LOESS weights at ``target`` using exact rational arithmetic."""
    offsets = [year - Fraction(target) for year in years]
    bandwidth = sorted(map(abs, offsets))[3 * len(years) // 4 - 1]
    weights = [max(1 - (abs(d) / bandwidth) ** 3, 0) ** 3 for d in offsets]
    s = [sum(w * d**k for w, d in zip(weights, offsets, strict=True)) for k in range(5)]
    c = [s[2] * s[4] - s[3] ** 2, s[2] * s[3] - s[1] * s[4], s[1] * s[3] - s[2] ** 2]
    determinant = s[0] * c[0] + s[1] * c[1] + s[2] * c[2]
    pairs = zip(weights, offsets, strict=True)
    return [float(w * (c[0] + c[1] * d + c[2] * d * d) / determinant) for w, d in pairs]


def exact_loess_curve(ratings):
    means = ratings.groupby(ratings.title.map(brute_force.year_of)).rating.mean()
    years = [int(year) for year in means.index]
    y = means.to_numpy()
    if len(years) < 8:
        return []
    hat = np.array([exact_loess_weights(years, year) for year in years])
    scale = np.sqrt(
        np.sum((y - hat @ y) ** 2) / (len(y) - 2 * np.trace(hat) + np.sum(hat**2))
    )
    grid = [
        years[0] + Fraction(step * (years[-1] - years[0]), 79) for step in range(80)
    ]
    grid_weights = np.array([exact_loess_weights(years, x) for x in grid])
    std_errors = scale * np.linalg.norm(grid_weights, axis=1)
    return list(
        zip(range(80), map(float, grid), grid_weights @ y, std_errors, strict=True)
    )


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_year_trend_matches_exact_loess(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = exact_loess_curve(brute_force.load(data_dir))
    assert len(expected) == 80
    assert_same_rows(distributions.year_trend_smooth(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_trend_is_fitted_per_genre_with_enough_years(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = brute_force.load(data_dir)
    exploded = train.assign(genre=train.genres.map(brute_force.tags_of)).explode(
        "genre"
    )
    expected = [
        (g, *row[:3])
        for g, rows in exploded.groupby("genre")
        for row in exact_loess_curve(rows)
    ]
    assert 0 < len(expected) < 80 * exploded.genre.nunique()
    assert_same_rows(distributions.genre_year_trends(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = brute_force.load(data_dir)
    exploded = train.assign(genre=train.genres.map(brute_force.tags_of)).explode(
        "genre"
    )
    groups = {None: train} | dict(list(exploded.groupby("genre")))
    estimates_df = profiling.approx_distinct_by_genre(spark, data_dir)
    actual = {row.genre: row for row in estimates_df.collect()}
    assert actual.keys() == groups.keys()
    for genre, rows in groups.items():
        assert actual[genre].n == len(rows)
        exact_counts = [rows.user_id.nunique(), rows.movie_id.nunique()]
        assert list(actual[genre][2:]) == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = brute_force.load(data_dir)
    rows = profiling.approx_activity_quantiles(spark, data_dir).collect()
    assert len({(row.series, row.p) for row in rows}) == len(rows) == 28
    for series, p, n, estimate in rows:
        entity, agg_func = series.split("_")
        values = train.groupby(f"{entity}_id").rating.agg(agg_func)
        assert n == len(values) and (values == estimate).any()
        assert (values <= estimate).sum() >= (p - 0.001) * n - 1
        assert (values < estimate).sum() <= (p + 0.001) * n + 1


def test_heavy_hitter_at_exact_threshold_is_found_in_long_tail(spark):
    key = when(col("id") % 100 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 20_000, numPartitions=7).select(key.alias("key"))
    assert_same_rows(find_heavy_hitters(df, "key", share=0.01), [(-1, 200, 20_000)])


def test_bootstrap_interval_matches_normal_approximation(spark, small_data):
    train, validation = (df.toPandas() for df in read_split(spark, small_data))
    rows = evaluation.rmse_bootstrap_interval(spark, small_data).collect()
    assert sorted(row.lam for row in rows) == [0, 5]
    for row in rows:
        errors = validation.rating - brute_force.baseline_predictions(
            train, validation, row.lam
        )
        rmse = brute_force.rmse(errors)
        std_error = (errors**2).std() / (2 * rmse * math.sqrt(len(errors)))
        assert (row.n, row.rmse) == (len(errors), pytest.approx(rmse))
        assert row.rmse_lo == pytest.approx(rmse - 1.96 * std_error, abs=std_error / 2)
        assert row.rmse_hi == pytest.approx(rmse + 1.96 * std_error, abs=std_error / 2)


def test_bootstrap_is_independent_of_partitioning(spark, odd_data):
    train, validation = read_split(spark, odd_data)
    repartitioned = validation.repartition(3)
    assert_same_rows(
        bootstrap_rmse_interval(train, repartitioned),
        bootstrap_rmse_interval(train, validation),
    )


def test_bootstrap_interval_is_null_if_any_user_is_unseen(spark):
    train = make_ratings_df(spark, make_enriched_rows(EXAMPLE_TRAIN))
    validation = make_ratings_df(spark, make_enriched_rows([(1, 1, 3.0), (99, 1, 3.0)]))
    assert_same_rows(
        bootstrap_rmse_interval(train, validation, [5]), [(5.0, 2, None, None, None)]
    )
