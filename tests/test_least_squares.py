"""Tests for per-key ridge regression."""

import numpy as np
import pytest

from halfstar.operators.least_squares import solve_per_key
from halfstar.sources.tables import literal_table

SCHEMA = "key INT, x ARRAY<DOUBLE>, residual DOUBLE"


def solve_by_key(spark, rows):
    df = literal_table(spark, rows, SCHEMA).repartition(3)
    penalties = ["2D", "0.5D", "0.1D * count(*)"]
    solutions_df = solve_per_key(df, ["key"], ["1D", "x[0]", "x[1]"], penalties)
    return {row.key: row for row in solutions_df.collect()}


def test_fits_ridge_regression_per_key_for_any_group_size(spark):
    rng = np.random.default_rng(3)
    keys = np.repeat([0, 1, 2], [1, 7, 300])
    x = rng.normal(size=(len(keys), 2))
    y = rng.normal(size=len(keys))
    actual = solve_by_key(
        spark, zip(keys.tolist(), x.tolist(), y.tolist(), strict=True)
    )
    assert sorted(actual) == [0, 1, 2]
    for key, row in actual.items():
        mask = keys == key
        design = np.column_stack([np.ones(mask.sum()), x[mask]])
        penalty = np.diag([2, 0.5, 0.1 * mask.sum()])
        expected = np.linalg.solve(design.T @ design + penalty, design.T @ y[mask])
        assert row.n == mask.sum() and row.solution == pytest.approx(expected)


def test_key_with_only_null_residuals_gets_zero_coefficients(spark):
    row = solve_by_key(spark, [(None, None, None), (None, [1.0, 2.0], None)])[None]
    assert (row.n, row.solution) == (0, [0, 0, 0])


def test_empty_input_returns_no_solutions(spark):
    assert solve_by_key(spark, []) == {}
