"""Batched ridge regression, with one small model per key.

Spark sums the normal equations for each key. The sums are partially aggregated before the shuffle,
so even a hot key with a third of all rows needs no special handling and causes no task skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, expr


def solve_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    penalties: Sequence[str],
) -> DataFrame:
    """Fit a ridge regression of ``residual`` on ``features`` for each key.

    Returns the keys, the non-null residual count ``n`` and the coefficients as ``solution``.
    ``features`` are SQL expressions. ``penalties`` holds each feature's L2 penalty, a positive SQL
    expression over the group. Nulls count as 0, so a key with no residuals gets zero coefficients.
    """
    n_features = len(features)
    # Upper-triangle indices of the augmented normal equations, with the residual as last column.
    row_idx, col_idx = np.triu_indices(n_features, m=n_features + 1)

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        values = equations.flatten().to_numpy().reshape(len(equations), -1)
        systems = np.zeros((len(equations), n_features + 1, n_features + 1))
        systems[:, row_idx, col_idx] = systems[:, col_idx, row_idx] = values[
            :, :-n_features
        ]
        systems[:, range(n_features), range(n_features)] += values[:, -n_features:]
        coefficients = np.linalg.solve(systems[:, :-1, :-1], systems[:, :-1, -1:])
        offsets = np.arange(len(equations) + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(offsets, coefficients.ravel())

    # Project each term once as a non-null column, so the many sums are cheap to plan and execute.
    terms = (
        f"coalesce({term}, 0D) AS term_{i}"
        for i, term in enumerate([*features, "residual"])
    )
    sums = (f"sum(term_{i} * term_{j})" for i, j in zip(row_idx, col_idx, strict=True))
    equations = expr(f"array({', '.join([*sums, *penalties])})")
    return (
        rows.selectExpr(*keys, "residual", *terms)
        .groupBy(*keys)
        .agg(count("residual").alias("n"), equations.alias("equations"))
        .select(*keys, "n", solve("equations").alias("solution"))
    )
