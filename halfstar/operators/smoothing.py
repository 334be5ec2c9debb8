"""LOESS smoothing of the mean rating by release year (Cleveland, 1979).

Spark aggregates the ratings to one point per series and year. A year has at most four characters,
so a series has at most about 11,000 points and can be smoothed within a single task.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.operators.genres import genre_year_means
from halfstar.operators.profile import year_stats

SPAN = 0.75
DEGREE = 2
GRID_POINTS = 80
MIN_POINTS = 8

_TARGETS_PER_BLOCK = 256

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def year_trend(ratings: DataFrame) -> DataFrame:
    """Return ``grid_index``, year ``x``, smoothed mean rating ``fit`` and standard error ``se``."""
    return smooth_years(year_stats(ratings).withColumn("all", lit("")), "all").drop(
        "all"
    )


def genre_trends(ratings: DataFrame) -> DataFrame:
    """Compute :func:`year_trend` for each ``genre``."""
    return smooth_years(genre_year_means(ratings), "genre")


def smooth_years(points: DataFrame, series_col: str) -> DataFrame:
    """Fit a LOESS curve of ``mean_rating`` on ``release_year`` per string value of ``series_col``.

    Rows with nulls are dropped, as are series with too few years for a local quadratic fit.
    """

    def smooth_group(key: Sequence[str], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("release_year")
        curve = _fit_loess_curve(
            group["release_year"].to_numpy(float), group["mean_rating"].to_numpy(float)
        )
        return curve.assign(**{series_col: key[0]})

    schema = f"`{series_col}` STRING, grid_index INT, x DOUBLE, fit DOUBLE, se DOUBLE"
    valid_points = points.select(series_col, "release_year", "mean_rating").dropna()
    return valid_points.groupBy(series_col).applyInPandas(smooth_group, schema)


def _fit_loess_curve(x: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    if len(x) < MIN_POINTS:
        return pd.DataFrame(columns=["grid_index", "x", "fit", "se"])
    grid = np.linspace(x[0], x[-1], GRID_POINTS)
    weights = _loess_weights(x, grid)
    se = _residual_scale(x, y) * np.linalg.norm(weights, axis=1)
    return pd.DataFrame(
        {"grid_index": range(GRID_POINTS), "x": grid, "fit": weights @ y, "se": se}
    )


def _residual_scale(x: np.ndarray, y: np.ndarray) -> float:
    """Return ``sqrt(|Ry|^2 / trace(R'R))``, where ``R = L - I`` for the smoother matrix ``L``."""
    rss = residual_dof = 0.0
    for start in range(0, len(x), _TARGETS_PER_BLOCK):
        block = _loess_weights(x, x[start : start + _TARGETS_PER_BLOCK])
        block -= np.eye(*block.shape, k=start)
        rss += np.sum((block @ y) ** 2)
        residual_dof += np.sum(block**2)
    return float(np.sqrt(rss / residual_dof))


def _loess_weights(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smoother matrix that maps values observed at ``x`` to the fits at ``targets``."""
    distance = np.abs(x - targets[:, None])
    kth_neighbour = int(SPAN * len(x)) - 1
    bandwidth = np.partition(distance, kth_neighbour, axis=1)[:, [kth_neighbour]]
    tricube = np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3

    # An outlier year puts some targets far from all points. Centring on the weighted mean of the
    # points instead of the target, and solving by QR, keeps those fits numerically stable.
    centre = (tricube @ x / tricube.sum(axis=1))[:, None]
    powers = np.arange(DEGREE + 1)
    sqrt_weights = np.sqrt(tricube)
    q, r = np.linalg.qr(sqrt_weights[..., None] * (x - centre)[..., None] ** powers)
    target_basis = (targets[:, None] - centre) ** powers
    return sqrt_weights * (q @ np.linalg.solve(r.mT, target_basis[..., None]))[..., 0]
