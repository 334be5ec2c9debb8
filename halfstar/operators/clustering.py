"""K-means clustering of sparse points, without shuffling them.

Each iteration sums the points assigned to each centroid and samples one candidate centroid with
probability proportional to its squared distance (k-means++; Arthur and Vassilvitskii, 2007).
Sampling uses hashes of the ids and coordinates are summed in fixed point, so the result is
deterministic regardless of partitioning or task retries. The cost per point scales with its stored
entries, not with the total number of dimensions.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, shiftrightunsigned, when, xxhash64

# Stop once an iteration reassigns at most this fraction of the points, or after MAX_PASSES.
TOLERANCE = 0.02
MAX_PASSES = 100

_FIXED_POINT_SCALE = 2**30
# Tolerance for rounding error in squared distances, relative to the squared norms.
_DISTANCE_EPSILON = 1e-9
# Indices of the two non-cluster stats rows: the candidate centroid and the reassigned point count.
_PROPOSAL, _MOVED = -1, -2
_CLUSTER_STATS_SCHEMA = "cluster BIGINT, axis BIGINT, value DOUBLE, priority DOUBLE"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def k_means(points: DataFrame, n_dims: int, k: int, seed: int = 0) -> DataFrame:
    """Assign each ``id`` a ``cluster``: ``k`` non-empty clusters, or one per distinct point if fewer.

    ``points`` is a materialised table of sparse vectors, with the zero-based indices of each id in
    ``axes`` and the corresponding ``values``.
    """
    centroids = prev_centroids = np.zeros((1, n_dims))
    for iteration in count():
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(iteration), "id"), 12) + 0.5
        ) / 2**52
        sums, candidate, n_moved = _compute_cluster_stats(
            points.withColumn("lot", uniform), centroids, prev_centroids
        )
        sums = sums[sums[:, -1] > 0]
        is_seeded = len(sums) == len(centroids) == len(prev_centroids) and (
            len(sums) == k or not len(candidate)
        )
        should_stop = (
            n_moved <= TOLERANCE * sums[:, -1].sum() or iteration >= MAX_PASSES
        )
        if not len(sums) or (is_seeded and should_stop):
            break
        prev_centroids, centroids = (
            centroids,
            np.vstack([sums[:, :-1] / sums[:, -1:], candidate])[:k],
        )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, _ = _SparsePointBatch(batch, n_dims).nearest(prev_centroids)
            yield pa.record_batch({"id": batch["id"], "cluster": clusters})

    return points.mapInArrow(assign_clusters, "id BIGINT, cluster BIGINT")


def _compute_cluster_stats(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-cluster sums (size last), at most one candidate centroid, and the reassigned count."""
    k, n_dims = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((k + 2, n_dims + 1))
        max_priority = 0.0
        for batch in batches:
            point_batch = _SparsePointBatch(batch, n_dims)
            clusters, distances = point_batch.nearest(centroids)
            flat_indices = clusters[point_batch.rows] * n_dims + point_batch.axes
            stats[:k, :-1] += np.bincount(
                flat_indices, point_batch.values, k * n_dims
            ).reshape(k, n_dims)
            stats[:k, -1] += np.bincount(clusters, minlength=k)
            stats[_MOVED, 0] += np.sum(
                clusters != point_batch.nearest(prev_centroids)[0]
            )
            priorities = np.where(distances > 1, distances, 0) / -np.log(
                batch["lot"].to_numpy()
            )
            if priorities.max() > max_priority:
                max_priority = priorities.max()
                stats[_PROPOSAL, :-1] = point_batch.dense(
                    priorities.argmax(keepdims=True)
                )[0]
        columns = *np.indices(stats.shape), stats, np.full(stats.shape, max_priority)
        names = ["cluster", "axis", "value", "priority"]
        yield pa.record_batch([column.ravel() for column in columns], names)

    is_candidate = col("cluster") == k + 2 + _PROPOSAL
    merged_value = when(is_candidate, max_by("value", "priority")).otherwise(
        F.sum("value")
    )
    partial_stats = points.mapInArrow(
        aggregate_partition, _CLUSTER_STATS_SCHEMA
    ).groupBy("cluster", "axis")
    stats, priority = np.zeros((k + 2, n_dims + 1)), 0
    for cluster, dim, total, priority in partial_stats.agg(
        merged_value, F.max("priority")
    ).collect():
        stats[cluster, dim] = total
    return stats[:k], stats[[_PROPOSAL] if priority else [], :-1], stats[_MOVED, 0]


class _SparsePointBatch:
    """A batch of points in COO format: one fixed-point value per unique (``rows``, ``axes``) pair."""

    def __init__(self, batch: pa.RecordBatch, n_dims: int):
        rows = batch["axes"].value_parent_indices().to_numpy()
        flat_indices = rows * n_dims + batch["axes"].flatten().to_numpy()
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        self.n_points, self.n_axes = len(batch), n_dims
        self.rows, self.axes = np.divmod(flat_indices, max(1, n_dims))
        self.values = np.bincount(
            inverse, np.rint(batch["values"].flatten().to_numpy() * _FIXED_POINT_SCALE)
        )
        self.squares = self._per_point(np.square(self.values))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (the first on a tie) and its squared distance.

        Dot products are accurate enough for most points. Those within rounding error of a centroid,
        or of a tie between two, are recomputed from their dense coordinates.
        """
        dot_products = np.stack(
            [
                self._per_point(self.values * centroid[self.axes])
                for centroid in centroids
            ]
        )
        sq_norms = self.squares + np.square(centroids).sum(axis=1)[:, None]
        distances = sq_norms - 2 * dot_products
        tol = _DISTANCE_EPSILON * sq_norms.max(axis=0)
        min_dist = distances.min(axis=0)
        ambiguous = np.flatnonzero(
            (min_dist <= tol) | ((distances <= min_dist + tol).sum(axis=0) > 1)
        )
        matrix = self.dense(ambiguous)
        distances[:, ambiguous] = [
            np.square(matrix - centroid).sum(axis=1) for centroid in centroids
        ]
        return distances.argmin(axis=0), distances.min(axis=0)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Return the points at the given row indices, which must be sorted, as a dense matrix."""
        matrix = np.zeros((len(rows), self.n_axes))
        mask = np.isin(self.rows, rows)
        matrix[np.searchsorted(rows, self.rows[mask]), self.axes[mask]] = self.values[
            mask
        ]
        return matrix

    def _per_point(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.n_points)
