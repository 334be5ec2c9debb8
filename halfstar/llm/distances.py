"""Exact nearest-neighbour search between two blocks of vectors within a single task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import segment_ids, concat_ranges, runs, slices_by_count

# Number of distance matrix cells computed per batch.
_CELLS_PER_BATCH = 2**20


class Vectors(NamedTuple):
    """A block of vectors, where row ``i`` of ``matrix`` has id ``ids[i]``."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, n_dims: int) -> "Vectors":
        """Build zero-padded float64 vectors from the ``vec_id`` and ``embedding`` columns."""
        embeddings = pa.chunked_array(batch["embedding"]).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), n_dims))
        matrix[np.arange(n_dims) < lengths[:, None]] = embeddings.flatten().to_numpy()
        return cls(batch["vec_id"].to_numpy(), matrix)


def nearest(
    queries: Vectors, points: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's ``k`` nearest points.

    Points with the query's id are excluded, and ties are broken by the smaller id. A matrix product
    selects all candidates that could be among the nearest given rounding error; their distances are
    then computed directly.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not len(points.ids):
        return results[0]
    retained_rows = _limit_duplicate_vectors(points, k + 1)
    ids = points.ids[retained_rows]
    matrix = points.matrix[retained_rows]
    sq_norms = (matrix**2).sum(axis=1)
    tolerance = 4 * (matrix.shape[1] + 2) * np.finfo(float).eps
    for batch in slices_by_count(len(queries.ids), _CELLS_PER_BATCH // len(ids)):
        query_matrix = queries.matrix[batch]
        is_not_self = queries.ids[batch, None] != ids
        approx_scores = np.where(
            is_not_self,
            sq_norms * (1 + tolerance) - 2 * (query_matrix @ matrix.T),
            np.inf,
        )
        kth = min(k, len(ids)) - 1
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] + 2 * tolerance * (
            query_matrix**2
        ).sum(axis=1)
        query_idx, point_idx = np.nonzero(
            is_not_self & (approx_scores - 2 * tolerance * sq_norms <= cutoff[:, None])
        )
        distances = np.zeros(len(query_idx))
        for pair_batch in slices_by_count(
            len(query_idx), _CELLS_PER_BATCH // matrix.shape[1]
        ):
            distances[pair_batch] = np.sqrt(
                (
                    (
                        query_matrix[query_idx[pair_batch]]
                        - matrix[point_idx[pair_batch]]
                    )
                    ** 2
                ).sum(axis=1)
            )
        order = np.lexsort((ids[point_idx], distances, query_idx))
        top_k = order[concat_ranges(0, runs(query_idx)[1]) < k]
        results.append(
            (
                query_idx[top_k] + batch.start,
                retained_rows[point_idx[top_k]],
                distances[top_k],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results, strict=True))


def _limit_duplicate_vectors(points: Vectors, limit: int) -> np.ndarray:
    """Return the row indices of each distinct vector's ``limit`` smallest ids.

    At most ``limit`` rows are kept per vector and id. The other copies would lose every tie-break.
    """
    row_bytes = (
        np.ascontiguousarray(points.matrix).view(f"V{points.matrix[0].nbytes}").ravel()
    )
    vector_codes = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort((points.ids, vector_codes))
    starts, n_rows = runs(vector_codes[order], points.ids[order])
    id_rank = concat_ranges(0, runs(vector_codes[order][starts])[1])
    return order[
        (id_rank[segment_ids(n_rows)] < limit) & (concat_ranges(0, n_rows) < limit)
    ]
