"""Learn a partitioning of a vector space from a k-NN graph (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions with few cut edges. A small neural
network then generalises that partitioning to the whole space and ranks partitions for any vector.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import lengths_to_offsets, slices_by_count
from halfstar.llm.distances import Vectors, nearest
from halfstar.llm.learning import Weights, optimise_with_adam, init_weight_matrix

HIDDEN_UNITS = 128
# Maximum ratio of a partition's size to the mean size during refinement.
MAX_IMBALANCE = 1.05
# Minimum number of sampled vectors needed to learn a partition.
SAMPLES_PER_PART = 32

_SMOOTHING_STEPS = 30
_REFINEMENT_ROUNDS = 20
_STEPS, _BATCH, _RATE = 1000, 256, 0.01
_ROUTING_BATCH_SIZE = 2**12


def learn_partition(sample: np.ndarray, n_parts: int, k: int) -> "Router":
    """Partition the k-NN graph of a sample of distinct vectors and train a router on the result."""
    vectors = Vectors(np.arange(len(sample)), sample)
    neighbours = nearest(vectors, vectors, k)[1].reshape(len(sample), -1)
    return Router.fit(
        sample, neighbours, partition_graph(sample, neighbours, n_parts), n_parts
    )


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, n_parts: int
) -> np.ndarray:
    """Return the partition of each vertex, given its adjacency list as a row of ``neighbours``.

    Recursive spectral bisection produces equal-sized partitions. Vertices then move to the
    partition that holds most of their neighbours, subject to the balance constraint.
    """
    sources = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    edges = np.hstack([[sources, neighbours.ravel()], [neighbours.ravel(), sources]])
    parts = _spectral_bisect(vectors, edges, n_parts)
    rng = np.random.default_rng(0)
    for _ in range(_REFINEMENT_ROUNDS):
        _move_vertices(parts, edges, n_parts, free=rng.random(len(parts)) < 0.5)
    return parts


def _spectral_bisect(
    vectors: np.ndarray, edges: np.ndarray, n_parts: int
) -> np.ndarray:
    """Recursively split vertices by their highest-variance coordinate, smoothed over the edges."""
    n_vertices = len(vectors)
    parts = np.zeros(n_vertices, np.int64)
    if n_parts < 2 or n_vertices < 2:
        return parts
    sources, targets = edges
    degrees = np.bincount(sources, minlength=n_vertices) + 2
    coordinate = vectors[:, vectors.std(axis=0).argmax()]
    for _ in range(_SMOOTHING_STEPS):
        coordinate = (coordinate - coordinate.mean()) / (coordinate.std() or 1)
        coordinate = (
            2 * coordinate + np.bincount(sources, coordinate[targets], n_vertices)
        ) / degrees
    n_lower = n_parts // 2
    is_lower = np.zeros(n_vertices, bool)
    is_lower[
        np.argsort(coordinate, kind="stable")[: n_vertices * n_lower // n_parts]
    ] = True
    for mask, part_offset, n_subparts in (
        (is_lower, 0, n_lower),
        (~is_lower, n_lower, n_parts - n_lower),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[sources] & mask[targets]]]
        parts[mask] = part_offset + _spectral_bisect(
            vectors[mask], subgraph_edges, n_subparts
        )
    return parts


def _move_vertices(
    parts: np.ndarray, edges: np.ndarray, n_parts: int, free: np.ndarray
) -> None:
    n_vertices = len(parts)
    votes = np.bincount(
        edges[0] * n_parts + parts[edges[1]], minlength=n_vertices * n_parts
    )
    votes = votes.reshape(n_vertices, n_parts)
    best_parts = votes.argmax(axis=1)
    gains = votes.max(axis=1) - votes[np.arange(n_vertices), parts]
    sizes = np.bincount(parts, minlength=n_parts)
    candidates = np.flatnonzero(free & (gains > 0))
    for vertex in candidates[np.argsort(-gains[candidates], kind="stable")]:
        old, new = parts[vertex], best_parts[vertex]
        if (
            sizes[new] + 1 <= MAX_IMBALANCE * n_vertices / n_parts
            and sizes[old] - 1 >= n_vertices / n_parts / MAX_IMBALANCE
        ):
            parts[vertex], sizes[old], sizes[new] = new, sizes[old] - 1, sizes[new] + 1


@dataclass(frozen=True)
class Router:
    """A single-hidden-layer network that predicts which partitions hold a vector's neighbours."""

    centre: np.ndarray
    scale: float
    weights: Weights

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        parts: np.ndarray,
        n_parts: int,
    ) -> "Router":
        """Train on soft labels: the partition distribution of each vertex and its neighbours."""
        rng = np.random.default_rng(0)
        weights = {
            "hidden": init_weight_matrix(rng, vectors.shape[1], HIDDEN_UNITS),
            "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
            "output": init_weight_matrix(rng, HIDDEN_UNITS, n_parts),
            "output_bias": np.zeros(n_parts, np.float32),
        }
        centre = np.median(vectors, axis=0)
        deviations = np.sqrt(((vectors - centre) ** 2).mean(axis=1))
        router = cls(
            centre,
            float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0,
            weights,
        )
        inputs = router._inputs(vectors)
        labels = np.column_stack([parts, parts[neighbours]])

        def compute_gradients() -> Weights:
            batch = rng.integers(len(inputs), size=_BATCH)
            hidden, logits = router._forward(inputs[batch])
            d_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            d_logits /= d_logits.sum(axis=1, keepdims=True)
            for column in labels[batch].T:
                d_logits[np.arange(_BATCH), column] -= 1 / labels.shape[1]
            d_hidden = (d_logits @ weights["output"].T) * (hidden > 0)
            return {
                "hidden": inputs[batch].T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": hidden.T @ d_logits,
                "output_bias": d_logits.sum(axis=0),
            }

        optimise_with_adam(
            weights, compute_gradients, _STEPS if n_parts > 1 else 0, _RATE, decay=0.1
        )
        return router

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(
            -self._forward(self._inputs(vectors))[1], axis=1, kind="stable"
        )

    def likeliest(
        self,
        rows: pa.Table | pa.RecordBatch,
        probes: np.ndarray | int,
        part_sizes: np.ndarray | None = None,
        min_rows: int = 0,
        part_offset: int = 0,
    ) -> pa.ListArray:
        """Return each row's top ``probes`` partitions, extended until they hold ``min_rows`` rows.

        Partition ids start at ``part_offset``.
        """
        probes = np.broadcast_to(probes, len(rows))
        counts = np.zeros(len(rows), np.int64)
        parts = [np.zeros(0, np.int32)]
        for batch_slice in slices_by_count(len(rows), _ROUTING_BATCH_SIZE):
            ranking = self.ranking(
                Vectors.of(rows[batch_slice], len(self.centre)).matrix
            )
            is_probed = np.arange(ranking.shape[1]) < probes[batch_slice, None]
            if min_rows:
                is_probed |= (
                    part_sizes[ranking].cumsum(axis=1) - part_sizes[ranking] < min_rows
                )
            counts[batch_slice] = is_probed.sum(axis=1)
            parts.append((part_offset + ranking[is_probed]).astype(np.int32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), np.concatenate(parts)
        )

    def to_bytes(self) -> bytes:
        """Serialise the router for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, centre=self.centre, scale=self.scale, **self.weights)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Router":
        """Deserialise a router written by :meth:`to_bytes`."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(arrays.pop("centre"), float(arrays.pop("scale")), arrays)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors, clipping extreme outliers to prevent float32 overflow."""
        return np.clip((vectors - self.centre) / self.scale, -1e3, 1e3).astype(
            np.float32
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]
