"""Set similarity search using an R-tree of count vectors (Zhang et al., 2017).

Shingles are hashed into groups, and each set is represented by its vector of counts per group. Two
sets share at most the smaller count in each group, so the sum of those minima is an upper bound on
their overlap. The same bound applies to the upper corner of a bounding box, which allows whole
subtrees to be pruned.

The overlap required of a pair comes from per-set overlap thresholds (``Similarity.needs``). Inputs
can therefore be full sets or differences from a consensus, and may omit shingles unique to one set.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from halfstar.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    coalesce_arrays,
    slices_by_size,
    concat_ranges,
    slices_by_count,
)
from halfstar.llm.shingles import ShingleSets, Similarity

FAN_OUT = 8
# With more shingles per group, unrelated sets get nearly equal counts and the bound prunes
# nothing.
SHINGLES_PER_GROUP = 3

_MIN_GROUPS = 32
_CELLS_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 2**20


def count_vectors(sets: ShingleSets) -> np.ndarray:
    """Return one count vector per set, scaling the number of groups with the mean set size."""
    n_groups = max(
        _MIN_GROUPS, len(sets.hashes) // len(sets.sizes) // SHINGLES_PER_GROUP
    )
    flat_idx = segment_ids(sets.sizes) * n_groups + (
        sets.hashes % np.uint64(n_groups)
    ).view(np.int64)
    counts = np.bincount(flat_idx, minlength=len(sets.sizes) * n_groups).reshape(
        -1, n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max()))


class CountRTree:
    """A bulk-loaded R-tree whose nodes store their points' upper corner and threshold range."""

    def __init__(self, points: np.ndarray, thresholds: np.ndarray):
        self._leaves = _bulk_load_order(points, thresholds)
        self._levels = [
            (points[self._leaves], thresholds[self._leaves], thresholds[self._leaves])
        ]
        while len(self._levels[0][0]) > FAN_OUT:
            starts = np.arange(0, len(self._levels[0][0]), FAN_OUT)
            reductions = zip(
                (np.maximum, np.minimum, np.maximum), self._levels[0], strict=True
            )
            self._levels.insert(
                0, [ufunc.reduceat(values, starts) for ufunc, values in reductions]
            )

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        """Return (query, point) index pairs whose required overlap is positive and within the bound."""
        sum_dtype = np.min_scalar_type(queries.sum(axis=1).max())
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        for corners, min_thresholds, max_thresholds in self._levels:
            n_children = np.minimum(FAN_OUT, len(corners) - node_idx * FAN_OUT)
            query_idx = np.repeat(query_idx, n_children)
            node_idx = concat_ranges(node_idx * FAN_OUT, n_children)
            upper_bound = np.zeros(len(query_idx), np.int64)
            query_thresholds = thresholds[query_idx]
            for batch in slices_by_count(
                len(query_idx), _CELLS_PER_BATCH // queries.shape[1]
            ):
                minima = np.minimum(
                    queries.take(query_idx[batch], 0), corners.take(node_idx[batch], 0)
                )
                upper_bound[batch] = np.einsum(
                    "ij->i", minima, dtype=sum_dtype, casting="unsafe"
                )
            is_candidate = (
                similarity.worth * upper_bound
                >= query_thresholds + min_thresholds[node_idx]
            ) & (query_thresholds + max_thresholds[node_idx] > 0)
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
        return np.column_stack([query_idx, self._leaves[node_idx]])


def find_similar_pairs(
    sets: ShingleSets,
    thresholds: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray | None,
    similarity: Similarity,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar pairs between the sets at ``probe_rows`` and ``build_rows``.

    If ``build_rows`` is None, self-join ``probe_rows``. Pairs that require no overlap are omitted.
    """
    target_rows = probe_rows if build_rows is None else build_rows
    if not len(target_rows):
        return
    is_shared = pd.Index(sets.hashes).duplicated(keep=False)
    sizes = np.bincount(segment_ids(sets.sizes)[is_shared], minlength=len(thresholds))
    sets = ShingleSets(sets.hashes[is_shared], sizes)
    points = count_vectors(sets)
    overlaps = _OverlapCounter(sets)
    tree = CountRTree(points[target_rows], thresholds[target_rows])

    def find_candidates(batch: slice) -> np.ndarray:
        query_idx, target_idx = tree.search(
            points[probe_rows[batch]], thresholds[probe_rows[batch]], similarity
        ).T
        pairs = np.column_stack([probe_rows[batch][query_idx], target_rows[target_idx]])
        return pairs[pairs[:, 0] < pairs[:, 1]] if build_rows is None else pairs

    batches = slices_by_count(len(probe_rows), _PAIRS_PER_BATCH // len(target_rows))
    for left, right in (
        pairs.T
        for pairs in coalesce_arrays(map(find_candidates, batches), _PAIRS_PER_BATCH)
    ):
        is_match = (
            similarity.worth * overlaps.of(left, right)
            >= thresholds[left] + thresholds[right]
        )
        yield left[is_match], right[is_match]


class _OverlapCounter:
    """Counts exact overlaps, using bitmaps for common shingles and hash lookups for rare ones."""

    def __init__(self, sets: ShingleSets):
        (codes, uniques), set_idx = pd.factorize(sets.hashes), segment_ids(sets.sizes)
        is_common = 64 * np.bincount(codes) >= len(sets.sizes)
        common_mask = is_common[codes]
        word, bit = np.divmod((np.cumsum(is_common) - 1)[codes[common_mask]], 64)
        self._bitmaps = np.zeros(
            (len(sets.sizes), 1 + is_common.sum() // 64), np.uint64
        )
        np.bitwise_or.at(
            self._bitmaps, (set_idx[common_mask], word), 1 << bit.view(np.uint64)
        )
        self._rare = codes[~common_mask]
        self._n_kinds = len(uniques)
        self._n_rare = np.bincount(set_idx[~common_mask], minlength=len(sets.sizes))
        self._held = pd.Index(set_idx[~common_mask] * self._n_kinds + self._rare)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of shingles shared by each pair of sets."""
        overlaps = np.zeros(len(left), np.int64)
        offsets = lengths_to_offsets(self._n_rare)
        for batch in slices_by_size(
            self._bitmaps.shape[1] + self._n_rare[left], _CELLS_PER_BATCH
        ):
            left_rows, right_rows = left[batch], right[batch]
            intersection = self._bitmaps.take(left_rows, 0) & self._bitmaps.take(
                right_rows, 0
            )
            pair_idx = segment_ids(self._n_rare[left_rows])
            rare_idx = concat_ranges(offsets[left_rows], self._n_rare[left_rows])
            is_shared = (
                self._held.get_indexer(
                    right_rows[pair_idx] * self._n_kinds + self._rare[rare_idx]
                )
                >= 0
            )
            overlaps[batch] = np.bitwise_count(intersection).sum(axis=1)
            overlaps[batch] += np.bincount(
                pair_idx[is_shared], minlength=len(left_rows)
            )
        return overlaps


def _bulk_load_order(
    points: np.ndarray, thresholds: np.ndarray | None = None
) -> np.ndarray:
    """Sort by threshold, split into full subtrees, then recurse along each one's widest axis."""
    capacity = 1
    while capacity * FAN_OUT < len(points):
        capacity *= FAN_OUT
    if capacity == 1:
        return np.arange(len(points))
    sort_key = (
        points[:, np.ptp(points, axis=0).argmax()] if thresholds is None else thresholds
    )
    order = np.argsort(sort_key, kind="stable")
    subtrees = (order[chunk] for chunk in slices_by_count(len(order), capacity))
    return np.concatenate(
        [subtree[_bulk_load_order(points[subtree])] for subtree in subtrees]
    )
