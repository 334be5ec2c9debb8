"""Find word pairs at edit distance one, using k-d trees over their letter counts.

A substitution increments one count and decrements another, and a deletion decrements one. Matching
words are therefore within L1 distance two, so a search can prune any subtree whose bounding box is
further away. Counts ignore letter order, so candidate pairs are then verified letter by letter.

Each point is packed into a 64-bit integer, with one bit per splitting plane of the form "letter
count > threshold". A bounding box's corners are then the bitwise AND and OR of its points, and
distances are popcounts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slices_by_count,
)

N_AXES = 32
LEAF_SIZE = 8

_N_PLANES = 64
_PAIRS_PER_BATCH = 2**21
_CODE_POINT_LIMIT = 2**21


def encode_letter_counts(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each word's letter counts as a bitmask over the most balanced splitting planes.

    Letters share axes when there are more than ``N_AXES`` of them, and the remaining planes are
    dropped. Both can only reduce distances, so there are no false negatives.
    """
    _, letter_ids, frequencies = np.unique(
        letters, return_inverse=True, return_counts=True
    )
    letter_axes = (np.argsort(np.argsort(-frequencies)) % N_AXES)[letter_ids]
    flat_indices = segment_ids(lengths) * N_AXES + letter_axes
    counts = np.bincount(flat_indices, minlength=len(lengths) * N_AXES).reshape(
        -1, N_AXES
    )
    stride = counts.max() + 1
    planes, n_on_plane = np.unique(
        np.arange(N_AXES) * stride + counts, return_counts=True
    )
    n_below = n_on_plane.cumsum() % len(lengths)
    axes, thresholds = np.divmod(
        planes[np.argsort(np.abs(2 * n_below - len(lengths)))[:_N_PLANES]], stride
    )
    is_above = np.zeros((len(lengths), _N_PLANES), bool)
    is_above[:, : len(axes)] = counts[:, axes] > thresholds
    return np.packbits(is_above, axis=1).view(np.uint64).ravel()


class LetterKDTree:
    """A k-d tree built breadth-first, splitting each node on its most balanced plane."""

    def __init__(self, points: np.ndarray):
        is_above = np.unpackbits(points.view(np.uint8).reshape(len(points), -1), axis=1)
        self._points = points
        self._order = np.arange(len(points))
        self._levels = []
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions = concat_ranges(starts, sizes)
            offsets = lengths_to_offsets(sizes)[:-1]
            point_ids = self._order[positions]
            node_ids = segment_ids(sizes)
            lower = np.bitwise_and.reduceat(points[point_ids], offsets)
            upper = np.bitwise_or.reduceat(points[point_ids], offsets)
            should_split = (sizes > LEAF_SIZE) & (lower != upper)
            first_child = np.where(should_split, 2 * should_split.cumsum() - 2, -1)
            self._levels.append((lower, upper, first_child, starts, sizes))

            n_above = np.add.reduceat(is_above[point_ids], offsets, dtype=np.int32)
            split_plane = np.abs(2 * n_above - sizes[:, None]).argmin(axis=1)
            self._order[positions] = point_ids[
                np.argsort(2 * node_ids + is_above[point_ids, split_plane[node_ids]])
            ]
            n_below = sizes - n_above[np.arange(len(sizes)), split_plane]
            starts = np.column_stack([starts, starts + n_below])[should_split].ravel()
            sizes = np.column_stack([n_below, sizes - n_below])[should_split].ravel()

    def search(
        self, queries: np.ndarray, fewer: int, more: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) index pairs that are within the given letter count limits.

        A point may lack up to ``fewer`` of the query's letters and have up to ``more`` extra ones.
        """

        def is_in_range(
            query: np.ndarray, lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            n_missing = np.bitwise_count(query & ~upper)
            n_extra = np.bitwise_count(lower & ~query)
            return (n_missing <= fewer) & (n_extra <= more)

        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        matches = []
        for lower, upper, first_child, starts, sizes in self._levels:
            in_range = is_in_range(queries[query_ids], lower[node_ids], upper[node_ids])
            is_leaf = first_child[node_ids] < 0
            leaves = node_ids[in_range & is_leaf]
            leaf_query_ids = np.repeat(query_ids[in_range & is_leaf], sizes[leaves])
            point_ids = self._order[concat_ranges(starts[leaves], sizes[leaves])]
            is_match = is_in_range(
                queries[leaf_query_ids],
                self._points[point_ids],
                self._points[point_ids],
            )
            matches.append((leaf_query_ids[is_match], point_ids[is_match]))
            query_ids = np.repeat(query_ids[in_range & ~is_leaf], 2)
            node_ids = (
                first_child[node_ids[in_range & ~is_leaf], None] + [0, 1]
            ).ravel()
        return tuple(np.concatenate(side) for side in zip(*matches, strict=True))


def find_near_pairs(
    words: pa.Array, length: int, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of same-group word pairs at edit distance one, with their first mismatch index.

    All words must have ``length`` or ``length - 1`` code points. The first word of each pair has
    ``length``.
    """
    lengths = pc.utf8_length(words).to_numpy()
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    points = encode_letter_counts(letters, lengths)
    padded_words = _PaddedWords(letters, lengths, length)
    full_length = np.flatnonzero(lengths == length)
    shorter = np.flatnonzero(lengths < length)
    for targets, max_extra in ((full_length, 1), (shorter, 0)):
        if not len(full_length) or not len(targets):
            continue
        tree = LetterKDTree(points[targets])
        for queries in (
            full_length[batch]
            for batch in slices_by_count(
                len(full_length), _PAIRS_PER_BATCH // len(targets)
            )
        ):
            query_idx, target_idx = tree.search(
                points[queries], fewer=1, more=max_extra
            )
            left = queries[query_idx]
            right = targets[target_idx]
            is_candidate = (groups[left] == groups[right]) & (
                (left < right) | (max_extra == 0)
            )
            yield from padded_words.one_edit_apart(
                left[is_candidate], right[is_candidate]
            )


class _PaddedWords:
    """Words padded to a fixed width, stored both forwards and reversed."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, width: int):
        word_ids = segment_ids(lengths)
        positions = concat_ranges(0, lengths)
        self._readings = np.full((2, len(lengths), width), _CODE_POINT_LIMIT, np.uint32)
        self._readings[0, word_ids, positions] = letters
        self._readings[1, word_ids, lengths[word_ids] - 1 - positions] = letters

    def one_edit_apart(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pairs of distinct words whose common prefix and suffix cover all but one position."""
        width = self._readings.shape[2]
        for batch in slices_by_count(len(left), _PAIRS_PER_BATCH // width):
            left_ids, right_ids = left[batch], right[batch]
            prefix_len, suffix_len = (
                self._readings[:, left_ids] != self._readings[:, right_ids]
            ).argmax(axis=2)
            is_match = prefix_len + suffix_len >= width - 1
            yield left_ids[is_match], right_ids[is_match], prefix_len[is_match]
