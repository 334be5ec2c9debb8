"""Minimum-cost paths through many sequences at once, using shared grammar compression.

Re-Pair (Larsson and Moffat, 2000) replaces frequent pairs of symbols with new symbols. Each symbol
has a min-plus transfer matrix: the cost of the best path from every entry state to every exit
state. A rule's matrix is the product of its two children's matrices, so it is computed once however
often the rule is used.

The audit trail of a matrix element, its full path, is stored as a rope: the rule's two children and
the intermediate state. Trails from the same entry state are ranked, so ties can be broken without
expanding them. This requires that a trail determines its exit state and that no trail is a prefix
of another.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges, runs

INFINITE_COST = 2**55


class TransferMatrices(NamedTuple):
    """Minimum ``cost`` and audit trail ``rank`` among exits, indexed by (symbol, entry, exit)."""

    cost: np.ndarray
    rank: np.ndarray

    def of(self, symbols: np.ndarray) -> Self:
        """Select the matrices of the given symbols."""
        return TransferMatrices(self.cost[symbols], self.rank[symbols])

    def followed_by(self, right: Self) -> tuple[Self, np.ndarray]:
        """Return the min-plus products and the intermediate state on each best path."""
        n_states = self.cost.shape[1]
        path_costs = self.cost[:, :, :, None] + right.cost[:, None, :, :]
        mid_states = (path_costs * n_states + self.rank[:, :, :, None]).argmin(axis=2)
        left_rank = np.take_along_axis(self.rank, mid_states, axis=2)
        right_rank = np.take_along_axis(right.rank, mid_states, axis=1)
        rank = (left_rank * n_states + right_rank).argsort(axis=2).argsort(axis=2)
        return (
            TransferMatrices(np.minimum(path_costs.min(axis=2), INFINITE_COST), rank),
            mid_states,
        )


class Grammar:
    """A grammar that derives each non-empty input sequence of terminals from one of ``roots``."""

    def __init__(
        self, terminals: TransferMatrices, symbols: np.ndarray, lengths: np.ndarray
    ):
        self.n_terminals = len(terminals.cost)
        layers, self.roots = _compress(
            symbols.astype(np.int64), lengths, self.n_terminals
        )
        self.parts = np.concatenate(
            [np.zeros((self.n_terminals, 2), np.int64), *layers]
        )
        cost, rank, self._between = np.zeros(
            (3, len(self.parts), *terminals.cost.shape[1:]), int
        )
        cost[: self.n_terminals], rank[: self.n_terminals] = terminals
        self.transfers = TransferMatrices(cost, rank)
        offsets = self.n_terminals + lengths_to_offsets(
            [len(rules) for rules in layers]
        )
        for rules, layer_slice in zip(
            layers, map(slice, offsets, offsets[1:]), strict=True
        ):
            left, right = map(self.transfers.of, rules.T)
            (cost[layer_slice], rank[layer_slice]), self._between[layer_slice] = (
                left.followed_by(right)
            )

    def unroll(
        self, symbols: np.ndarray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand symbols into terminals, in order, with their best-path entry and exit states."""
        while (is_rule := symbols >= self.n_terminals).any():
            rules = symbols[is_rule]
            left_idx = lengths_to_offsets(1 + is_rule)[:-1][is_rule]
            mid_states = self._between[
                rules, entry_states[is_rule], exit_states[is_rule]
            ]
            symbols, entry_states, exit_states = (
                np.repeat(x, 1 + is_rule) for x in (symbols, entry_states, exit_states)
            )
            symbols[left_idx], symbols[left_idx + 1] = self.parts[rules].T
            exit_states[left_idx] = entry_states[left_idx + 1] = mid_states
        return symbols, entry_states, exit_states


def _compress(
    symbols: np.ndarray, lengths: np.ndarray, n_symbols: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return layers of rules, each built from earlier symbols, and each sequence's root symbol.

    Once no pair repeats, the remaining symbols of each sequence are merged pairwise.
    """
    layers, sequence_ids = [], segment_ids(lengths)
    while len(symbols) > len(lengths):
        pairs = np.where(
            sequence_ids[:-1] == sequence_ids[1:],
            symbols[:-1] * n_symbols + symbols[1:],
            -1,
        )
        positions = _non_overlapping_positions(pairs)
        positions = positions[pairs[positions] >= 0]
        positions = positions[
            np.isin(
                pairs[positions],
                list(_most_frequent_pairs(pairs[positions], n_symbols)),
            )
        ]
        if not len(positions):
            positions = _non_overlapping_positions(sequence_ids[:-1])
            positions = positions[pairs[positions] >= 0]
        rules, rule_idx = np.unique(pairs[positions], return_inverse=True)
        layers.append(np.column_stack(np.divmod(rules, n_symbols)))
        symbols[positions] = n_symbols + rule_idx
        symbols = np.delete(symbols, positions + 1)
        sequence_ids = np.delete(sequence_ids, positions + 1)
        n_symbols += len(rules)
    return layers, symbols


def _non_overlapping_positions(values: np.ndarray) -> np.ndarray:
    """Return every other position in each run of equal values, so its pairs do not overlap."""
    return np.flatnonzero(concat_ranges(0, runs(values)[1]) % 2 == 0)


def _most_frequent_pairs(pairs: np.ndarray, n_symbols: int) -> Iterator[int]:
    """Yield repeated pairs at least half as frequent as the top one, most frequent first.

    Pairs that could overlap one already yielded are skipped.
    """
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    ranked_idx = np.argsort(-counts, kind="stable")[
        : np.sum(counts >= max(2, counts.max() / 2))
    ]
    left_symbols, right_symbols = set(), set()
    for pair in unique_pairs[ranked_idx].tolist():
        left, right = divmod(pair, n_symbols)
        if left not in right_symbols and right not in left_symbols:
            left_symbols.add(left)
            right_symbols.add(right)
            yield pair
