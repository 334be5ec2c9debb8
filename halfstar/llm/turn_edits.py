"""Minimum-cost conversation repair, using transfer matrices over the role state machine.

A well-formed conversation is empty, or has at most one system turn followed by one or more
user/assistant pairs. Each turn is encoded as a single-character symbol for its role and fault.
An additional end symbol terminates the conversation and returns to the start state.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import lengths_to_offsets, slices_by_size
from halfstar.llm.grammar import INFINITE_COST, Grammar, TransferMatrices
from halfstar.llm.words import text_bytes

# The initials of system, user and assistant, plus a placeholder for any other role.
ROLES = "sua?"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
FAULTS = (None, BLANK, DUPLICATE, TRUNCATED)
KEEP, REROLE, DELETE, INSERT = "KRDI"

FIRST_SYMBOL = ord("A")
END_SYMBOL = chr(FIRST_SYMBOL + len(ROLES) * len(FAULTS))

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

_EDIT_STEP_TYPE = pa.struct({"edit": pa.string(), "role": pa.string()})
_SYMBOLS_PER_GRAMMAR = 2**17

# (cost, exit state, steps), where each step is an (edit, new role or None) pair.
_EditPath = tuple[int, int, list[tuple[str, str | None]]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a ``truncated`` turn costs extra unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError("No cost may be negative, and inserting must not be free")


class TurnEditor:
    """Precomputes the minimum-cost edits per symbol and composes them for whole sequences."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        turns = [*product(ROLES, FAULTS), None]
        shape = (len(turns), len(STATES), len(STATES))
        min_cost = np.full(shape, INFINITE_COST)
        edit_scripts = np.full(shape, "", object)
        steps = {}
        for (symbol, turn), entry_state in product(enumerate(turns), STATES):
            for cost, exit_state, path in self._paths(entry_state, turn):
                script, cell = "".join(edit for edit, _ in path), (
                    symbol,
                    entry_state,
                    exit_state,
                )
                if (cost, script) < (min_cost[cell], edit_scripts[cell]):
                    min_cost[cell], edit_scripts[cell], steps[cell] = cost, script, path
        self.terminals = TransferMatrices(
            min_cost, edit_scripts.argsort(axis=2).argsort(axis=2)
        )
        self._steps = pa.array(
            [steps.get(cell, []) for cell in np.ndindex(shape)],
            pa.list_(_EDIT_STEP_TYPE),
        )

    def transfers(self, sequences: pa.Array) -> pa.Array:
        """Return the transfer matrix of each symbol sequence in :func:`pack_matrices` format."""
        chunks = (
            grammar.transfers.of(roots)
            for _, grammar, roots in self._grammars(sequences)
        )
        return pa.concat_arrays([pack_matrices(transfers) for transfers in chunks])

    def edits(
        self, sequences: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        """Return the ``cost`` and ``steps`` of each sequence's best path between the given states."""
        chunks = []
        for row_slice, grammar, roots in self._grammars(sequences):
            path_index = (
                roots,
                entry_states[row_slice].to_numpy(),
                exit_states[row_slice].to_numpy(),
            )
            cells = np.ravel_multi_index(
                grammar.unroll(*path_index), self.terminals.cost.shape
            )
            offsets = lengths_to_offsets(
                pc.binary_length(sequences[row_slice]).to_numpy()
            ).astype(np.int32)
            steps = pa.ListArray.from_arrays(offsets, self._steps.take(cells))
            columns = [grammar.transfers.cost[path_index], steps]
            chunks.append(pa.StructArray.from_arrays(columns, ["cost", "steps"]))
        return pa.concat_arrays(chunks)

    def _grammars(
        self, sequences: pa.Array
    ) -> Iterator[tuple[slice, Grammar, np.ndarray]]:
        for row_slice in slices_by_size(
            pc.binary_length(sequences).to_numpy(), _SYMBOLS_PER_GRAMMAR
        ):
            encoded = sequences[row_slice].dictionary_encode()
            symbols, offsets = text_bytes(encoded.dictionary)
            grammar = Grammar(self.terminals, symbols - FIRST_SYMBOL, np.diff(offsets))
            yield row_slice, grammar, grammar.roots[encoded.indices.to_numpy()]

    def _paths(
        self, state: int, turn: tuple[str, str | None] | None
    ) -> Iterator[_EditPath]:
        """Yield the candidate paths for a turn, each starting with up to two insertions.

        Further insertions would not reach any new state.
        """
        insertions = []
        for insert_cost in (0, self._costs.insert, 2 * self._costs.insert):
            if turn:
                for turn_cost, exit_state, turn_steps in self._fates(state, *turn):
                    yield insert_cost + turn_cost, exit_state, insertions + turn_steps
            elif state in (START, AFTER_ASSISTANT):
                yield insert_cost, START, insertions
            role, state = _next_expected_turn(state)
            insertions = [*insertions, (INSERT, role)]

    def _fates(
        self, state: int, role_initial: str, fault: str | None
    ) -> Iterator[_EditPath]:
        yield self._costs.delete, state, [(DELETE, None)]
        if fault in (BLANK, DUPLICATE):
            return
        truncation_cost = self._costs.truncated if fault == TRUNCATED else 0
        role, next_state = _next_expected_turn(state)
        yield truncation_cost + self._costs.rerole, next_state, [(REROLE, role)]
        if role_initial == role[0]:
            yield truncation_cost, next_state, [(KEEP, None)]
        elif role_initial == "s" and state == START:
            yield truncation_cost, AFTER_SYSTEM, [(KEEP, None)]


def pack_matrices(transfers: TransferMatrices) -> pa.ListArray:
    """Flatten each matrix into one list of its costs followed by its ranks."""
    rows = np.stack(transfers, axis=1).reshape(len(transfers.cost), -1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def build_sequence_grammar(matrices: pa.ChunkedArray) -> Grammar:
    """Build a single-sequence grammar with :func:`pack_matrices` output as its terminals."""
    values = (
        pc.list_flatten(matrices).to_numpy().reshape(len(matrices), 2, len(STATES), -1)
    )
    terminals = TransferMatrices(*values.swapaxes(0, 1))
    return Grammar(terminals, np.arange(len(matrices)), np.array([len(matrices)]))


def _next_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role (user or assistant) and the state it transitions to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
