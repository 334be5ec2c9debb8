"""Test conversation repair against reference implementations. All chat turns are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import conversations
from halfstar.llm.conversations import TURN_LOAD, repair_conversations
from halfstar.llm.grammar import Grammar
from halfstar.llm.turn_edits import (
    END_SYMBOL,
    FAULTS,
    FIRST_SYMBOL,
    ROLES,
    EditCosts,
    TurnEditor,
)
from tests.llm import plain
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import assert_same_rows


def make_conversation(conv_id, n_turns):
    rng = random.Random(f"{conv_id}")
    roles = ["user", "assistant", "system", "tool", "admin", "", None]
    rows = []
    for turn in range(n_turns):
        text = rng.choice(
            [f"Hi {turn}.", f"Hi {turn}? \n", f"Cut {turn}", "Same!", " \t", None]
        )
        role = rng.choice(roles) if rng.random() < 0.4 else roles[turn % 2]
        turn_number = rng.choice([turn] * 8 + [None, turn - 1])
        rows += [(conv_id, turn_number, role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


def enumerate_repairs(initials, repaired="", edit_script="", cost=0):
    """Yield the cost and edit script of each repair of fault-free turns, up to three insertions."""
    if not initials and re.fullmatch("(s?(ua)+)?", repaired):
        yield cost, edit_script
    if re.fullmatch("s?(ua)*u?", repaired):
        edits = [("K", initials[:1], 0), ("D", "", 4), ("R", "u", 3), ("R", "a", 3)]
        for edit, role, edit_cost in edits if initials else []:
            yield from enumerate_repairs(
                initials[1:], repaired + role, edit_script + edit, cost + edit_cost
            )
        for role in "ua" if edit_script.count("I") < 3 else "":
            yield from enumerate_repairs(
                initials, repaired + role, edit_script + "I", cost + 3
            )


def test_all_short_conversations_get_min_cost_repair():
    cases = ["".join(roles) for n in range(5) for roles in product(ROLES, repeat=n)]
    role_to_symbol = {
        ord(role): FIRST_SYMBOL + n * len(FAULTS) for n, role in enumerate(ROLES)
    }
    sequences = pa.array(
        [case.translate(role_to_symbol) + END_SYMBOL for case in cases]
    )
    boundary_states = pa.array([0] * len(cases))
    for case, actual in zip(
        cases,
        TurnEditor(EditCosts()).edits(sequences, boundary_states, boundary_states),
        strict=True,
    ):
        edit_script = "".join(
            step["edit"] for steps in actual["steps"].as_py() for step in steps
        )
        assert (actual["cost"].as_py(), edit_script) == min(enumerate_repairs(case))


def test_grammar_rules_are_shared_across_conversations():
    user, assistant = (ROLES.index(role) * len(FAULTS) for role in "ua")
    lengths = np.array([4096, 2048, 4096, 1024])
    symbols = np.resize([user, assistant], lengths.sum())
    grammar = Grammar(TurnEditor(EditCosts()).terminals, symbols, lengths)
    assert len(grammar.parts) - grammar.n_terminals == 12
    terminals, *_ = grammar.unroll(grammar.roots, np.full(4, 0), np.full(4, 3))
    assert terminals.tolist() == symbols.tolist()


def test_repairs_example_conversation(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("assistant", " "),
    ]
    turns += [
        ("tool", "Hello."),
        ("user", "Bye."),
        ("assistant", "Good"),
        ("user", "Thanks."),
    ]
    rows = [(1, 2 * n, *turn) for n, turn in enumerate(turns)]
    repair = repair_conversations(table(spark, "conversations", rows))
    assert tuple(repair.report().first())[:-1] == (1, 7, 1, 1, 1, 3, 17, "KKDDRKKKI")
    repaired = (
        repair.turns()
        .orderBy("segment", "step")
        .select("turn", "role", "text")
        .collect()
    )
    assert list(map(tuple, repaired)) == [
        (0, "system", "Be brief."),
        (2, "user", "Hi!"),
        (8, "assistant", "Hello."),
        (10, "user", "Bye."),
        (12, "assistant", "Good"),
        (14, "user", "Thanks."),
        (None, "assistant", ""),
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, truncated=0)])
def test_edge_case_repairs_match_reference(spark, costs):
    rows = [
        row
        for n in [None, *range(300)]
        for row in make_conversation(n, 1 + (n or 9) % 40)
    ]
    rows += [(-1, None, None, None), (-2, 5, "user", "long " * 200_000)]
    repair = repair_conversations(
        add_conflicting_columns(table(spark, "conversations", rows)), costs
    )
    assert_same_rows(repair.report(), plain.reference_repair_report(rows, costs))


def test_segmenting_long_conversations_does_not_change_repairs(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(conversations, "FAN_IN_BITS", 7)
    rows = (
        make_conversation(1, 900)
        + make_conversation(None, 200)
        + make_conversation(2, 5)
        + [(3, 0, "user", "Again.")] * 300
    )
    input_df = table(spark, "conversations", rows)
    repair = repair_conversations(input_df, segment_load=16 * TURN_LOAD)
    assert repair.whole.count() == 1 and repair.long.count() > 80
    assert_same_rows(repair.report(), plain.reference_repair_report(rows))
    segmented_steps, unsegmented_steps = (
        result.steps()
        .orderBy("conv_id", "segment", "step")
        .drop("segment", "step")
        .collect()
        for result in (repair, repair_conversations(input_df))
    )
    assert segmented_steps == unsegmented_steps


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(table(spark, "conversations", []))
    assert repair.report().count() == repair.turns().count() == 0
