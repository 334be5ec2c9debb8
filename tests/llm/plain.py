"""Brute-force reference implementations of the spelling and conversation operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

from halfstar.llm.spelling import SpellingConfig
from halfstar.llm.turn_edits import EditCosts

# Maps the previous role's initial ("" at the start) to the initials that may follow it.
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def variants(
    occurrences: Iterable[str], config: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    """Compute the expected ``group_spelling_variants`` rows by trying every edit of every word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= config.min_length and n >= config.min_count
    }
    alphabet = {"", *"".join(counts)}
    corrections = {}
    neighbour_counts = {}
    for word, n in counts.items():
        edits = (
            word[:i] + letter + word[i + n_deleted :]
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
            for letter in alphabet
        )
        neighbours = {other for other in edits if other in counts and other != word}
        best = min(neighbours, key=lambda other: (-counts[other], other), default=None)
        neighbour_counts[word] = len(neighbours)
        corrections[word] = (
            best if neighbours and counts[best] >= config.dominance * n else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            neighbour_counts[word],
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def reference_repair_report(
    rows: Sequence[Sequence], costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Compute the expected ``Repair.report`` rows by dynamic programming over the last role."""
    turns_by_id = {}
    for conv_id, *turn in rows:
        turns_by_id.setdefault(conv_id, []).append(turn)
    return [
        (conv_id, *_build_report_row(turns, costs))
        for conv_id, turns in turns_by_id.items()
    ]


def _build_report_row(turns: list[list], costs: EditCosts) -> tuple:
    turns = sorted(
        turns, key=lambda turn: [(value is not None, value) for value in turn]
    )
    turn_numbers = {turn[0] for turn in turns} - {None}
    seen = set()
    faults = []
    for _, role, text in turns:
        last_char = re.sub(r"[\x20\x09-\x0D]", "", text or "")[-1:]
        fault = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in ".!?" else "truncated"
        )
        faults.append(fault if last_char else "blank")
        seen.add((role, text))
    initials = [(role or "?")[0] for _, role, _ in turns]
    cost, edit_script, lines = _find_min_cost_repair(turns, faults, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _find_min_cost_repair(
    turns: list[list], faults: list[str | None], costs: EditCosts
) -> tuple:
    def extend_paths(paths, edit, edit_cost, roles, text):
        return [
            (role[0], cost + edit_cost, edit_script + edit, (*lines, f"{role}:{text}"))
            for last_role, cost, edit_script, lines in paths
            for role in roles
            if role and role[0] in _ALLOWED_NEXT_ROLES[last_role]
        ]

    def with_insertions(paths, max_insertions=3):
        extended = extend_paths(paths, "I", costs.insert, ("user", "assistant"), "")
        return (
            paths + with_insertions(extended, max_insertions - 1)
            if max_insertions
            else paths
        )

    paths = [("", 0, "", ())]
    for (_, role, text), fault in zip(turns, faults, strict=True):
        prefixes = with_insertions(paths)
        paths = [
            (last_role, cost + costs.delete, f"{edit_script}D", lines)
            for last_role, cost, edit_script, lines in prefixes
        ]
        if fault in (None, "truncated"):
            penalty = costs.truncated if fault else 0
            paths += extend_paths(prefixes, "K", penalty, [role], text)
            paths += extend_paths(
                prefixes, "R", penalty + costs.rerole, ("user", "assistant"), text
            )
        paths = list({path[0]: path for path in sorted(paths, reverse=True)}.values())
    return min(path[1:] for path in with_insertions(paths) if path[0] in ("", "a"))
