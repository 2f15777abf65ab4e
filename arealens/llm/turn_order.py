"""Incrementally find the minimum-cost edits that make a role sequence match ``(s?(ua)+)?``.

Dynamic programming tracks the cheapest edit script that reaches each of the pattern's four states.
Ties are broken lexicographically by edit code. The scripts themselves are not stored: each state
holds only its cost and the rank of its script, and each row emits 16 bits of backpointers from
which the optimal script is reconstructed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, KEEP, REROLE, INSERT = EDITS = "DKRI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# The role that leads into each state, and the turns needed to complete a conversation ending there.
ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
REQUIRED_CLOSING_ROLES = {
    START: (),
    AFTER_SYSTEM: ("user", "assistant"),
    AFTER_USER: ("assistant",),
    AFTER_ASSISTANT: (),
}

# Active (state, cost relative to the minimum) pairs, in lexicographic order of their edit scripts.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Per-edit costs. Keeping a row is free; each truncated row not deleted adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "Costs cannot be negative, and an insertion must cost something."
            )

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying ``edit`` to a row with the given ``fault``."""
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)


class Transition(NamedTuple):
    """State transition from ``source`` to ``target`` caused by applying ``edit`` to one row."""

    source: int
    edit: str
    target: int

    @property
    def inserted(self) -> str | None:
        """The role of the empty turn that must be inserted before the row, if any."""
        expected = _next_expected_state(self.source)
        return (
            None
            if self.edit == DELETE or self.target in (expected, AFTER_SYSTEM)
            else ROLE_BY_STATE[expected]
        )


def advance(
    costs: EditCosts, frontier: Frontier, initial: str, fault: str | None
) -> tuple[Frontier, int]:
    """Return the next frontier and the backpointers for a row whose role starts with ``initial``.

    Any state can join the path of any other with three insertions and a deletion, so states that
    exceed the minimum cost by more than that are pruned. This leaves few distinct frontiers, which
    makes caching effective.
    """
    best_by_state = {}
    for rank, (source, path_cost) in enumerate(frontier):
        for transition in _iter_transitions(source, initial, fault):
            edits = INSERT * bool(transition.inserted) + transition.edit
            cost = path_cost + sum(costs.of(edit, fault) for edit in edits)
            candidate = cost, (rank, edits), transition
            best_by_state[transition.target] = min(
                candidate, best_by_state.get(transition.target, candidate)
            )
    min_cost = min(cost for cost, _, _ in best_by_state.values())
    active = sorted(
        (script_key, transition, cost - min_cost)
        for cost, script_key, transition in best_by_state.values()
        if cost - min_cost <= 3 * costs.insert + costs.delete
    )
    backpointers = sum(
        (t.source | EDITS.index(t.edit) << 2) << 4 * t.target for _, t, _ in active
    )
    return (
        tuple((transition.target, cost) for _, transition, cost in active),
        backpointers,
    )


def best_final_state(costs: EditCosts, frontier: Frontier) -> int:
    """Return the state with the lowest total cost, including any closing turns to be inserted."""
    return min(
        frontier,
        key=lambda entry: entry[1]
        + costs.insert * len(REQUIRED_CLOSING_ROLES[entry[0]]),
    )[0]


def trace_back(backpointers: Sequence[int], state: int) -> list[Transition]:
    """Reconstruct the transitions that lead to ``state`` from ``backpointers``, in row order."""
    transitions = []
    for packed in reversed(backpointers):
        pointer = packed >> 4 * state
        transitions.append(Transition(pointer & 3, EDITS[pointer >> 2 & 3], state))
        state = pointer & 3
    return transitions[::-1]


def _next_expected_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _iter_transitions(
    source: int, initial: str, fault: str | None
) -> Iterator[Transition]:
    """Yield the valid transitions from ``source`` for one row.

    An insertion can always be deferred until just before a retained row, so it is modelled as part
    of that row's transition.
    """
    yield Transition(source, DELETE, source)
    if fault in (BLANK, DUPLICATE):
        return
    if source == START and initial == "s":
        yield Transition(source, KEEP, AFTER_SYSTEM)
    for target, role in ROLE_BY_STATE.items():
        yield Transition(source, KEEP if initial == role[0] else REROLE, target)
