"""Find the minimum-cost edits that make a chat role sequence valid, using dynamic programming.

A valid conversation is an optional system turn followed by one or more user/assistant turn pairs.
The automaton's state is the role of the last emitted turn, or `START`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_ROLE = ASSISTANT


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Relabelling costs the most, as it attributes text to another speaker."""

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    # Cost of assigning a role to a turn whose role is null or unknown.
    assign: int = 1


class RepairStep(NamedTuple):
    """A turn's repaired role, the empty turns inserted before it, and whether it merges into the previous turn."""

    role: str
    inserted: tuple[str, ...]
    is_merged: bool


@cache
def empty_turns(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest turns to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


def get_closing_turns(state: str) -> tuple[str, ...]:
    """Return the empty turns needed to reach a valid end of conversation from `state`."""
    return () if state == FINAL_ROLE else (*empty_turns(state, FINAL_ROLE), FINAL_ROLE)


def compute_transition_costs(
    roles: Sequence[str | None], costs: EditCosts
) -> list[list[float]]:
    """Return the minimum repair cost for each pair of entry and end `STATES` (infinity if unreachable)."""
    return [
        list(_viterbi_forward(roles, entry_state, costs)[0].values())
        for entry_state in STATES
    ]


def find_boundary_states(
    cost_matrices: Sequence[Sequence[Sequence[float]]], costs: EditCosts
) -> list[str]:
    """Return the optimal states before, between and after consecutive parts.

    `cost_matrices` holds the result of `compute_transition_costs` for each part.
    """
    totals, backpointers = [0 if state == START else math.inf for state in STATES], []
    for matrix in cost_matrices:
        path_costs = [
            [total + cost for total, cost in zip(totals, column)]
            for column in zip(*matrix)
        ]
        totals = [min(candidates) for candidates in path_costs]
        backpointers.append(
            [candidates.index(min(candidates)) for candidates in path_costs]
        )
    state_indices = [STATES.index(_best_end_state(dict(zip(STATES, totals)), costs))]
    for predecessors in reversed(backpointers):
        state_indices.append(predecessors[state_indices[-1]])
    return [STATES[i] for i in reversed(state_indices)]


def repair_roles(
    roles: Sequence[str | None],
    costs: EditCosts,
    entry_state: str = START,
    end_state: str | None = None,
) -> list[RepairStep]:
    """Return one repair step per turn along the minimum-cost path from `entry_state` to `end_state`.

    `end_state` defaults to the state with the lowest total cost, including closing turns.
    """
    totals, backpointers = _viterbi_forward(roles, entry_state, costs)
    state = end_state or _best_end_state(totals, costs)
    steps = []
    for predecessors in reversed(backpointers):
        state, step = predecessors[state]
        steps.append(step)
    return steps[::-1]


def _best_end_state(totals: dict[str, float], costs: EditCosts) -> str:
    final_costs = {
        state: cost + costs.insert * len(get_closing_turns(state))
        for state, cost in totals.items()
    }
    return min(reversed(final_costs), key=final_costs.get)


def _viterbi_forward(
    roles: Sequence[str | None], entry_state: str, costs: EditCosts
) -> tuple[dict, list[dict]]:
    """Return the minimum cost of ending in each state, and the backpointers for each turn."""
    totals = {state: 0 if state == entry_state else math.inf for state in STATES}
    backpointers = []
    for role in roles:
        next_totals = dict.fromkeys(STATES, math.inf)
        predecessors = {}
        for state, step, cost in _candidate_transitions(role, costs):
            if totals[state] + cost < next_totals[step.role]:
                next_totals[step.role], predecessors[step.role] = totals[
                    state
                ] + cost, (state, step)
        totals = next_totals
        backpointers.append(predecessors)
    return totals, backpointers


@cache
def _candidate_transitions(
    given: str | None, costs: EditCosts
) -> list[tuple[str, RepairStep, int]]:
    """List all (previous state, repair step, cost) transitions for a turn with the `given` role."""
    transitions = []
    for state in STATES:
        for role in (SYSTEM, USER, ASSISTANT):
            cost = 0 if role == given else costs.relabel if given else costs.assign
            if role == state:
                transitions.append(
                    (state, RepairStep(role, (), True), cost + costs.merge)
                )
            if (inserted := empty_turns(state, role)) is not None:
                transitions.append(
                    (
                        state,
                        RepairStep(role, inserted, False),
                        cost + costs.insert * len(inserted),
                    )
                )
    return transitions
