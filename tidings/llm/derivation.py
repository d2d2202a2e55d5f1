"""Minimum-cost conversation repair, solved as a lightest derivation problem (Knuth, 1977).

A conversation is split into segments, each a single row or a run of rows. Between segments it is in one of four
states (``STAGES``) of the pattern ``(s?(ua)+)?``. There are two kinds of items, and one rule with two premises::

    step(i, a, j, b)      segments i to j can transition from state a to state b; these are the axioms
    reached(j, b)         the segments before j can lead to state b

    reached(i, a) and step(i, a, j, b)  give  reached(j, b)

An item's weight is ``(cost, audit)``, where ``audit`` is the edit script. The rule sums costs and concatenates audits.
It is monotone, because of two equal-cost audits for the same item, neither is a prefix of the other. It is superior,
because a step's audit is the suffix of a longer one and so is given a leading space, which sorts it before every
non-empty audit. Items are therefore popped from the agenda in order of final weight, and the search stops once the
goal is popped.
"""

from __future__ import annotations

import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

STAGES = EMPTY, OPENED, ASKED, ANSWERED = range(4)
# Maps each state to (first letter of the expected role, next state).
_EXPECTED_TRANSITIONS = {
    EMPTY: ("u", ASKED),
    OPENED: ("u", ASKED),
    ASKED: ("a", ANSWERED),
    ANSWERED: ("u", ASKED),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated row. Keeping a row otherwise costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Step(NamedTuple):
    """A state transition across one segment, with its cost and edit script."""

    source: int
    target: int
    cost: int
    audit: str


def row_steps(initial: str, fault: str, costs: EditCosts) -> list[Step]:
    """Return the allowed transitions for a row, given the first letter of its role and its fault code."""
    steps = [Step(state, state, costs.delete, DELETE) for state in STAGES]
    if fault in (BLANK, DUPLICATE):
        return steps
    penalty = costs.truncated if fault == TRUNCATED else 0
    if initial == "s":
        steps.append(Step(EMPTY, OPENED, penalty, KEEP))
    for state, (expected_role, target) in _EXPECTED_TRANSITIONS.items():
        cost, edit = (0, KEEP) if initial == expected_role else (costs.rerole, REROLE)
        steps.append(Step(state, target, cost + penalty, edit))
    return steps


def find_min_cost_steps(
    segments: Sequence[Sequence[Step]], is_complete: bool, costs: EditCosts
) -> list[Step]:
    """Merge consecutive segments into one and return its minimum-cost steps.

    For a complete conversation, the only step is the minimum-cost repair. Otherwise the start and end states are
    not yet known, so the result has the minimum-cost step for each reachable pair of states.
    """
    if is_complete:
        return [
            next(
                step
                for step in _shortest_paths(segments, EMPTY, costs)
                if step.target in (EMPTY, ANSWERED)
            )
        ]
    return [
        step for source in STAGES for step in _shortest_paths(segments, source, costs)
    ]


def _shortest_paths(
    segments: Sequence[Sequence[Step]], source: int, costs: EditCosts
) -> Iterator[Step]:
    """Yield the shortest path through all segments from ``source`` to each state, in the order they are finalised."""
    inserts = [
        Step(state, target, costs.insert, INSERT)
        for state, (_, target) in _EXPECTED_TRANSITIONS.items()
    ]
    axioms = [
        (i, i + 1, step) for i, segment in enumerate(segments) for step in segment
    ]
    axioms += [(i, i, step) for i in range(len(segments) + 1) for step in inserts]
    # Each entry holds a weight, the (segment, state) node shared by the two premises and, for steps, the destination.
    agenda = [
        (step.cost, " " + step.audit, (i, step.source), (j, step.target))
        for i, j, step in axioms
    ]
    agenda.append((0, "", (0, source), ()))
    heapq.heapify(agenda)
    push = functools.partial(heapq.heappush, agenda)

    reached: dict[tuple, tuple[int, str]] = {}
    pending_steps: dict[tuple, list[tuple[int, str, tuple]]] = defaultdict(list)
    while agenda:
        cost, audit, node, destination = heapq.heappop(agenda)
        if destination:
            pending_steps[node].append((cost, audit[1:], destination))
        elif node in reached:
            continue
        else:
            reached[node] = cost, audit
            if node[0] == len(segments):
                yield Step(source, node[1], cost, audit)
        if node in reached:
            path_cost, path_audit = reached[node]
            for step_cost, step_audit, next_node in pending_steps.pop(node, ()):
                if next_node not in reached:
                    push(
                        (path_cost + step_cost, path_audit + step_audit, next_node, ())
                    )
