"""Find the minimum-cost edits that give a sequence of turns a valid role order, as a shortest-path problem.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. The graph's
nodes are (row, grammar state) pairs, and each edge is up to two insertions followed by one edit of a row.

A path's weight is packed into a single integer. The high bits hold the cost, and the low bits hold the audit string
(the sequence of edit codes) with one octal digit per edit, left-aligned and zero-padded. The smallest integer is thus
the cheapest path, with ties broken lexicographically by audit string, so ``min`` is the only comparison needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

# Each state is named after the role of the most recent turn. FINISHED marks the end of the conversation.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = len(STATES)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

_ROLE_INITIAL_TO_STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_EDIT_CODES = DELETE, INSERT, KEEP, REROLE = "DIKR"
_TO_DIGITS = str.maketrans(_EDIT_CODES, "1234")
_TO_LETTERS = str.maketrans("1234", _EDIT_CODES, "0")
_DIGIT_BITS = 3
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


class EditCosts(NamedTuple):
    """Positive integer costs for each edit type. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class RowKind(NamedTuple):
    """The row attributes that determine which edits are chosen."""

    initial: str
    must_go: bool
    truncated: bool


class _Edge(NamedTuple):
    target: int
    cost: int
    digits: int
    digit_bits: int

    @classmethod
    def of(cls, target: int, cost: int, edits: str) -> _Edge:
        return cls(
            target,
            cost,
            int(f"0{edits}".translate(_TO_DIGITS), 8),
            _DIGIT_BITS * len(edits),
        )


def next_expected_role(state: int) -> int:
    """Return the role to assign when inserting a row or changing its role in ``state``."""
    return ASSISTANT if state == USER else USER


def next_state(state: int, edit: str, role_initial: str) -> int:
    """Return the state after applying ``edit``. ``role_initial`` is only used for ``KEEP``."""
    if edit == KEEP:
        return _ROLE_INITIAL_TO_STATE[role_initial]
    return state if edit == DELETE else next_expected_role(state)


def _insertions(state: int, costs: EditCosts) -> Iterator[tuple[int, int, str]]:
    for count in range(_MAX_INSERTS + 1):
        yield state, count * costs.insert, count * INSERT
        state = next_expected_role(state)


@cache
def _closing_edges(source: int, costs: EditCosts) -> list[_Edge]:
    valid_endings = (
        insertion
        for insertion in _insertions(source, costs)
        if insertion[0] in (START, ASSISTANT)
    )
    return [_Edge.of(FINISHED, cost, edits) for _, cost, edits in valid_endings]


@lru_cache(4096)
def _row_edges(source: int, row: RowKind, costs: EditCosts) -> list[_Edge]:
    edges = []
    truncation_penalty = row.truncated * costs.truncated
    for state, insert_cost, inserts in _insertions(source, costs):
        allowed_edits = {DELETE: costs.delete}
        if not row.must_go:
            allowed_edits[REROLE] = costs.rerole + truncation_penalty
            row_role = _ROLE_INITIAL_TO_STATE.get(row.initial)
            if row_role == next_expected_role(state) or (state, row_role) == (
                START,
                SYSTEM,
            ):
                allowed_edits[KEEP] = truncation_penalty
        for edit, edit_cost in allowed_edits.items():
            edges.append(
                _Edge.of(
                    next_state(state, edit, row.initial),
                    insert_cost + edit_cost,
                    inserts + edit,
                )
            )
    return edges


class BestPaths(NamedTuple):
    """The shortest-path weight from each state that has a path, and the number of bits holding the audit string."""

    weights: dict[int, int]
    audit_bits: int

    def cost(self, state: int) -> int:
        """Return the cost of the path from ``state``."""
        return self.weights[state] >> self.audit_bits

    def audit_digits(self, state: int) -> int:
        """Return the encoded audit string (the low bits of the weight) of the path from ``state``."""
        return self.weights[state] & (1 << self.audit_bits) - 1

    def audit(self, state: int) -> str:
        """Return the audit string of the path from ``state``, with one letter per edit."""
        return f"{self.audit_digits(state):o}".translate(_TO_LETTERS)

    def extended(self, edges: Sequence[Sequence[_Edge]]) -> BestPaths:
        """Return the shortest paths after prepending one edge per state, shifting the existing edit codes right."""

        def compute_weight(edge: _Edge) -> int:
            audit = (
                edge.digits << self.audit_bits | self.audit_digits(edge.target)
            ) >> edge.digit_bits
            return (edge.cost + self.cost(edge.target)) << self.audit_bits | audit

        candidates = {
            state: [
                compute_weight(edge)
                for edge in edges[state]
                if edge.target in self.weights
            ]
            for state in STATES
        }
        return BestPaths(
            {state: min(weights) for state, weights in candidates.items() if weights},
            self.audit_bits,
        )


@lru_cache(4096)
def cheapest_paths(rows: tuple[RowKind, ...], end: int, costs: EditCosts) -> BestPaths:
    """Return the shortest path through ``rows`` from each state to ``end``, which may be ``FINISHED``."""
    paths = BestPaths({end: 0}, _DIGIT_BITS * (_MAX_INSERTS + 1) * (len(rows) + 1))
    if end == FINISHED:
        paths = paths.extended([_closing_edges(state, costs) for state in STATES])
    for row in reversed(rows):
        paths = paths.extended([_row_edges(state, row, costs) for state in STATES])
    return paths


def compute_transition_weights(
    rows: tuple[RowKind, ...], costs: EditCosts
) -> list[list[int | None]]:
    """Summarize a chunk of rows as a matrix of compact weights by start and end state, with ``None`` if unreachable.

    Audit strings for the same rows that end in different states are never prefixes of each other. Later rows therefore
    depend only on their sort order, so each one is compressed to a single digit holding its rank.
    """
    paths_by_end = [cheapest_paths(rows, end, costs) for end in (*STATES, FINISHED)]

    def compute_weights_from(state: int) -> list[int | None]:
        audits = sorted(
            paths.audit_digits(state)
            for paths in paths_by_end
            if state in paths.weights
        )
        weights: list[int | None] = [None] * len(paths_by_end)
        for end, paths in enumerate(paths_by_end):
            if state in paths.weights:
                weights[end] = paths.cost(state) << _DIGIT_BITS | audits.index(
                    paths.audit_digits(state)
                )
        return weights

    return [compute_weights_from(state) for state in STATES]


def decode_boundary_states(
    transition_matrices: Sequence[Sequence[Sequence[int | None]]],
) -> list[int]:
    """Return the shortest path's states at chunk boundaries, given ``compute_transition_weights`` for each chunk."""
    remaining_costs, successors = {FINISHED: 0}, []
    for matrix in reversed(transition_matrices):
        best = {}
        for state in STATES:
            reachable_ends = (
                end for end in remaining_costs if matrix[state][end] is not None
            )
            best[state] = min(
                (matrix[state][end] + (remaining_costs[end] << _DIGIT_BITS), end)
                for end in reachable_ends
            )
        remaining_costs = {
            state: weight >> _DIGIT_BITS for state, (weight, _) in best.items()
        }
        successors.append(bytes(end for _, end in best.values()))
    states = [START]
    for end_states in reversed(successors):
        states.append(end_states[states[-1]])
    return states
