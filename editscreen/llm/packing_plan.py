"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

1. Sort the large chunks, split them into groups of equal cardinality, and round each up to its group's maximum length.
2. Solve a linear program over the few rounded sizes to find how many sequences use each pattern (configuration).
3. Replace the rounded sizes with actual chunks, which recovers some capacity.
4. Pack the small chunks, and the few large ones left over from rounding down the LP solution, by best fit.

Identical sequences are handled as one group, so time and memory depend on the capacity and not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

_OPTIMALITY_GAP = 1e-3
_PIVOTS_PER_SIZE = 100


@dataclass(frozen=True)
class SequenceGroup:
    """``count`` sequences with the same layout: ``slots`` as ``(length, copies)`` pairs and ``free`` unused tokens."""

    count: int
    slots: tuple[tuple[int, int], ...]
    free: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[SequenceGroup]:
    """Build a packing plan from a length histogram. Chunks up to ``small_share`` of the capacity count as small."""
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    plan, remaining = [], Counter(histogram)
    if large:
        sizes, demand = np.array(list(apply_linear_grouping(large, groups).items())).T
        unassigned = _UnassignedPieces(large)
        solution = zip(*solve_configuration_lp(sizes, demand, capacity))
        for pattern, usage in sorted(solution, key=lambda entry: -(entry[0] @ sizes)):
            plan += unassigned.substitute(
                np.repeat(sizes, pattern).tolist(), int(usage + 1e-6), capacity
            )
    # Rounding can leave sequences at least half empty. Drop them, as best fit repacks them without extra sequences.
    plan = [group for group in plan if 2 * group.free < capacity]
    for group in plan:
        remaining.subtract(
            {length: copies * group.count for length, copies in group.slots}
        )
    return pack_best_fit_decreasing(plan, +remaining, capacity)


def apply_linear_grouping(histogram: Mapping[int, int], groups: int) -> Counter[int]:
    """Split chunks into equal-sized groups and return the histogram of lengths rounded up to each group's maximum."""
    cardinality = -(-sum(histogram.values()) // groups)
    rounded, size, free_slots = Counter(), 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            rounded[size] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return rounded


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (chunk counts per size) and fractional usage that meet demand with the fewest sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961), stopping when the dual prices prove
    that the solution is within 0.1% of the optimum. Every iteration is feasible, so reaching the pivot limit,
    which guards against cycling, never drops a chunk.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    usage = inverse @ demand
    lower_bound = sizes @ demand / capacity
    patterns = basis
    gains = np.zeros(len(sizes))
    min_gain = 0.0
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        if gains.max() <= min_gain:
            dual_prices = inverse.sum(axis=0)
            patterns = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            gains = patterns @ dual_prices - 1
            lower_bound = max(lower_bound, usage.sum() / (1 + max(gains.max(), 0)))
            min_gain = gains.max() / 10
            if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
                break
        entering = gains.argmax()
        direction = inverse @ patterns[entering]
        eligible_rows = np.flatnonzero(direction > 1e-7)
        # Break ties in the ratio test by the largest pivot to keep the inverse numerically stable.
        leaving = eligible_rows[
            ((usage[eligible_rows] + 1e-9) / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - step * direction, 0)
        basis[leaving], inverse[leaving], usage[leaving] = (
            patterns[entering],
            pivot_row,
            step,
        )
        gains -= gains[entering] * (patterns @ pivot_row)
    return basis, usage


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern that contains it. All sizes share one knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index in np.argsort(sizes):
        weight, price = sizes[index], dual_prices[index]
        while weight <= capacity and price > best_value[weight]:
            candidate_value = best_value[:-weight] + price
            improved = np.flatnonzero(candidate_value > best_value[weight:])
            best_value[improved + weight], last_added[improved + weight] = (
                candidate_value[improved],
                index,
            )
            weight, price = 2 * weight, 2 * price
    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_capacity] >= 0)):
        added = last_added[free_capacity[unfilled]]
        patterns[unfilled, added] += 1
        free_capacity[unfilled] -= sizes[added]
    return patterns


class _UnassignedPieces:
    """Tracks the large chunks that have not been assigned to a sequence yet."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = dict(histogram)
        self._lengths = sorted(histogram)

    def substitute(
        self, slot_sizes: list[int], num_sequences: int, capacity: int
    ) -> Iterator[SequenceGroup]:
        """Fill up to ``num_sequences`` sequences of one pattern with actual chunks.

        Each slot takes the longest chunk that fits. Unused capacity carries over to the next slot, so the slack
        from rounding accumulates into gaps large enough to fill.
        """
        while num_sequences:
            selected, free_capacity = Counter(), capacity - sum(slot_sizes)
            for size in slot_sizes:
                free_capacity += size
                if num_fitting := bisect_right(self._lengths, free_capacity):
                    length = self._lengths[num_fitting - 1]
                    self._take(length, 1)
                    selected[length] += 1
                    free_capacity -= length
            if not selected:
                return
            repeats = min(
                num_sequences - 1,
                *(
                    self._counts[length] // copies
                    for length, copies in selected.items()
                ),
            )
            for length, copies in selected.items():
                self._take(length, repeats * copies)
            yield SequenceGroup(1 + repeats, tuple(selected.items()), free_capacity)
            num_sequences -= 1 + repeats

    def _take(self, length: int, count: int) -> None:
        self._counts[length] -= count
        if count and not self._counts[length]:
            self._lengths.remove(length)


def pack_best_fit_decreasing(
    plan: list[SequenceGroup], remaining: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Assign each chunk, longest first, to the fullest sequence that fits it, opening a new one if none does."""
    by_free = attrgetter("free")
    plan = sorted(
        [*plan, SequenceGroup(sum(remaining.values()), (), capacity)], key=by_free
    )
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            group = plan.pop(bisect_left(plan, length, key=by_free))
            copies = min(count, group.free // length)
            filled = min(group.count, count // copies)
            insort(
                plan,
                SequenceGroup(
                    filled,
                    (*group.slots, (length, copies)),
                    group.free - copies * length,
                ),
                key=by_free,
            )
            if filled < group.count:
                insort(
                    plan,
                    SequenceGroup(group.count - filled, group.slots, group.free),
                    key=by_free,
                )
            count -= filled * copies
    return [group for group in plan if group.slots]
