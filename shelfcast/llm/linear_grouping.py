"""Bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large lengths, split them into groups of equal cardinality, and round each up to its group's maximum.
2. Pack the few rounded sizes by solving the configuration linear program.
3. Substitute the actual pieces into the slots, reclaiming the space added by rounding.
4. Place the small pieces and any leftover large ones using best-fit decreasing.

Sequences with identical layouts are run-length encoded, so time and memory scale with capacity, not corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from shelfcast.llm.configurations import solve_bin_configurations

LARGE_PIECE_RATIOS = (1 / 3, 1 / 4, 1 / 6)
WASTE_TOLERANCE = 0.0005
SIZE_GROUPS = 256


class Placement(NamedTuple):
    """Assignment of `count` equal-length pieces to consecutive sequences, `per_sequence` each, starting at `offset`.

    Pieces are numbered from 0 in descending order of length.
    """

    length: int
    first_piece: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def tightest_plan(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Try decreasing large-piece thresholds and return the plan with the fewest sequences.

    Stops early once a plan is within `WASTE_TOLERANCE` of the lower bound given by the total length.
    """

    def count_sequences(plan: list[Placement]) -> int:
        return max(
            (rule.first_sequence + rule.count // rule.per_sequence for rule in plan),
            default=0,
        )

    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = []
    for large_share in LARGE_PIECE_RATIOS:
        plans.append(plan_packing(histogram, capacity, large_share))
        if count_sequences(plans[-1]) <= lower_bound * (1 + WASTE_TOLERANCE):
            break
    return min(plans, key=count_sequences)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    large_share: float,
    size_groups: int = SIZE_GROUPS,
) -> list[Placement]:
    """Build a plan that places every piece exactly once.

    A piece is large if its length is strictly between `large_share * capacity` and `capacity`.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    packing = _Packing(histogram, capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    if groups := round_up_in_groups(large_counts, size_groups):
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in members) for members in groups.values()]
        )
        for configuration, n_sequences in solve_bin_configurations(
            sizes, demands, capacity
        ):
            slots = [groups[size] for size in np.repeat(sizes, configuration).tolist()]
            packing.substitute(slots, n_sequences)
    for length in sorted(histogram, reverse=True):
        packing.best_fit(length)
    return packing.placements


def round_up_in_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded-up size to its original (length, count) pairs, longest first."""
    group_size = -(-sum(histogram.values()) // n_groups)
    groups = defaultdict(deque)
    rounded_length = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_length, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups[rounded_length].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


class _Packing:
    """Bin packing state. Stores open sequences as runs (first sequence, sequence count), indexed by free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._unplaced = dict(histogram)
        lengths = sorted(histogram, reverse=True)
        self._end_of_length = dict(
            zip(lengths, np.cumsum([histogram[length] for length in lengths]).tolist())
        )
        self._n_sequences = 0
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._rooms: list[int] = []

    def substitute(self, slots: list[deque[tuple[int, int]]], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with the next pieces from its size group."""
        runs = deque([(self._open_new(n_sequences), n_sequences, self._capacity)])
        for members in slots:
            filled_runs = deque()
            while runs:
                (first_sequence, n_needed, free_space), (length, n_available) = (
                    runs.popleft(),
                    members.popleft(),
                )
                n_used = min(n_needed, n_available)
                self._place(length, first_sequence, n_used, 1, free_space)
                filled_runs.append((first_sequence, n_used, free_space - length))
                if n_needed > n_used:
                    runs.appendleft(
                        (first_sequence + n_used, n_needed - n_used, free_space)
                    )
                if n_available > n_used:
                    members.appendleft((length, n_available - n_used))
            runs = filled_runs
        for run in runs:
            self._shelve(*run)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of one length using best fit.

        Pieces are placed in bulk, since the best-fitting sequence remains the best until no further piece fits.
        """
        while self._unplaced[length]:
            index = bisect_left(self._rooms, length)
            free_space = (
                self._rooms[index] if index < len(self._rooms) else self._capacity
            )
            per_sequence = min(free_space // length, self._unplaced[length])
            n_needed = self._unplaced[length] // per_sequence
            first_sequence, n_available = (
                self._take_run(index)
                if index < len(self._rooms)
                else (self._open_new(n_needed), n_needed)
            )
            n_used = min(n_needed, n_available)
            self._place(length, first_sequence, n_used, per_sequence, free_space)
            self._shelve(first_sequence, n_used, free_space - per_sequence * length)
            self._shelve(first_sequence + n_used, n_available - n_used, free_space)

    def _place(
        self,
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        free_space: int,
    ) -> None:
        first_piece = self._end_of_length[length] - self._unplaced[length]
        count = n_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                first_piece,
                count,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._unplaced[length] -= count

    def _open_new(self, n_sequences: int) -> int:
        self._n_sequences += n_sequences
        return self._n_sequences - n_sequences

    def _take_run(self, index: int) -> tuple[int, int]:
        runs = self._runs[self._rooms[index]]
        if len(runs) == 1:
            del self._rooms[index]
        return runs.pop()

    def _shelve(self, first_sequence: int, n_sequences: int, free_space: int) -> None:
        if n_sequences and free_space:
            if not self._runs[free_space]:
                insort(self._rooms, free_space)
            self._runs[free_space].append((first_sequence, n_sequences))
