"""Bin packing with few distinct item sizes, using the configuration LP of Gilmore and Gomory (1961).

A configuration gives the number of items of each size in a bin. The linear program (LP) minimises the number of
bins needed to cover demand and has one constraint per size. It is solved by the simplex method with column
generation, using a knapsack as the pricing subproblem.
"""

import numpy as np

TOLERANCE = 1e-9
MAX_PIVOTS_PER_SIZE = 30


def solve_bin_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, bin count) pairs. Rounding leaves less than one bin of residual demand per size."""
    configurations, lp_solution = _solve_relaxation(sizes, demands, capacity)
    residual_demand = demands.copy()
    bin_counts = np.zeros(len(sizes), np.int64)
    floor_counts = np.floor(lp_solution + TOLERANCE)
    rounding_order = np.argsort(floor_counts - lp_solution, kind="stable")
    for target_counts in (floor_counts, np.ceil(lp_solution - TOLERANCE)):
        for index in rounding_order:
            configuration = configurations[index]
            max_bins = (
                residual_demand[configuration > 0] // configuration[configuration > 0]
            ).min()
            bins_to_add = max(
                min(int(target_counts[index]) - bin_counts[index], max_bins), 0
            )
            bin_counts[index] += bins_to_add
            residual_demand -= bins_to_add * configuration
    return [
        (configurations[index], int(bin_counts[index]))
        for index in np.flatnonzero(bin_counts)
    ]


def _solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, starting from a basis of single-size configurations.

    Every iteration is feasible, so the pivot limit only guards against cycling.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ demands
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
        blocking = np.flatnonzero(direction > TOLERANCE)
        leaving = blocking[np.argmin(solution[blocking] / direction[blocking])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return basis, solution


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack by dynamic programming, adding one item per iteration.

    `best_value[c]` is the maximum total value that fits in capacity `c`.
    """
    size_order = np.argsort(sizes)
    running_max = np.maximum.accumulate(np.maximum(values[size_order], 0))
    nondominated = size_order[np.diff(running_max, prepend=0) > TOLERANCE]
    min_size = sizes[nondominated[0]]
    best_value = np.zeros(2 * capacity + 1)
    for _ in range(capacity // min_size - 1):
        loads = np.flatnonzero(
            np.diff(best_value[: capacity - 2 * min_size + 1], prepend=-1)
        )
        new_loads = np.add.outer(loads, sizes[nondominated])
        new_values = np.add.outer(best_value[loads], values[nondominated])
        np.maximum.at(best_value, new_loads.ravel(), new_values.ravel())
        best_value = np.maximum.accumulate(best_value)
    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while remaining_capacity >= min_size:
        feasible_items = nondominated[sizes[nondominated] <= remaining_capacity]
        best_item = feasible_items[
            np.argmax(
                values[feasible_items]
                + best_value[remaining_capacity - sizes[feasible_items]]
            )
        ]
        configuration[best_item] += 1
        remaining_capacity -= sizes[best_item]
    return configuration
