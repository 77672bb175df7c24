"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so runtime depends on the capacity and not on the number of items. A pattern
specifies how many items of each size are packed into one bin.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly `demand[i]` items of size `sizes[i]`.

    `sizes` must be distinct, ascending and between 1 and `capacity`.
    """
    if not len(sizes):
        return []
    patterns, amounts = solve_relaxation(sizes, demand, capacity)
    bin_counts = np.floor(amounts).astype(np.int64)
    plan, remaining = [], demand.copy()
    rounded_down = [(i, bin_counts[i]) for i in np.flatnonzero(bin_counts > 0)]
    rounded_up = [
        (i, 1)
        for i in np.argsort(bin_counts - amounts)
        if amounts[i] - bin_counts[i] >= 0.5
    ]
    for i, target_count in rounded_down + rounded_up:
        pattern = patterns[i]
        if count := int(
            min(target_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, count))
            remaining -= pattern * count
    return plan + _first_fit_decreasing(sizes, remaining, capacity)


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    max_pricings: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the number of bins in the LP relaxation. Return patterns, one per row, and their fractional bin counts.

    Uses the revised simplex method. The dual prices define a knapsack subproblem whose best patterns enter the basis.
    Stops within `gap` of a lower bound, or after `max_pricings` pricing rounds; every intermediate basis is feasible.
    """
    patterns, amounts = _greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    prices = basis_inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(max_pricings):
        candidates = _solve_knapsack_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, amounts.sum() / (candidates @ prices).max())
        if amounts.sum() <= lower_bound * (1 + gap):
            break
        for _ in range(len(sizes) // 4 + 1):
            entering = candidates[(candidates @ prices).argmax()]
            gain = entering @ prices - 1
            if gain < _TOLERANCE:
                break
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (
                    (amounts[eligible_rows] + _TOLERANCE) / direction[eligible_rows]
                ).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = amounts[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            amounts = np.maximum(amounts - direction * step_size, 0)
            prices -= gain * pivot_row
            patterns[leaving], basis_inverse[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
    return patterns, amounts


def _solve_knapsack_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        candidate_values = (
            best_value[space - sizes[: num_fitting[space]]]
            + prices[: num_fitting[space]]
        )
        best_item = candidate_values.argmax()
        if candidate_values[best_item] > 0:
            best_value[space], last_item[space] = candidate_values[best_item], best_item
    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return patterns


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis. Each pattern exhausts the demand for one size, so the basis is triangular."""
    patterns, amounts, remaining, available = (
        [],
        [],
        demand.astype(float),
        np.full(len(sizes), capacity),
    )
    while available.any():
        pattern = _fill_largest_first(sizes, available, capacity)
        exhausted_idx = min(
            np.flatnonzero(pattern), key=lambda i: remaining[i] / pattern[i]
        )
        patterns.append(pattern)
        amounts.append(remaining[exhausted_idx] / pattern[exhausted_idx])
        remaining, available[exhausted_idx] = (
            np.maximum(remaining - pattern * amounts[-1], 0),
            0,
        )
    return np.array(patterns), np.array(amounts)


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Pack the residual demand after rounding, which is less than one bin per size."""
    plan, remaining = [], demand.copy()
    while remaining.any():
        plan.append((_fill_largest_first(sizes, remaining, capacity), 1))
        remaining -= plan[-1][0]
    return plan


def _fill_largest_first(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((available > pattern) & (sizes <= free_space))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_space // sizes[largest])
        free_space -= pattern[largest] * sizes[largest]
    return pattern
