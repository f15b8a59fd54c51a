"""Solve the cutting-stock problem on a length histogram using column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each length are packed into one sequence. Runtime depends on the number of
distinct lengths and on the capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# The lengths of the pieces in one sequence, in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-9


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each of the ascending ``lengths``, return the highest-value pattern that contains it, as a row of counts.

    A single unbounded knapsack, solved by dynamic programming, gives the best packing for every remaining capacity.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size, n_fitting in enumerate(
        lengths.searchsorted(np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidate_values = (
                best_value[size - lengths[:n_fitting]] + prices[:n_fitting]
            )
            if candidate_values[best_item := candidate_values.argmax()] > 0:
                best_value[size], last_item[size] = (
                    candidate_values[best_item],
                    best_item,
                )
    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[active_rows]]
        patterns[active_rows, added_items] += 1
        free_space[active_rows] -= lengths[added_items]
    return patterns


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build initial patterns and their usage counts with first-fit decreasing.

    Each pattern exhausts the demand for one length, so together they form a basis.
    """
    patterns = np.zeros((len(lengths), len(lengths)))
    usage = np.zeros(len(lengths))
    remaining = demand.copy()
    active_items = np.arange(len(lengths))
    for i, pattern in enumerate(patterns):
        free_space = capacity
        while n_fitting := lengths[active_items].searchsorted(free_space, "right"):
            longest_item = active_items[n_fitting - 1]
            pattern[longest_item], free_space = divmod(
                free_space, lengths[longest_item]
            )
        packed_items = np.flatnonzero(pattern)
        limiting_item = packed_items[
            (remaining[packed_items] / pattern[packed_items]).argmin()
        ]
        usage[i] = remaining[limiting_item] / pattern[limiting_item]
        remaining = np.maximum(remaining - usage[i] * pattern, 0)
        active_items = active_items[active_items != limiting_item]
    return patterns, usage


def solve_lp_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-5,
    max_columns: int = 3000,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional usage counts that meet the demand with the fewest sequences.

    Uses the revised simplex method. The dual prices of the basis are passed to the knapsack pricing subproblem, and
    patterns with negative reduced cost (value above 1) enter the basis. Stops when the relative gap to the lower bound
    is within ``gap``, or after ``max_columns`` columns have entered. Every intermediate basis meets the full demand.
    """
    # Randomly perturb the demand upward to break degenerate ties, which could make the simplex method cycle.
    demand = demand * (1 + 1e-8 * np.random.default_rng(0).uniform(1, 2, len(demand)))
    patterns, usage = _build_initial_basis(lengths, demand, capacity)
    basis_inv = np.linalg.inv(patterns.T)
    lower_bound = lengths @ demand / capacity
    prices = basis_inv.sum(axis=0)
    candidates = patterns[:1]
    entry_threshold = np.inf
    for _ in range(max_columns):
        if (values := candidates @ prices).max() < entry_threshold:
            candidates = find_best_patterns(lengths, prices, capacity)
            values = candidates @ prices
            lower_bound = max(lower_bound, prices @ demand / values.max())
            entry_threshold = (1 + values.max()) / 2
            if usage.sum() <= lower_bound * (1 + gap) + _EPSILON:
                break
        entering = candidates[values.argmax()]
        candidates = candidates[values >= entry_threshold]
        direction = basis_inv[:, entering > 0] @ entering[entering > 0]
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            (usage[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        prices = prices - (values.max() - 1) * pivot_row
        usage = np.maximum(usage - step * direction, 0)
        basis_inv[leaving], usage[leaving], patterns[leaving] = (
            pivot_row,
            step,
            entering,
        )
    return patterns.astype(np.int64), usage


def plan_patterns(histogram: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences per pattern such that every piece in the histogram is packed exactly once.

    The LP usage counts are rounded down, then those with the largest fractional parts are rounded up while enough
    pieces remain. The few leftover pieces are packed with best-fit decreasing.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    lengths, remaining = np.array(sorted(histogram.items())).T
    patterns, usage = solve_lp_relaxation(lengths, remaining, capacity)
    rounding_order = np.argsort(-(usage % 1), kind="stable")
    for target_counts in (np.floor(usage), usage % 1 >= 0.5):
        for i in rounding_order:
            pattern = patterns[i]
            if count := int(
                min(
                    target_counts[i],
                    (remaining[pattern > 0] // pattern[pattern > 0]).min(),
                )
            ):
                plan[tuple(np.repeat(lengths, pattern)[::-1].tolist())] += count
                remaining = remaining - count * pattern

    sequences, free_space = [], np.empty(0, np.int64)
    for length in np.repeat(lengths, remaining)[::-1].tolist():
        if not (free_space >= length).any():
            sequences.append([])
            free_space = np.append(free_space, capacity)
        best_fit = np.where(free_space >= length, free_space, capacity + 1).argmin()
        sequences[best_fit].append(length)
        free_space[best_fit] -= length
    plan.update(map(tuple, sequences))
    return plan
