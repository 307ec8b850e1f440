"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

A pattern is a multiset of lengths that fit into one sequence. The configuration linear program minimises
the fractional number of patterns needed to cover the histogram (Gilmore and Gomory, 1961). It is solved with
multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, a knapsack table finds
the highest-priced patterns, a small amount of each is added to the solution, and the prices of the covered
lengths decay by a factor. The fractional solution is then rounded, and leftover pieces are placed by best fit.

Running time depends on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# (length, copies per sequence) pairs, in descending order of length.
Pattern = tuple[tuple[int, int], ...]

# Each pass covers the histogram once, warm-starting from the previous pass's prices with a lower learning
# rate. A single update covers at most STEP_SIZE of any length's demand.
LEARNING_RATES = (3.0, 1.5, 0.7, 0.3, 0.1)
STEP_SIZE = 0.25

# Fractional parts at or above the threshold round up. Each threshold is tried and the best plan is kept.
ROUNDING_THRESHOLDS = (1.0, 0.75, 0.5, 0.25)


def plan_sequences(demand: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that hold exactly ``demand[n]`` pieces of each length n.

    The capacity is the last index of ``demand``. The plan is deterministic for a given histogram.
    """
    amounts = solve_relaxation(demand)
    plans = (
        _round_solution(amounts, demand, threshold) for threshold in ROUNDING_THRESHOLDS
    )
    return sorted(min(plans, key=Counter.total).items(), reverse=True)


def solve_relaxation(demand: np.ndarray) -> Counter[Pattern]:
    """Return fractional pattern amounts that cover the demand with a near-minimal total."""
    prices = np.arange(len(demand)) / (len(demand) - 1)
    solutions = []
    for learning_rate in LEARNING_RATES:
        amounts, prices = _run_multiplicative_weights(demand, prices, learning_rate)
        solutions.append(amounts)
    return min(solutions, key=Counter.total)


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """For each capacity, return the best total price and the length of one piece in that solution (0 if none)."""
    best_values = np.zeros(len(prices))
    chosen_lengths = [0] * len(prices)
    reversed_prices = np.where(prices > 0, prices, -np.inf)[::-1].copy()
    for capacity in range(1, len(prices)):
        totals = reversed_prices[-capacity - 1 : -1] + best_values[:capacity]
        if totals[remaining := int(totals.argmax())] > 0:
            best_values[capacity], chosen_lengths[capacity] = (
                totals[remaining],
                capacity - remaining,
            )
    return best_values, chosen_lengths


def _highest_priced_patterns(prices: np.ndarray, slack: float) -> Iterator[Pattern]:
    """Yield the best pattern containing each length, if its current price is within ``slack`` of the optimum."""
    best_values, chosen_lengths = solve_knapsack(prices)
    pattern_values = np.where(prices > 0, prices + best_values[::-1], 0)
    min_value = best_values[-1] * (1 - slack)
    for length in np.argsort(-pattern_values, kind="stable")[
        : np.count_nonzero(pattern_values >= min_value)
    ].tolist():
        lengths = [length]
        free_space = len(prices) - 1 - length
        while chosen_lengths[free_space]:
            lengths.append(chosen_lengths[free_space])
            free_space -= chosen_lengths[free_space]
        if prices[lengths].sum() >= min_value:
            yield tuple(sorted(Counter(lengths).items(), reverse=True))


def _run_multiplicative_weights(
    demand: np.ndarray, initial_prices: np.ndarray, learning_rate: float
) -> tuple[Counter[Pattern], np.ndarray]:
    """Run one pass of multiplicative weights and return the pattern amounts and the averaged prices."""
    amounts: Counter[Pattern] = Counter()
    prices = np.where(demand > 0, initial_prices, 0.0)
    coverage = np.zeros(len(demand))
    weighted_coverage = np.zeros(len(demand))
    while prices.any():
        amount_added = 0.0
        for pattern in _highest_priced_patterns(
            prices, slack=learning_rate * STEP_SIZE / 4
        ):
            needed = [(length, copies) for length, copies in pattern if prices[length]]
            amount = min(
                min(STEP_SIZE, 1 - coverage[size]) * demand[size] / copies
                for size, copies in needed
            )
            amounts[pattern] += amount
            amount_added += amount
            for length, copies in needed:
                coverage[length] += amount * copies / demand[length]
                still_needed = coverage[length] < 1 - 1e-9
                prices[length] = (
                    initial_prices[length] * np.exp(-learning_rate * coverage[length])
                    if still_needed
                    else 0
                )
        weighted_coverage += amount_added * coverage
    return amounts, initial_prices * np.exp(
        -learning_rate * weighted_coverage / max(amounts.total(), 1e-9)
    )


def _round_solution(
    amounts: Counter[Pattern], demand: np.ndarray, threshold: float
) -> Counter[Pattern]:
    """Round pattern amounts to integers, capped by the remaining demand, then place the rest by best fit."""
    remaining = demand.tolist()
    by_free_space: list[Counter[Pattern]] = [Counter() for _ in remaining]
    for pattern, amount in amounts.most_common():
        rounded = int(amount + 1 - threshold + 1e-6)
        if count := min(
            rounded, *(remaining[length] // copies for length, copies in pattern)
        ):
            by_free_space[
                len(remaining) - 1 - sum(length * copies for length, copies in pattern)
            ][pattern] += count
            for length, copies in pattern:
                remaining[length] -= count * copies
    for length in reversed(range(1, len(remaining))):
        _place_best_fit(by_free_space, length, remaining[length])
    return Counter(
        {
            pattern: count
            for patterns in by_free_space
            for pattern, count in patterns.items()
        }
    )


def _place_best_fit(
    by_free_space: list[Counter[Pattern]], length: int, n_pieces: int
) -> None:
    """Place pieces of one length in the fullest sequences they fit, updating identical sequences in bulk."""
    capacity = len(by_free_space) - 1
    while n_pieces:
        free_space = next(
            (space for space in range(length, capacity) if by_free_space[space]),
            capacity,
        )
        pattern, available = (
            by_free_space[free_space].popitem()
            if free_space < capacity
            else ((), n_pieces)
        )
        copies = min(free_space // length, n_pieces)
        count = min(available, n_pieces // copies)
        if pattern and count < available:
            by_free_space[free_space][pattern] = available - count
        new_pattern = tuple(
            sorted(
                (Counter(dict(pattern)) + Counter({length: copies})).items(),
                reverse=True,
            )
        )
        by_free_space[free_space - length * copies][new_pattern] += count
        n_pieces -= count * copies
