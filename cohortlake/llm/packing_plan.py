"""Plan the bin packing of pieces into sequences using only the length histogram.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) minimizes the fractional number of sequences that cover the histogram.
It is solved approximately by multiplicative weights (Plotkin, Shmoys and Tardos, 1995) and then
rounded. Runtime and plan size depend on the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of a length's demand covered per step, rounded up to a whole piece.
STEP_SHARE = 0.5
# A length's weight decays by a total factor of exp(-RATE) as its demand is covered.
RATE = 0.05
# Long pieces are the hardest to place, so weights start at the length raised to this power.
WARM_START_FACTOR = 1.05
# Each step selects only configurations with at least this fraction of the best value.
NEAR_BEST = 0.9
MAX_COVERS = 12
# Relative optimality gap: stop once a cover is within this fraction of the lower bound.
GAP = 1e-4


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, covering the histogram exactly."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan, remaining = _round_plan(solve_lp_relaxation(histogram, capacity), histogram)
    return _add_by_best_fit(plan, remaining, capacity)


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Solve the linear program approximately, returning the best of several fractional covers.

    At the optimum, all configurations in use have the same weight. After each cover, a length's
    weight is therefore scaled by the shortfall of its configurations, so it is placed earlier in
    the next iteration. The weights also give a lower bound, and the search stops once a cover is
    close to that bound.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(demand)
    fill_ratios = np.arange(capacity + 1) / capacity
    weights = fill_ratios**WARM_START_FACTOR
    lower_bound = demand @ fill_ratios
    covers = []
    while len(lengths) and len(covers) < MAX_COVERS:
        covers.append(_cover_demand(demand, weights.copy()))
        best_values, _ = _solve_knapsack(lengths, weights, capacity)
        weights /= (weights[lengths] + best_values[capacity - lengths]).max()
        lower_bound = max(lower_bound, demand @ weights)
        if covers[-1].total() <= math.ceil(lower_bound * (1 + GAP)):
            break
        shortfall = np.zeros_like(demand)
        for configuration, amount in covers[-1].items():
            sizes, copies = np.transpose(configuration)
            shortfall[sizes] += amount * copies / (weights[sizes] @ copies)
        weights[lengths] *= (shortfall[lengths] / demand[lengths]) ** (
            len(covers) ** -0.5
        )
    return min(covers, key=Counter.total, default={})


def _cover_demand(demand: np.ndarray, weights: np.ndarray) -> Counter:
    """Return fractional configuration counts that cover the demand for each length.

    Each step solves one knapsack problem with the weights as item values, then adds a limited
    amount of the best configuration containing each length. The weights of covered lengths then
    decay. Every step exhausts some length's quota, so there are at most two steps per length.
    """
    capacity = len(demand) - 1
    uncovered, amounts = demand.copy(), Counter()
    while len(lengths := np.flatnonzero(uncovered > 1e-6)):
        best_values, last_lengths = _solve_knapsack(lengths, weights, capacity)
        values = weights[lengths] + best_values[capacity - lengths]
        quota = np.minimum(uncovered, np.ceil(STEP_SHARE * demand))
        remaining_quota = quota.tolist()
        for length in lengths[values >= NEAR_BEST * values.max()][::-1].tolist():
            copies, free_space = {length: 1}, capacity - length
            while (next_length := last_lengths[free_space]) and remaining_quota[
                next_length
            ] > 0:
                copies[next_length] = copies.get(next_length, 0) + 1
                free_space -= next_length
            amount = min(
                remaining_quota[size] / count for size, count in copies.items()
            )
            if not next_length and amount > 0:
                amounts[_to_configuration(copies)] += amount
                for size, count in copies.items():
                    remaining_quota[size] -= amount * count
        covered = quota - remaining_quota
        uncovered -= covered
        weights *= np.exp(-RATE * covered / np.maximum(demand, 1))
    return amounts


def _solve_knapsack(
    lengths: np.ndarray, values: np.ndarray, capacity: int
) -> tuple[np.ndarray, list]:
    """Return the best total value per capacity and the last length added (or 0) for backtracking."""
    best_values = np.zeros(capacity + 1)
    last_lengths = [0] * (capacity + 1)
    item_values = values[lengths]
    num_fitting = np.searchsorted(
        lengths, np.arange(capacity + 1), side="right"
    ).tolist()
    for space in range(lengths[0], capacity + 1 - lengths[0]):
        totals = (
            item_values[: num_fitting[space]]
            + best_values[space - lengths[: num_fitting[space]]]
        )
        best_index = totals.argmax()
        best_values[space], last_lengths[space] = totals[best_index], int(
            lengths[best_index]
        )
    return best_values, last_lengths


def _round_plan(
    amounts: Mapping[Configuration, float], histogram: Mapping[int, int]
) -> tuple[Counter, dict[int, int]]:
    """Round all amounts down, then round up by largest remainder while enough pieces remain."""
    plan, remaining = Counter(), dict(histogram)
    by_remainder = sorted(
        amounts, key=lambda configuration: -(amounts[configuration] % 1)
    )
    floored = [
        (configuration, math.floor(amount)) for configuration, amount in amounts.items()
    ]
    for configuration, count in [
        *floored,
        *((candidate, 1) for candidate in by_remainder if amounts[candidate] % 1),
    ]:
        count = min(
            count, *(remaining[length] // copies for length, copies in configuration)
        )
        if count:
            plan[configuration] += count
            for length, copies in configuration:
                remaining[length] -= count * copies
    return plan, remaining


def _add_by_best_fit(
    plan: Mapping[Configuration, int], piece_counts: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Add the pieces left over after rounding to the plan using best-fit decreasing."""
    groups = sorted(
        (
            capacity - sum(length * copies for length, copies in configuration),
            configuration,
            count,
        )
        for configuration, count in plan.items()
    )
    for length, remaining in sorted(piece_counts.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, contents, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(count, remaining // copies)
            remaining -= num_filled * copies
            extended = _to_configuration(
                Counter(dict(contents)) + Counter({length: copies})
            )
            insort(groups, (free_space - copies * length, extended, num_filled))
            if contents and num_filled < count:
                insort(groups, (free_space, contents, count - num_filled))
    final_plan = Counter()
    for _, configuration, count in groups:
        final_plan[configuration] += count
    return final_plan


def _to_configuration(copies: Mapping[int, int]) -> Configuration:
    return tuple(sorted(copies.items(), reverse=True))
