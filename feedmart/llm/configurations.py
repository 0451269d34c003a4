"""Bin packing on a histogram of chunk lengths, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fit in one sequence. The LP chooses how often to use each one so
that the demand for every length is covered with the fewest sequences. There are too many to enumerate, so the
multiplicative weights method maintains a price per length, a knapsack solver finds the highest-value
configurations at those prices, and using one lowers the prices of its lengths. Lengths that end up in underfilled
sequences start the next pass at a higher price. Runtime depends on the capacity, not on the number of chunks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

# (step, decay) pairs, from fastest to most precise. The first is enough when short chunks are common, as in text.
_PRECISION_SCHEDULE = (0.25, 0.02), (0.02, 0.5), (0.01, 6.0)
_TARGET_APPROXIMATION_RATIO = 1.001
# Maximum relative gap between an accepted configuration's value and the best value.
_SLACK = 0.05
# Prices learnt from earlier passes are near-optimal, so small differences in value matter.
_REPRICED_PASSES, _REPRICED_SLACK = 16, 0.001
# Long chunks are harder to pack, so their initial price per token is slightly higher.
_START_EXPONENT = 1.02


def plan_configurations(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration needed to pack exactly demand[n] chunks of each length n.

    The capacity is len(demand) - 1. The fractional solution is rounded, and the remaining chunks are packed with
    best-fit decreasing. The LP is re-solved more precisely while the sequence count is noticeably above the
    lower bound of total tokens / capacity.
    """
    lower_bound = demand @ np.arange(len(demand)) / (len(demand) - 1)
    plans = []
    for solution in _iter_fractional_solutions(demand):
        plans.append(_pack_best_fit_decreasing(*_round_solution(solution, demand)))
        if plans[-1].total() < _TARGET_APPROXIMATION_RATIO * lower_bound + 2:
            break
    return min(plans, key=Counter.total)


def solve_fractional_packing(
    demand: np.ndarray,
    step: float,
    decay: float,
    start: np.ndarray | None = None,
    slack: float = _SLACK,
) -> dict[Configuration, float]:
    """Compute fractional configuration counts that cover the demand, using multiplicative weights.

    `start` holds the initial prices. Each update covers at most a fraction `step` of a length's demand, or one
    chunk if that is larger. A length's log price falls by a total of `decay` as its demand is covered.
    """
    capacity = len(demand) - 1
    required = demand.tolist()
    remaining = list(required)
    prices = (_init_prices(demand) if start is None else start).tolist()
    solution = defaultdict(float)
    while any(prices):
        best_value, best_configurations = _solve_knapsack(np.array(prices))
        # One knapsack table gives a candidate for every length: that length plus the best packing of the space left.
        for length in range(capacity, 0, -1):
            lengths = (length, *best_configurations[capacity - length])
            current_prices = (
                [prices[chunk_length] for chunk_length in lengths]
                if prices[length]
                else [0]
            )
            if (
                not all(current_prices)
                or sum(current_prices) < (1 - slack) * best_value
            ):
                continue
            counts = Counter(lengths)
            amount = min(
                min(max(step * required[n], 1), remaining[n]) / count
                for n, count in counts.items()
            )
            solution[tuple(sorted(lengths, reverse=True))] += amount
            for chunk_length, count in counts.items():
                remaining[chunk_length] -= amount * count
                prices[chunk_length] *= math.exp(
                    -decay * amount * count / required[chunk_length]
                )
                if remaining[chunk_length] < 1e-9 * required[chunk_length]:
                    prices[chunk_length] = 0
    return solution


def _iter_fractional_solutions(
    demand: np.ndarray,
) -> Iterator[dict[Configuration, float]]:
    """Yield fractional solutions at increasing compute cost, first with smaller steps, then with refined prices."""
    for step, decay in _PRECISION_SCHEDULE:
        yield solve_fractional_packing(demand, step, decay)
    prices = _init_prices(demand)
    for _ in range(_REPRICED_PASSES):
        solution = solve_fractional_packing(
            demand, step=1, decay=0, start=prices, slack=_REPRICED_SLACK
        )
        yield solution
        prices = _update_prices(prices, solution, demand)


def _init_prices(demand: np.ndarray) -> np.ndarray:
    return np.arange(len(demand)) ** _START_EXPONENT * (demand > 0)


def _update_prices(
    prices: np.ndarray, solution: dict[Configuration, float], demand: np.ndarray
) -> np.ndarray:
    """Return the average chunk cost for each length, splitting each sequence's cost in proportion to price."""
    factors = np.zeros(len(demand))
    for configuration, amount in solution.items():
        lengths = list(configuration)
        np.add.at(factors, lengths, amount / prices[lengths].sum())
    return prices * factors / np.maximum(demand, 1)


def _solve_knapsack(prices: np.ndarray) -> tuple[float, list[Configuration]]:
    """Solve the unbounded knapsack. Return the best value at full capacity and the best configuration per capacity."""
    best_values = np.zeros(len(prices))
    configurations = [()]
    for capacity in range(1, len(prices)):
        # Candidate k adds a chunk of length capacity - k. A zero-priced length leaves that space unused.
        candidates = best_values[:capacity] + prices[capacity:0:-1]
        best_k = int(candidates.argmax())
        best_values[capacity] = candidates[best_k]
        configurations.append(
            (capacity - best_k, *configurations[best_k])
            if prices[capacity - best_k]
            else configurations[best_k]
        )
    return float(best_values[-1]), configurations


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], list[int]]:
    """Round each count to the nearest integer, capped by the available chunks. Return the plan and remaining demand."""
    plan, remaining = Counter(), demand.tolist()
    for configuration, amount in solution.items():
        counts = Counter(configuration)
        if num_sequences := min(
            round(amount),
            *(remaining[length] // count for length, count in counts.items()),
        ):
            plan[configuration] = num_sequences
            for length, count in counts.items():
                remaining[length] -= num_sequences * count
    return plan, remaining


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack each remaining chunk, longest first, into the fullest sequence it fits in, or into a new sequence."""
    capacity = len(remaining) - 1
    by_free_space = [Counter() for _ in remaining]
    for configuration, num_sequences in plan.items():
        by_free_space[capacity - sum(configuration)][configuration] = num_sequences
    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, num_sequences = (
                by_free_space[space].popitem()
                if space < capacity
                else ((), remaining[length])
            )
            per_sequence = min(space // length, remaining[length])
            num_filled = min(num_sequences, remaining[length] // per_sequence)
            if configuration and num_sequences > num_filled:
                by_free_space[space][configuration] = num_sequences - num_filled
            by_free_space[space - per_sequence * length][
                configuration + (length,) * per_sequence
            ] += num_filled
            remaining[length] -= per_sequence * num_filled
    return Counter(
        {
            configuration: num_sequences
            for group in by_free_space
            for configuration, num_sequences in group.items()
        }
    )
