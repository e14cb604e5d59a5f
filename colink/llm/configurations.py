"""Plan how to bin-pack pieces into sequences, using only a histogram of piece lengths.

A configuration lists the lengths of the pieces in one sequence. The Gilmore-Gomory linear program
chooses how often to use each configuration so that the fewest sequences cover all pieces. Its size
depends only on the sequence capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Small rates work best for histograms that pack almost perfectly, and large rates for the rest.
LEARNING_RATES = (0.005, 0.02, 0.1)
# Maximum fraction of the demand for any length that a single step covers.
_STEP_SIZE = 0.1
# Initial prices are slightly superlinear in length, so that long pieces are placed first.
_PRICE_EXPONENT = 1.02


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, assigning every piece exactly once.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the capacity. Learning
    rates are tried in order, stopping early if a plan meets the bound ``ceil(tokens / capacity)``.
    """
    total_tokens = sum(
        length * count for length, count in enumerate(histogram.tolist())
    )
    lower_bound = -(-total_tokens // (len(histogram) - 1))
    plans = []
    for learning_rate in LEARNING_RATES:
        plans.append(
            round_solution(solve_packing_lp(histogram, learning_rate), histogram)
        )
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total)


def solve_packing_lp(
    histogram: np.ndarray, learning_rate: float
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the histogram, by multiplicative weights.

    Each length has a price. In each phase, one knapsack table gives the highest-value configuration
    containing each length. Configurations close to the overall maximum are added in small steps.
    A step lowers each length's price by a factor that depends on the fraction of demand it covers,
    and fully covered lengths are dropped (Young, 1995; Fleischer, 2000).
    """
    capacity = len(histogram) - 1
    demand = histogram.tolist()
    remaining = [float(count) for count in demand]
    prices = (
        (histogram > 0) * np.linspace(0, 1, capacity + 1) ** _PRICE_EXPONENT
    ).tolist()
    solution: dict[Configuration, float] = defaultdict(float)

    def add_configuration(pieces: Configuration) -> None:
        length_counts = Counter(pieces).items()
        amount = min(
            min(remaining[n], max(1, _STEP_SIZE * demand[n])) / count
            for n, count in length_counts
        )
        solution[pieces] += amount
        for length, count in length_counts:
            remaining[length] -= amount * count
            prices[length] *= math.exp(-learning_rate * amount * count / demand[length])
            if remaining[length] <= 1e-9 * demand[length]:
                prices[length] = 0.0

    while any(prices):
        values, last_pieces = _solve_knapsack(np.array(prices))
        threshold = (1 - max(0.001, learning_rate / 20)) * values[capacity]
        for first_piece in range(capacity, 0, -1):
            if (
                prices[first_piece]
                and prices[first_piece] + values[capacity - first_piece] >= threshold
            ):
                pieces = _complete_configuration(first_piece, last_pieces)
                while (
                    all(prices[n] for n in pieces)
                    and sum(prices[n] for n in pieces) >= threshold
                ):
                    add_configuration(pieces)
    return solution


def round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round the LP solution down, then pack the remaining pieces with best-fit decreasing."""
    remaining = histogram.tolist()
    plan: Counter[Configuration] = Counter()
    for pieces, amount in solution.items():
        available = (
            remaining[length] // count for length, count in Counter(pieces).items()
        )
        if num_sequences := min(int(amount + 1e-6), *available):
            plan[pieces] = num_sequences
            for length in pieces:
                remaining[length] -= num_sequences
    return _pack_best_fit(plan, remaining)


def _solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[int]]:
    """Return the best unbounded knapsack value for each capacity, and one piece it uses (or 0)."""
    size = len(prices)
    reversed_values = np.zeros(size)
    last_pieces = [0] * size
    for capacity in range(1, size):
        totals = prices[1 : capacity + 1] + reversed_values[size - capacity :]
        piece = int(totals.argmax()) + 1
        reversed_values[size - 1 - capacity] = totals[piece - 1]
        last_pieces[capacity] = (
            piece if prices[piece] else last_pieces[capacity - piece]
        )
    return reversed_values[::-1].tolist(), last_pieces


def _complete_configuration(first_piece: int, last_pieces: list[int]) -> Configuration:
    pieces = [first_piece]
    free_space = len(last_pieces) - 1 - first_piece
    while piece := last_pieces[free_space]:
        pieces.append(piece)
        free_space -= piece
    return tuple(sorted(pieces, reverse=True))


def _pack_best_fit(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the remaining pieces with best-fit decreasing, filling identical sequences as a group.

    The last group is a pool of empty sequences, large enough that it never runs out.
    """
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(pieces), pieces, count) for pieces, count in plan.items()
    )
    groups.append((capacity, (), sum(remaining) + 1))
    for length in range(capacity, 0, -1):
        num_unplaced = remaining[length]
        while num_unplaced:
            free_space, pieces, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, num_unplaced)
            num_filled = min(count, num_unplaced // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pieces + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, pieces, count - num_filled))
            num_unplaced -= per_sequence * num_filled
    final_plan: Counter[Configuration] = Counter()
    for _, pieces, count in groups[:-1]:
        final_plan[tuple(sorted(pieces, reverse=True))] += count
    return final_plan
