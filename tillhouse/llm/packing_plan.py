"""Which lengths go together in sequences of a fixed capacity.

The plan is made from the histogram of lengths alone, so its size depends on the
capacity and not on the number of documents. A configuration is a multiset of
lengths that fits one sequence. The linear program asks for the fewest uses of
configurations that hold every piece. It is solved by multiplicative weights, in
passes over the whole histogram:

1. Each length has a price, and a knapsack program finds the configurations
   worth most.
2. Each is used as often as the pieces that are left allow. A length's price falls
   by a factor with the share of its pieces that is used up, and the next
   configurations are priced.
3. The lengths that a pass still holds when it has used as many sequences as the lower
   bound get a higher price in the next one. The prices also give lower bounds, and the
   passes end when the best cover is near the highest.

The fractional uses are rounded down. What they leave, less than one sequence per
configuration, is packed by best fit, longest first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Longer pieces are worth slightly more per token, as they find fewer partners.
LENGTH_POWER = 1.02
RATE = 0.02
#: Configurations taken from one knapsack program, and how near to the best they are.
PER_PROGRAM, NEARNESS = 64, 1e-3
#: How fast prices rise for uncovered lengths, how near to its lower bound a cover ends the
#: search, and after how many knapsack programs no further pass begins.
STEP, GAP, PROGRAMS = 0.2, 1e-3, 2000

Uses = dict[tuple[tuple[int, int], ...], float]


class Configuration(NamedTuple):
    """``uses`` sequences, each of which holds counts[i] pieces of lengths[i]."""

    uses: int
    lengths: list[int]
    counts: list[int]


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(worth, last): the highest total price within each room, and a length that it ends with (-1: none)."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fits[room]:
            worth = best[room - lengths[:k]] + prices[:k]
            top = worth.argmax()
            if worth[top] > best[room]:
                best[room], last[room] = worth[top], top
    return best, last


def _filled(first: int, lengths: np.ndarray, last: np.ndarray, capacity: int) -> dict[int, int]:
    """The best configuration that holds the length at ``first``."""
    counts, room = {first: 1}, capacity - lengths[first]
    while room > 0:
        if (i := int(last[room])) < 0:
            room -= 1
        else:
            counts[i] = counts.get(i, 0) + 1
            room -= lengths[i]
    return counts


def _cover(
    lengths: np.ndarray, numbers: np.ndarray, capacity: int, weights: np.ndarray, most: float
) -> tuple[Uses, np.ndarray, float, int]:
    """One pass: uses that hold all pieces, what the first ``most`` leave, a bound, and the programs solved.

    No fractional solution for ``numbers`` has fewer uses than the bound.
    """
    left, late, total, bound, programs = numbers.astype(float), None, 0.0, 0.0, 0
    uses: Uses = {}
    while len(some := np.flatnonzero(left > 1e-6)):
        prices = weights[some] * (lengths[some] / capacity) ** LENGTH_POWER * np.exp(RATE * left[some] / numbers[some])
        best, last = knapsack(lengths[some], prices, capacity)
        programs += 1
        worth = prices + best[capacity - lengths[some]]
        # Prices under which no configuration is worth over 1 are a solution of the dual program.
        bound = max(bound, float(prices @ numbers[some] / worth.max()))
        for first in np.argsort(-worth, kind="stable")[:PER_PROGRAM]:
            if worth[first] < worth.max() * (1 - NEARNESS):
                break
            counts = {some[i]: n for i, n in _filled(int(first), lengths[some], last, capacity).items()}
            share = min(left[i] / n for i, n in counts.items())
            if share > 1e-7:
                key = tuple(sorted((int(i), n) for i, n in counts.items()))
                uses[key] = uses.get(key, 0.0) + share
                if late is None and total + share > most:
                    late = left.copy()
                    for i, n in counts.items():
                        late[i] -= (most - total) * n
                total += share
                for i, n in counts.items():
                    left[i] -= share * n
    return uses, np.zeros(len(left)) if late is None else late, bound, programs


def least_uses(lengths: np.ndarray, numbers: np.ndarray, capacity: int) -> float:
    """A lower bound on the uses: by size, where pieces too long for any that is not ``short`` take a sequence each."""
    bound = 0.0
    for short in {1, *lengths[2 * lengths <= capacity].tolist()}:
        alone = lengths > capacity - short
        between = (lengths >= short) & ~alone
        bound = max(bound, numbers[alone].sum() + lengths[between] @ numbers[between] / capacity)
    return max(bound, float(numbers[2 * lengths > capacity].sum()))


def solve(lengths: np.ndarray, numbers: np.ndarray, capacity: int) -> Uses:
    """Fractional uses of configurations, each given as (place in ``lengths``, count) pairs."""
    weights, bound, programs = np.ones(len(lengths)), least_uses(lengths, numbers, capacity), 0
    fewest: Uses = {}
    while programs < PROGRAMS:
        uses, late, dual, solved = _cover(lengths, numbers, capacity, weights, bound)
        bound, programs = max(bound, dual), programs + max(solved, 1)
        if not fewest or sum(uses.values()) < sum(fewest.values()):
            fewest = uses
        if sum(fewest.values()) <= bound * (1 + GAP) + 0.5:
            break
        weights *= np.exp(STEP * late / numbers)
    return fewest


def best_fit(lengths: np.ndarray, numbers: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Packs the longest piece with the longest that fit beside it, for equal pieces at once."""
    left, plan = numbers.copy(), []
    while len(some := np.flatnonzero(left)):
        counts: dict[int, int] = {}
        room, k = capacity, some[-1]
        while k >= 0:
            if n := min(int(left[k]), int(room // lengths[k])):
                counts[int(k)] = n
                room -= n * lengths[k]
            fitting = some[(some < k) & (lengths[some] <= room)]
            k = fitting[-1] if len(fitting) else -1
        uses = min(int(left[i]) // n for i, n in counts.items())
        for i, n in counts.items():
            left[i] -= uses * n
        plan.append((uses, counts))
    return plan


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Configuration]:
    """Configurations that hold exactly ``histogram[length]`` pieces of each length up to the capacity."""
    lengths = np.array(sorted(histogram), np.int64)
    numbers = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    left, plan = numbers.copy(), []
    for key, share in solve(lengths, numbers, capacity).items():
        if uses := int(share + 1e-6):
            uses = min([uses, *(int(left[i]) // n for i, n in key)])
            for i, n in key:
                left[i] -= uses * n
            plan.append((uses, dict(key)))
    plan += best_fit(lengths, left, capacity)
    return [
        Configuration(uses, [int(lengths[i]) for i in counts], [*counts.values()])
        for uses, counts in plan
        if uses
    ]
