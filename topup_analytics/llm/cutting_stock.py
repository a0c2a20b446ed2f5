"""Cutting stock by column generation: fill sequences of one capacity with pieces of many lengths.

The linear program chooses how often to use each *pattern*, a set of lengths
that fits into a sequence, so that every length's demand is met with the fewest
sequences. Patterns are made when they are needed: the program's prices say what
a piece of each length is worth, and a knapsack over the capacity finds the most
valuable pattern. The work depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The program counts as solved this close to its optimum.
GAP = 0.001
#: Patterns tried at most; stopping early costs some padding, never a piece.
MAX_PATTERNS = 2000


@dataclass
class Pattern:
    """``uses`` sequences, each with ``counts[i]`` pieces of ``lengths[i]``."""

    lengths: np.ndarray
    counts: np.ndarray
    uses: int


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1.. that fits ``capacity``: its value, and a count per length."""
    n = len(prices)
    value = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        top = min(room, n)
        options = value[room - top : room][::-1] + prices[:top]
        best = int(np.argmax(options))
        if options[best] > value[room - 1]:
            value[room], taken[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    counts, room = np.zeros(n), capacity
    while room > 0:
        if taken[room]:
            counts[taken[room] - 1] += 1
            room -= int(taken[room])
        else:
            room -= 1
    return float(value[capacity]), counts


def _first_basis(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns that join each length with its complement: one per column, the inverse matrix, and their uses.

    Of two complements the rarer is used up in pairs; the other's pattern holds
    as many pieces of it alone as fit, for the rest of its demand.
    """
    n = len(demand)
    basis, inverse, uses = np.zeros((n, n)), np.zeros((n, n)), np.zeros(n)
    for i in range(n):
        alone, other = capacity // (i + 1), capacity - i - 2
        paired = 0 <= other < n and other != i
        if paired and (demand[i], i) < (demand[other], other):
            basis[[i, other], i] = inverse[i, i] = 1
            uses[i] = demand[i]
            continue
        basis[i, i], inverse[i, i] = alone, 1 / alone
        uses[i] = demand[i] / alone
        if paired:
            inverse[i, other] = -1 / alone
            uses[i] -= demand[other] / alone
    return basis, inverse, uses


def solve(demand: np.ndarray, capacity: int, gap: float = GAP) -> list[Pattern]:
    """Whole-numbered uses of patterns that nearly meet ``demand`` (``demand[i]`` pieces of length ``i + 1``).

    Uses are rounded down, so no length is packed more often than demanded, and
    what stays over fills fewer sequences than there are lengths.
    """
    demand = demand.astype(float)
    basis, inverse, uses = _first_basis(demand, capacity)
    least = (demand * np.arange(1, len(demand) + 1)).sum() / capacity
    for _ in range(MAX_PATTERNS):
        if uses.sum() <= least * (1 + gap):
            break
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), capacity)
        if value <= 1 + gap:
            break
        direction = np.einsum("ij,j->i", inverse, pattern)
        able = direction > 1e-9
        ratios = np.where(able, uses / np.where(able, direction, 1), np.inf)
        out = int(np.argmin(ratios))
        if not able[out]:
            break
        step = max(ratios[out], 0.0)
        uses = np.maximum(uses - step * direction, 0)
        uses[out] = step
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        basis[:, out] = pattern
    left = demand.copy()
    patterns = []
    for k in np.argsort(-uses, kind="stable"):
        lengths = np.flatnonzero(basis[:, k])
        counts = basis[lengths, k].astype(int)
        whole = int(min(uses[k] + 1e-6, (left[lengths] / counts).min()))
        if whole > 0:
            left[lengths] -= whole * counts
            patterns.append(Pattern(lengths + 1, counts, whole))
    return patterns
