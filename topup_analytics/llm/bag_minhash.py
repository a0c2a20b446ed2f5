"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity of multisets.

An element of weight w owns the levels 1 to w. Each level is struck at random
times, drawn from the element's hash alone, and every strike hits one position of
the signature, which keeps its earliest strike. Two multisets agree in a position
if the earliest strike of their union lies on a level both own, which has the
probability sum(min) / sum(max).

Levels are grouped into bands 1, 2, 3-4, 5-8 and so on. One Poisson process
serves a whole band and marks each strike with a level, so an element costs the
logarithm of its weight. Strikes are drawn only up to the time by which every
position has probably been hit.
"""

from __future__ import annotations

import numpy as np

from topup_analytics.llm.words import mixed

#: Expected strikes on a position in the first attempt, above the logarithm of the number of positions.
SLACK = 2.5


def _uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the high bits of hashes."""
    return ((hashes >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0**-53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_owners: int, size: int) -> np.ndarray:
    """Earliest strike times, one row of ``size`` for each owner; infinite for an owner without elements.

    ``owner``, ``element`` (a 64-bit hash) and ``weight`` (a whole number from 1)
    list the multisets; an element occurs once per owner.
    """
    bands = np.ceil(np.log2(weight)).astype(int) + 1
    row = np.repeat(np.arange(len(owner)), bands)
    band = np.arange(len(row)) - np.repeat(np.cumsum(bands) - bands, bands)
    low = np.where(band > 0, 1 << np.maximum(band - 1, 0), 0)  # levels low + 1 to low + width
    width = np.maximum(low, 1)
    seed = mixed(element[row] + np.uint64(0x9E3779B97F4A7C15) * (band + 1).astype(np.uint64))
    owner, weight = owner[row], weight[row]

    total = np.bincount(owner, np.minimum(weight - low, width), n_owners)
    out = np.full(n_owners * size, np.inf)
    wanted = (np.log(size) + SLACK) / np.maximum(total, 1)
    live = np.arange(len(row))
    while len(live):
        times, state = np.zeros(len(live)), seed[live]
        at = live
        while len(at):
            state = mixed(state + np.uint64(0xD1B54A32D192ED03))
            times = times - np.log(_uniform(state)) / (size * width[at])
            soon = times <= wanted[owner[at]]
            at, times, state = at[soon], times[soon], state[soon]
            mark = mixed(state ^ np.uint64(0xA0761D6478BD642F))
            position = (mark & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
            level = ((mark >> np.uint64(32)) * width[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            owned = low[at] + level < weight[at]
            np.minimum.at(out, owner[at[owned]] * size + position[owned].astype(np.int64), times[owned])
        missing = np.isinf(out.reshape(n_owners, size)).any(axis=1)
        wanted *= 3
        live = live[missing[owner[live]]]
    # Vector units may round a logarithm's last bits differently; single precision drops them.
    return out.reshape(n_owners, size).astype(np.float32)
