"""When the level of a count per period changed for good."""

from __future__ import annotations

import math

import numpy as np

AS_GOOD = 1e-6  # totals this close to the smallest are taken as equal


def lasting_levels(counts: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series of counts into successive stretches (begin, end) of one level each.

    A stretch with the sum s over k counts costs -2 s ln(s / k), and each cut costs ``penalty``. The cheapest set of cuts is
    taken; of equally cheap ones, that with fewest cuts, then with the earliest. Time and memory grow with the square of the length.
    """
    n = len(counts)
    sums = np.concatenate(([0], np.cumsum(counts))).astype(float)
    total = sums[None, :] - sums[:, None]
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where(total > 0, -2 * total * np.log(total / length), 0.0)
    cost[length <= 0] = np.inf
    finest = cost[np.arange(n), np.arange(1, n + 1)].sum()  # no cuts can cost less than all of them
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]  # rest[m][i]: the least cost of counts i.. in m stretches
    best = math.inf
    while len(rest) <= n and finest + (len(rest) - 1) * penalty <= best + AS_GOOD:
        rest.append((cost + rest[-1][None, :]).min(1))
        best = min(best, rest[-1][0] + (len(rest) - 2) * penalty)
    m = next(m for m in range(1, len(rest)) if rest[m][0] + (m - 1) * penalty <= best + AS_GOOD)
    left = best + AS_GOOD - (m - 1) * penalty
    stretches, at = [], 0
    for m in range(m - 1, -1, -1):
        to = int(np.argmax(cost[at] + rest[m] <= left))
        if not to:  # rounding: take the cheapest
            to = int(np.argmin(cost[at] + rest[m]))
        stretches.append((at, to))
        left -= cost[at, to]
        at = to
    return stretches
