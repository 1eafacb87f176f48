"""Periods of steady level in short series, cut where the level changes for good."""

from __future__ import annotations

import numpy as np

MIN_LENGTH = 7
# Sums that differ by less than this part count as equal.
ROUNDING = 1e-10


def cut(values: np.ndarray, min_length: int = MIN_LENGTH, penalty: float = 3.0) -> list[int]:
    """Where the periods begin that give the smallest squared error plus a price for each period.

    The price is ``penalty`` times the noise, half the mean squared step from
    one value to the next, times the logarithm of the length. Of equally good
    cuts the one with the fewest periods is taken.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * min_length or noise == 0:
        return [0]
    price = penalty * noise * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    # For each end: the smallest total, its number of periods, and where the last one begins.
    total, periods, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0
    for end in range(min_length, n + 1):
        starts = np.arange(end - min_length + 1)
        error = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        found = total[starts] + error + price
        equal = np.flatnonzero(found <= found.min() + ROUNDING * (squares[-1] + price))
        begin[end] = equal[periods[equal].argmin()]
        total[end], periods[end] = found[begin[end]], periods[begin[end]] + 1
    cuts = [begin[n]]
    while cuts[-1]:
        cuts.append(begin[cuts[-1]])
    return [int(c) for c in reversed(cuts)]
