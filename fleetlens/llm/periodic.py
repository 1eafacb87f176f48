"""Stretches of text that repeat one phrase over and over, found while the text is read.

Whenever a block of 1, 2, 4, 8, ... words is complete, a catcher keeps it. From
then on every appended word ends a suffix as long as the block, and the
catcher compares the two while the suffix starts one to two block lengths
behind the block. Where they agree, the words between may be a period: the
catcher then watches whether the text goes on with it. That makes squares, two
periods in a row, and squares that overlap are one run.

For each suffix exactly one catcher of each size is awake, so a text of n words
takes about n log n comparisons of hashes. All suffixes of one size are compared
at once. Whatever agrees is checked word by word before it counts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3
FACTOR = 0x9E3779B97F4A7C15
RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Text:
    """Numbered words with sums over their beginnings, from which stretches are compared in one step."""

    powers = np.ones(1, np.uint64)

    def __init__(self, words: np.ndarray):
        if len(words) >= len(Text.powers):
            Text.powers = np.cumprod(np.full(2 * len(words) + 1, FACTOR, np.uint64))
        self.words = words
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        self.sums = np.append(np.uint64(0), np.cumsum((mixed ^ (mixed >> np.uint64(32))) * self.powers[: len(words)]))

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches from ``a`` and from the later ``b`` have equal hashes."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a - 1] == self.sums[b + length] - self.sums[b]

    def reach(self, at: int, period: int, forward: bool) -> int:
        """The first place from ``at`` on, or the last one back from it, whose word isn't the one a period later."""
        step = 64
        while True:
            low, high = (at, min(at + step, len(self.words) - period)) if forward else (max(at - step + 1, 0), at + 1)
            if low >= high:
                return at
            differs = np.flatnonzero(self.words[low:high] != self.words[low + period : high + period])
            if len(differs):
                return low + int(differs[0 if forward else -1])
            at, step = (high, step * 2) if forward else (low - 1, step * 2)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words and ``min_periods`` (3 or more) periods.

    A run has the smallest period of its words and can't be longer in either direction.
    """
    text, n, found = Text(words), len(words), []
    covered = np.zeros(n + 1, np.int64)  # how far the runs reach that start at each word
    block = 1
    while max(min_words, min_periods * block) <= n:
        suffix = np.arange(block, n - block + 1)
        caught = (suffix // block - 1) * block
        met = text.agree(caught, suffix, block)
        suffix, caught = suffix[met], caught[met]
        period = suffix - caught
        # Wherever a run starts, it goes on for this long after its first whole block comes again.
        length = np.maximum(min_words, min_periods * period) - period - block + 1
        fits = np.flatnonzero(suffix + length <= n)
        fits = fits[text.agree(caught[fits], suffix[fits], length[fits])]
        # Inside a run of a smaller period this is that period, several times.
        fits = fits[np.maximum.accumulate(covered)[caught[fits]] < (suffix + length)[fits]]
        seen: dict[int, int] = {}
        for at, p, size in zip(caught[fits].tolist(), period[fits].tolist(), length[fits].tolist()):
            if at + p + size <= seen.get(p, 0) or not np.array_equal(words[at : at + size], words[at + p : at + p + size]):
                continue
            start, end = text.reach(at, p, False) + 1, text.reach(at + size, p, True) + p
            seen[p] = end
            if end - start >= max(min_words, min_periods * p):
                found.append((start, end - start, p))
        for start, size, _ in found:
            covered[start] = max(covered[start], start + size)
        block *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods, the first of equals."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def collapsed(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without what repeats a run's first period."""
    words, numbers = text.split(), {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)) if len(words) >= MIN_WORDS else []
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return runs, b" ".join(words)


def tell(texts: pa.Array) -> pa.Array:
    """The struct that :func:`periodic_runs` describes, for each text."""
    named = lambda run: run and dict(zip(("start", "length", "period"), run))
    rows = []
    for text in texts:
        runs, rest = collapsed(text.as_py() or b"")
        rows.append((list(map(named, runs)), named(strongest(runs)), rest))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kinds = (pa.list_(run), run, pa.string())
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["runs", "strongest", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs``, ``strongest`` and ``collapsed`` for a text column.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    start, length and period by start, then period; ``strongest`` is the one
    with the most periods, null without runs. ``collapsed`` has the words,
    joined by single spaces, without those after a run's first period. A null
    or empty text has no runs and collapses to an empty text.
    """
    kind = f"struct<runs:array<{RUN}>,strongest:{RUN},collapsed:string>"
    return F.arrow_udf(tell, kind)(text.cast("binary"))
