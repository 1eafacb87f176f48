"""Runs of repeated phrases in made-up word sequences, against a search over all periods."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from fleetlens.llm import periodic


def all_runs(words: list[int]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            run = words[at : at + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if end > at and length >= max(24, 3 * q) and not smaller:
                found.append((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_against_all_periods():
    draw, total = random.Random(1), 0
    for _ in range(600):
        kinds, words = draw.choice([1, 2, 2, 3, 5]), []
        while len(words) < draw.randint(10, 160):
            words += [draw.randrange(kinds) for _ in range(draw.randint(1, 30))] * draw.randint(1, 6)
        want = all_runs(words)
        assert periodic.find_runs(np.array(words)) == want
        total += len(want)
    assert total > 300


def test_long_texts():
    parity = np.array([i.bit_count() & 1 for i in range(1 << 16)])  # never holds a word three times in a row
    assert periodic.find_runs(parity) == []
    assert periodic.find_runs(np.zeros(100_000, int)) == [(0, 100_000, 1)]


def test_column(spark):
    phrase = "no, no\tand Ünö no"
    texts = [None, "", "  ", "one two", f"well {' '.join([phrase] * 7)} then", " ".join(["a"] * 30 + ["b c d"] * 10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in rows.select("doc_id", periodic.periodic_runs(rows.text).alias("found")).collect()}
    assert [found[i].collapsed for i in range(5)] == ["", "", "", "one two", "well no, no and Ünö no then"]
    assert all(found[i].runs == [] and found[i].strongest is None for i in range(4))
    assert [tuple(r) for r in found[4].runs] == [(1, 35, 5)] and tuple(found[5].strongest) == (0, 30, 1)
    assert found[5].collapsed == "a b c d"


def test_strongest_is_exact():
    runs = [(0, 10**17 + 1, 10**16), (5, 10**17, 10**16), (9, 10**17 + 1, 10**16)]
    assert periodic.strongest(runs) == runs[0] and Fraction(*runs[0][1:]) > Fraction(*runs[1][1:])
