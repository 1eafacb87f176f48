"""Repeated lines in small and in very long made-up texts."""

from __future__ import annotations

import time

from fleetlens.llm import lines


def kept(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string, version long, n_dropped long")
    found = lines.drop_repeated_lines(docs, counts=True)
    assert found.columns == [*docs.columns, "n_lines"]
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_columns_with_clashing_names_and_odd_rows(spark):
    """Columns named like the operation's own pass through, but for the count that is asked for."""
    long_line, other = "A long line to share", "another line of text"
    rows = [(1, f"{long_line}\nshort\n", "k", 7, 9), (2, f"x\n {long_line.upper()}\t\n{other}", None, 8, 9), (3, None, "k", None, 9), (4, "", "k", 1, 9), (None, long_line, "k", 1, 9), (5, long_line, "k", 1, 9)]
    want = [rows[0][:4] + (0, 3), (2, f"x\n{other}", None, 8, 1, 3), (3, None, "k", None, 0, 1), (4, "", "k", 1, 0, 1), (None, long_line, "k", 1, 0, 1), (5, "", "k", 1, 1, 1)]
    assert kept(spark, rows) == sorted(want, key=repr)
    assert kept(spark, []) == []


def test_long_texts_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        text = [f"line number {i} of this text" for i in range(n)]
        rows = [(1, "\n".join(text), "", 0, 0), (2, "\n".join(f"own {t}" if i % 200 == 150 else t for i, t in enumerate(text)), "", 0, 0)]
        start = time.perf_counter()
        found = {r[0]: r for r in kept(spark, rows)}
        took = time.perf_counter() - start
        assert found[1][1] == rows[0][1] and found[2][1].split("\n") == [t for t in rows[1][1].split("\n") if t.startswith("own")]
        return took

    seconds(1000)
    short = seconds(40_000)
    assert seconds(160_000) < 8 * short + 5
