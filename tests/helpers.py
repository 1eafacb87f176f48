"""Comparison helpers: result sets equal up to row order and float rounding."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("stop_log", "route_summary", "summary_deliveries", "text_lines")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``base_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, repr(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(
    left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-9, abs_: float = 1e-6
) -> tuple[bool, str]:
    """Compare two row collections as multisets, floats within tolerance."""
    a = sorted((_plain(tuple(r)) for r in left), key=_sort_key)
    b = sorted((_plain(tuple(r)) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            return False, f"first difference: {x!r} against {y!r}"
    return True, ""
