"""Robust fits, weight periods, route groups and streamed changes against plain statements of their results."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.operators import periods
from fleetlens.plans import statements

from tests.helpers import same_rows


def huber(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The same fit by many small steps: weighted least squares and the scale that goes with it."""
    scale = np.inf
    weights = np.ones(len(y))
    for _ in range(3000):
        found = np.linalg.lstsq(x * np.sqrt(weights)[:, None], y * np.sqrt(weights), rcond=None)[0]
        off = np.abs(y - x @ found)
        wild = off > 1.35 * scale if np.isfinite(scale) else np.zeros(len(y), bool)
        scale = np.sqrt((off[~wild] ** 2).sum() / (len(y) - 1.35**2 * wild.sum()))
        weights = np.minimum(1, 1.35 * scale / np.maximum(off, 1e-300))
    return found, scale


def all_cuts(values: np.ndarray) -> tuple[float, int]:
    """The smallest total over all cuts and its number of periods, by trying every last period."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    error = lambda a, b: ((values[a:b] - values[a:b].mean()) ** 2).sum() + 3 * noise * np.log(n)
    best = {0: (0.0, 0)}
    for end in range(1, n + 1):
        found = [(best[a][0] + error(a, end), best[a][1] + 1) for a in best if end - a >= 7 or (a == 0 and end == n)]
        if found:
            least = min(f[0] for f in found)
            best[end] = min((f for f in found if f[0] <= least + 1e-9 * (1 + least)), key=lambda f: f[1])
    return best[n]


@pytest.mark.parametrize("values", [[5.0], [3.0] * 40, [1.0] * 7 + [9.0] * 7, [1.0] * 6 + [9.0] * 7, list(range(30))])
def test_cuts_of_small_series(values):
    check_cut(np.array(values, float))


def check_cut(values: np.ndarray) -> None:
    starts = periods.cut(values)
    ends = [*starts[1:], len(values)]
    assert starts[0] == 0 and (len(starts) == 1 or min(b - a for a, b in zip(starts, ends)) >= 7)
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0
    total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 3 * noise * np.log(len(values)) for a, b in zip(starts, ends))
    want, count = all_cuts(values)
    assert total == pytest.approx(want, rel=1e-8, abs=1e-8) and len(starts) == count


def least_spread(points: np.ndarray, k: int) -> float:
    """The smallest sum of squares that many random starts find."""
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(300):
        centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
        for _ in range(100):
            own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


def test_a_further_month(spark, data_dir, scratch):
    """Statements written month by month are those of all months, and a written month stays."""
    base = f"{data_dir}/sf0.01"
    whole = statements.monthly_price_statements(spark, base).where("month <= '2017-03'").collect()
    for month in ("2017-01", "2017-02", "2017-03"):
        table = statements.add_month(spark, base, f"{scratch}/table", month)
    assert same_rows(table.collect(), whole)[0]
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        statements.add_month(spark, base, f"{scratch}/table", "2017-02")
