"""Mixing small tables made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixing


def shares(rows: list, name: str) -> dict[str, float]:
    """Each value's share of the expected sample."""
    total = sum(r.tokens * r.probability for r in rows)
    return {v: sum(r.tokens * r.probability for r in rows if r[name] == v) / total for v in {r[name] for r in rows}}


def mixed(spark, counts: dict[tuple[str, str], int], targets: dict, keep: float) -> list:
    rows = [(i, "some words", *key) for i, key in enumerate(k for k, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets, keep).collect()


def test_rare_values_get_their_share(spark):
    rows = mixed(spark, {("a", "en"): 900, ("a", "de"): 60, ("b", "en"): 30, ("b", "de"): 4, ("c", "en"): 6}, {"source": 0.5, "lang": {"en": 4, "de": 1}}, 0.05)
    root = {"a": 960**0.5, "b": 34**0.5, "c": 6**0.5}
    want = {k: v / sum(root.values()) for k, v in root.items()}
    assert shares(rows, "source") == pytest.approx(want, abs=3e-4)
    assert shares(rows, "lang") == pytest.approx({"en": 0.8, "de": 0.2}, abs=3e-4)
    assert all(0 <= r.probability <= 1 and r.reached[0] == pytest.approx(want[r.source], abs=3e-4) for r in rows)


def test_targets_that_no_sample_meets(spark):
    """All of b is German, so German can't be rarer than b; the rows tell what was reached."""
    rows = mixed(spark, {("a", "en"): 50, ("b", "de"): 50}, {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "de": 1}}, 0.6)
    reached = shares(rows, "lang")
    assert all(0 <= r.probability <= 1 and r.reached[1] == pytest.approx(reached[r.lang]) for r in rows)


def test_values_too_rare_for_their_target(spark):
    """They keep all their documents, and one more of them hardly changes the sample."""
    counts, targets = {("a", "en"): 600, ("b", "en"): 300, ("b", "de"): 97}, {"source": 0.5, "lang": {"en": 1, "de": 1}}
    size = lambda rows: sum(r.tokens * r.probability for r in rows)
    before = mixed(spark, counts, targets, 0.5)
    after = mixed(spark, counts | {("c", "de"): 1}, targets, 0.5)
    assert size(before) == pytest.approx(997, rel=1e-3) and size(after) == pytest.approx(998, rel=1e-3)
    assert all(r.probability == pytest.approx(1, abs=1e-3) for r in after if r.lang == "de")
    old, new = ({r.source: r.probability for r in rows if r.lang == "en"} for rows in (before, after))
    assert new == pytest.approx(old, rel=0.01)
    assert mixed(spark, {}, targets, 0.5) == []
