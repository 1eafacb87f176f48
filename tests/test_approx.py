"""Approximate jobs against exact counts computed with plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetlens.plans import logs, route_days, words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_weight_quantiles_rank_error(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = {}
    for r in logs.weight_records(spark, base).collect():
        exact.setdefault(r["weight_group"], []).append(r["weight"])
    got = {r["weight_group"]: r for r in logs.approx_weight_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for group, values in exact.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[group][col]]
            assert ranks, (group, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (group, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_routes(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    exact = {}
    for r in route_days.route_day_weight_totals(spark, base).collect():
        exact.setdefault(r["vehicle_type"], set()).add(r["route"])
    got = {r["vehicle_type"]: r["routes"] for r in route_days.approx_distinct_routes(spark, base).collect()}
    assert set(got) == set(exact)
    for vtype, routes in exact.items():
        if len(routes) < 100:
            assert got[vtype] == len(routes)
        else:
            assert abs(got[vtype] - len(routes)) <= 0.05 * len(routes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    counts = Counter()
    for r in spark.read.parquet(f"{base}/text_lines.parquet").select("value").collect():
        counts.update(r["value"].split())
    n = sum(counts.values())
    got = {r["word"]: r["count"] for r in words.approx_top_words(spark, base).collect()}
    assert {w for w, c in counts.items() if c > 0.01 * n} <= set(got)
    assert not {w for w in got if counts[w] < 0.005 * n}
    assert all(abs(c - counts[w]) <= 0.001 * n for w, c in got.items())


def test_approx_top_words_spread_over_many_partitions(spark, tmp_path):
    # Made-up notes: one frequent word split across many small partitions.
    rows = [(i, "f.txt", ("hot " if i % 3 == 0 else "") + f"w{i % 500} w{i % 37}") for i in range(6000)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "line_id bigint, file_name string, value string").repartition(24).write.parquet(
        f"{folder}/text_lines.parquet"
    )
    counts = Counter()
    for _, _, v in rows:
        counts.update(v.split())
    n = sum(counts.values())
    got = {r["word"]: r["count"] for r in words.approx_top_words(spark, folder).collect()}
    assert {w for w, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(abs(c - counts[w]) <= 0.001 * n for w, c in got.items())
