"""Known answers on the hand-written log and summary."""

from __future__ import annotations

import math

import pytest

from fleetlens.plans import logs, models, route_days

from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_weight_group_stats(spark, base):
    got = {r[0]: r[1:] for r in rows(logs.weight_group_stats(spark, base), "weight_group")}
    assert got["<50"] == (4, 77.5, 19.375, 2.0, 40.0)
    assert got["<300"] == (2, 370.0, 185.0, 120.0, 250.0)
    n, s, mean, lo, hi = got[">300"]
    assert (n, s, lo, hi) == (3, 1610.0, 310.0, 800.0) and math.isclose(mean, 1610 / 3)


def test_weight_group_stats_compat(spark, base):
    got = {r[0]: (r[4], r[5]) for r in rows(logs.weight_group_stats_compat(spark, base), "weight_group")}
    assert got == {"<50": (4.0, 77.5), "<300": (2.0, 370.0), ">300": (3.0, 1610.0)}


def test_route_day_totals(spark, base):
    weights = rows(route_days.route_day_weight_totals(spark, base), "route", "stop_date")
    assert weights == [
        ("101", "2018-01-02", "van", 130.5),
        ("101", "2018-01-03", "van", 310.0),
        ("102", "2018-01-02", "van", 42.0),
        ("201", "2018-01-02", "truck", 500.0),
        ("202", "2018-01-02", "truck", 800.0),
        ("203", "2018-01-02", "truck", 250.0),
        ("204", "2018-01-02", "truck", 25.0),
    ]
    parcels = rows(route_days.route_day_parcel_totals(spark, base), "route", "stop_date")
    assert [r[3] for r in parcels] == [4, 5, 3, 8, 10, 4, 1]


def test_vehicle_types_before_and_after_rollup(spark, base):
    before = sorted(r[0] for r in route_days.vehicle_types_before_rollup(spark, base).collect())
    after = sorted(r[0] for r in route_days.vehicle_types_after_rollup(spark, base).collect())
    assert before == ["bike", "truck", "van"]
    assert after == ["truck", "van"]


def test_mixed_type_route_days(spark, base):
    got = rows(route_days.mixed_type_route_days(spark, base), "route")
    assert got == [("102", "2018-01-02", "van", ["bike", "van"], 2)]


def test_join_and_unmatched(spark, base):
    assert route_days.route_day_time_training(spark, base).count() == 6
    unmatched = rows(route_days.unmatched_route_days(spark, base), "route")
    assert unmatched == [("204", "2018-01-02", "truck", 25.0)]
    orphans = rows(route_days.orphan_summary_rows(spark, base), "route")
    assert orphans == [("999", "2018-01-02", 1)]


# (job, vehicle type) -> n, slope, intercept, rmse, r2; computed with MLlib.
EXPECTED_FITS = {
    ("time_vs_weight", "truck"): (3, 0.454711, 81.732646, 6.426400, 0.996087),
    ("time_vs_weight", "van"): (3, 0.584434, 46.003483, 5.635103, 0.992644),
    ("total_weight_vs_weight", "truck"): (3, 0.992622, 5.145212, 2.542717, 0.999871),
    ("total_weight_vs_weight", "van"): (3, 1.004904, 0.044626, 0.308890, 0.999992),
    ("price_vs_parcels", "truck"): (2, 27.325650, -98.305852, 0.299350, 0.999883),
    ("price_vs_parcels", "van"): (3, 19.133987, -35.369283, 0.558151, 0.998772),
}


@pytest.mark.parametrize("job", ["time_vs_weight", "total_weight_vs_weight", "price_vs_parcels"])
def test_per_type_fits(spark, base, job):
    got = {r[0]: r[1:] for r in getattr(models, job)(spark, base).collect()}
    assert sorted(got) == ["truck", "van"]
    for vtype, fit in got.items():
        want = EXPECTED_FITS[(job, vtype)]
        assert fit[0] == want[0]
        for a, b in zip(fit[1:], want[1:]):
            assert math.isclose(a, b, rel_tol=2e-5, abs_tol=2e-5), (job, vtype, fit, want)


def test_route_models_all_stores_three_variants(spark, base):
    got = models.route_models_all(spark, base).collect()
    assert sorted({r["variant"] for r in got}) == ["price_vs_parcels", "time_vs_weight", "total_weight_vs_weight"]
    assert len(got) == 6
    for r in got:
        want = EXPECTED_FITS[(r["variant"], r["vehicle_type"])]
        assert r["n"] == want[0]
        for a, b in zip((r["slope"], r["intercept"], r["rmse"], r["r2"]), want[1:]):
            assert math.isclose(a, b, rel_tol=2e-5, abs_tol=2e-5)


def test_residuals_sum_to_fit_quality(spark, base):
    res = models.residuals_time_vs_weight(spark, base).collect()
    fits = {r[0]: r for r in models.time_vs_weight(spark, base).collect()}
    for vtype in fits:
        rs = [r["residual"] for r in res if r["vehicle_type"] == vtype]
        rmse = math.sqrt(sum(x * x for x in rs) / len(rs))
        assert math.isclose(rmse, fits[vtype]["rmse"], rel_tol=1e-6)


def test_first_rows_and_keys(spark, base):
    assert [r[0] for r in logs.first_rows(spark, base, 3).collect()] == [1, 2, 3]
    keys = logs.route_date_keys(spark, base).orderBy("line_id", "pos").first()
    assert (keys["id"], keys["date_length"]) == ("101_2018-01-02", 10)


def test_ingestion_keeps_rejects_apart(spark, tmp_path):
    from fleetlens.operators import records as rec

    # Made-up log lines: one clean record, one with a bad weight, one with a field holding two '='.
    lines = [
        "{{marsrutas=1}{sustojimo data=d}{Masinos tipas=van}{svoris=2.5}}",
        "{{marsrutas=1}{sustojimo data=d}{Masinos tipas=van}{svoris=2,5}}",
        "{{marsrutas=1}{note=a=b}{sustojimo data=d}{Masinos tipas=van}{svoris=1}}",
    ]
    base = write_tables(spark, str(tmp_path / "in"), lines=lines)
    out = str(tmp_path / "stops")
    stops = logs.ingest_stops(spark, base, "weight", out)
    assert [tuple(r) for r in stops.collect()] == [(1, 0, "1", "d", "van", 2.5)]
    rejects = sorted(tuple(r) for r in spark.read.parquet(out).where("outcome = 'rejected'").select("line_id", "pos", "reason").collect())
    assert rejects == [(2, 0, "bad_weight"), (3, 0, "several_equals")]
    assert rec.SEVERAL_EQUALS == "several_equals"
