"""Readers for raw text, route summary CSV and literal rows."""

from __future__ import annotations

from fleetlens.operators import records as rec
from fleetlens.operators.rollup import route_day_totals
from fleetlens.sources import from_values, name_columns, read_route_summary_csv, scan_csv, scan_text

from tests.fixtures import STOP_LINES


def test_scan_text_keeps_line_order_across_splits(spark, tmp_path):
    path = tmp_path / "stops.txt"
    lines = STOP_LINES * 400
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = scan_text(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        got = [r["value"] for r in df.orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == lines


def test_first_type_from_text_files_follows_line_order(spark, tmp_path):
    path = tmp_path / "stops.txt"
    path.write_text("\n".join(STOP_LINES) + "\n", encoding="utf-8")
    lines = scan_text(spark, str(path)).withColumnRenamed("seq", "line_id")
    days = {(r["route"], r["stop_date"]): r["vehicle_type"] for r in route_day_totals(rec.route_stops(lines)).collect()}
    assert days[("102", "2018-01-02")] == "van"


def test_route_summary_csv_matches_columns_by_header(spark, tmp_path):
    # Made-up summary rows with the header in a shuffled column order.
    path = tmp_path / "routes.csv"
    path.write_text(
        "BendraKaina,marsrutas,M,BendrasLaikas,sustojimo data,BendrasSvoris,BendrasAtstumas\n"
        "40.5,101,1,2:10,2018-01-02,131,55\n"
        ",999,2,,2018-01-02,5,10\n",
        encoding="utf-8",
    )
    got = {r["route"]: r for r in read_route_summary_csv(spark, str(path)).collect()}
    assert got["101"]["total_time"] == "2:10" and got["101"]["total_price"] == "40.5"
    assert got["999"]["total_price"] is None and got["999"]["total_time"] is None
    raw = scan_csv(spark, str(path))
    assert set(raw.columns) == {"BendraKaina", "marsrutas", "M", "BendrasLaikas", "sustojimo data", "BendrasSvoris", "BendrasAtstumas"}
    assert all(dict(raw.dtypes)[c] == "string" for c in raw.columns)


def test_literal_rows_and_column_names(spark):
    df = from_values(spark, [("b",), ("a",), ("c",)], "value string")
    named = name_columns(df.selectExpr("value", "1"), ["word", "one"])
    assert sorted(tuple(r) for r in named.collect()) == [("a", 1), ("b", 1), ("c", 1)]
