"""Streaming jobs: same answers as the batch jobs, across batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import records as rec
from fleetlens.operators.rollup import group_stats, route_day_totals
from fleetlens.operators.words import word_count
from fleetlens.streaming import jobs as st

from tests.helpers import same_rows

SCHEMA = "line_id bigint, value string"


def _land(lines, landing: str, first: int, last: int, files: int) -> None:
    """Append lines with ``first <= line_id < last`` to the landing folder as ``files`` files."""
    part = lines.where((F.col("line_id") >= first) & (F.col("line_id") < last))
    part.repartitionByRange(files, "line_id").write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def log_lines(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/stop_log.parquet").select("line_id", "value")


def test_route_day_totals_survive_restart(spark, log_lines, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    top = log_lines.agg(F.max("line_id")).first()[0] + 1
    # Lines arrive late and out of order: the second half lands first.
    _land(log_lines, landing, top // 2, top, 3)
    _run(st.run_route_day_totals_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    _land(log_lines, landing, 0, top // 2, 4)
    # A restart on the same checkpoint picks up only the new files.
    _run(st.run_route_day_totals_stream(st.lines_stream(spark, landing, SCHEMA, 2), out, ckpt))
    # Running again with nothing new changes nothing.
    _run(st.run_route_day_totals_stream(st.lines_stream(spark, landing, SCHEMA, 2), out, ckpt))
    got = st.latest_rows(spark, out, ["route", "stop_date"]).select("route", "stop_date", "vehicle_type", "weight")
    want = route_day_totals(rec.route_stops(log_lines, "weight"))
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_weight_group_stats_stream(spark, log_lines, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(log_lines, landing, 0, 1 << 62, 5)
    _run(st.run_weight_group_stats_stream(st.lines_stream(spark, landing, SCHEMA, 2), out, ckpt))
    got = st.weight_group_stats_view(st.latest_rows(spark, out, ["weight_group"]))
    want = group_stats(rec.weight_records(log_lines), "weight_group", "weight")
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_word_count_stream(spark, data_dir, tmp_path):
    notes = spark.read.parquet(f"{data_dir}/sf0.01/text_lines.parquet").select("line_id", "value")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(notes, landing, 0, 800, 2)
    _run(st.run_word_count_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    _land(notes, landing, 800, 1 << 62, 3)
    _run(st.run_word_count_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    got = st.latest_rows(spark, out, ["word"]).select("word", "count")
    ok, why = same_rows(got.collect(), word_count(notes).collect())
    assert ok, why


def test_ingest_stream_is_exactly_once(spark, log_lines, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(log_lines, landing, 0, 5000, 2)
    _run(st.run_ingest_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    _land(log_lines, landing, 5000, 1 << 62, 3)
    _run(st.run_ingest_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    _run(st.run_ingest_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt))
    stored = spark.read.parquet(out)
    got = stored.where("outcome = 'accepted'").select("line_id", "pos", "route", "stop_date", "vehicle_type", "weight")
    want = rec.route_stops(log_lines, "weight")
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why
    rejects = stored.where("outcome = 'rejected'").select("line_id", "pos", "reason")
    ok, why = same_rows(rejects.collect(), rec.rejected(rec.parse_route_records(log_lines, "weight")).collect())
    assert ok, why
    assert os.path.isdir(os.path.join(out, "_spark_metadata"))


def test_latest_rows_folds_replayed_batches(spark, tmp_path):
    table = str(tmp_path / "log")
    write = st._update_log_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    # A replay of batch 1 appends the same rows again.
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    got = sorted(tuple(r) for r in st.latest_rows(spark, table, ["k"]).collect())
    assert got == [("a", 5), ("b", 2)]


def test_compact_writes_the_current_table(spark, tmp_path):
    table, snap, snap2 = str(tmp_path / "log"), str(tmp_path / "snap"), str(tmp_path / "snap2")
    write = st._update_log_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("b", 7)], "k string, v bigint"), 1)
    got = sorted(tuple(r) for r in st.compact(spark, table, ["k"], snap).collect())
    assert got == [("a", 1), ("b", 7)]
    # Later batches: reading from the snapshot sees them, and a new snapshot builds on the old.
    write(spark.createDataFrame([("a", 9), ("c", 3)], "k string, v bigint"), 2)
    want = [("a", 9), ("b", 7), ("c", 3)]
    assert sorted(tuple(r) for r in st.latest_rows(spark, table, ["k"], snap).collect()) == want
    assert sorted(tuple(r) for r in st.compact(spark, table, ["k"], snap2, previous_snapshot=snap).collect()) == want
    assert sorted(tuple(r) for r in st.latest_rows(spark, table, ["k"], snap2).collect()) == want


def test_continuous_trigger_keeps_the_table_current(spark, data_dir, tmp_path):
    notes = spark.read.parquet(f"{data_dir}/sf0.01/text_lines.parquet").select("line_id", "value")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(notes, landing, 0, 500, 1)
    query = st.run_word_count_stream(st.lines_stream(spark, landing, SCHEMA, 1), out, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        _land(notes, landing, 500, 1 << 62, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = st.latest_rows(spark, out, ["word"]).select("word", "count")
    ok, why = same_rows(got.collect(), word_count(notes).collect())
    assert ok, why


def test_rows_that_join_a_batch_after_compaction_are_read(spark, tmp_path):
    table, snap = str(tmp_path / "log"), str(tmp_path / "snap")
    add = lambda k, v: spark.createDataFrame([(k, v, 1)], "k string, v int, batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(table)
    add("a", 1)
    st.compact(spark, table, ["k"], snap)
    add("b", 2)
    assert sorted(tuple(r) for r in st.latest_rows(spark, table, ["k"], snap).collect()) == [("a", 1), ("b", 2)]
