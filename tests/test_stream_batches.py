"""Tables of many small files are streamed in few micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import logs, route_days, streams, words
from fleetlens.streaming import jobs as st

from tests.fixtures import STOP_LINES, SUMMARY_ROWS, SUMMARY_SCHEMA
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Made-up tables, each a folder with one file for every row."""
    folder = tmp_path_factory.mktemp("tables")
    rows = {
        "stop_log": spark.createDataFrame([*enumerate(STOP_LINES)], "line_id bigint, value string"),
        "text_lines": spark.createDataFrame([(0, "a b"), (1, "b"), (2, "c a"), (3, ""), (4, "b")], "line_id bigint, value string"),
        "summary_deliveries": spark.createDataFrame([(i, *row) for i, row in enumerate(SUMMARY_ROWS)], f"line_id bigint, {SUMMARY_SCHEMA}"),
    }
    for table, df in rows.items():
        dated = df.withColumn("received_at", F.expr("timestamp '2018-01-04 08:00:00' + make_interval(0, 0, 0, int(line_id))"))
        dated.repartitionByRange(df.count(), "line_id").write.parquet(f"{folder}/{table}.parquet")
        assert len(list((folder / f"{table}.parquet").glob("*.parquet"))) >= 5
    return str(folder)


@pytest.fixture()
def batches(monkeypatch, tmp_path):
    """A function: how many micro-batches each stream of this test has finished."""
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, name: str(tmp_path / name))
    return lambda: [sum(f.isdigit() for f in os.listdir(p / "commits")) for p in tmp_path.glob("*-progress")]


@pytest.mark.parametrize(
    "stream, whole",
    [
        (streams.word_count_stream, words.word_count),
        (streams.route_day_totals_stream, route_days.route_day_weight_totals),
        (streams.weight_group_stats_stream, logs.weight_group_stats),
        (streams.stop_log_stream_ingest, logs.ingest_route_stops),
    ],
)
def test_streams_of_one_table(spark, many_files, batches, stream, whole):
    got = stream(spark, many_files)
    assert batches() == [1]
    want = whole(spark, many_files)
    ok, why = same_rows(got.select(want.columns).collect(), want.collect())
    assert ok, why


@pytest.mark.parametrize("stream", [streams.word_count_stream, streams.route_day_totals_stream, streams.weight_group_stats_stream])
def test_state_partitions_do_not_grow_with_shuffles(spark, many_files, batches, monkeypatch, tmp_path, stream):
    monkeypatch.setattr(st, "STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        stream(spark, many_files)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (progress,) = tmp_path.glob("*-progress")
    assert sorted(p.name for p in (progress / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
