"""The command-line runner and the job catalog."""

from __future__ import annotations

from fleetlens.__main__ import main
from fleetlens.jobs import catalog
from fleetlens.plans import result_sql_names


def test_catalog_covers_every_job_with_result_sql():
    streamed = {"stop_log_stream_ingest", "route_day_totals_stream", "weight_group_stats_stream", "word_count_stream"}
    assert set(result_sql_names()) - streamed <= set(catalog())


def test_cli_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "stats")
    main(["weight_group_stats", f"{data_dir}/sf0.001", out])
    got = spark.read.parquet(out)
    assert got.columns == ["weight_group", "count", "sum", "mean", "min", "max"]
    assert got.count() > 0
