"""Plan checks: no Python in the hot path, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import records as rec
from fleetlens.operators.rollup import route_day_totals
from fleetlens.plans import logs, models, route_days, summary, words

from tests.helpers import same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        logs.weight_group_stats,
        logs.log_reject_report,
        route_days.route_day_weight_totals,
        route_days.route_day_time_training,
        models.time_vs_weight,
        models.price_vs_parcels,
        models.residual_outliers_time_vs_weight,
        summary.route_summary_typed,
        words.word_count,
        words.top_words,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_stop_log_scan_reads_two_columns(spark, data_dir):
    plan = plan_of(route_days.route_day_weight_totals(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_summary_scan_is_pruned(spark, data_dir):
    plan = plan_of(models.time_vs_weight(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<route:string,stop_date:string,total_time:string>" in plan


def test_rollup_aggregates_before_the_shuffle(spark, data_dir):
    plan = plan_of(route_days.route_day_weight_totals(spark, f"{data_dir}/sf0.001"))
    assert "partial_min_by" in plan and "partial_sum" in plan


def test_top_per_group_limits_before_the_shuffle(spark, data_dir):
    df = models.residual_outliers_time_vs_weight(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in plan_of(df)


def test_parsed_filters_stay_above_the_explode(spark, data_dir):
    plan = plan_of(rec.parse_route_records(spark.read.parquet(f"{data_dir}/sf0.001/stop_log.parquet"), "weight"))
    generate_at = plan.index("Generate")
    assert "Filter " in plan[:generate_at]
    assert "Filter " not in plan[generate_at:]


def test_rollup_does_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/stop_log.parquet").select("line_id", "value")
    one = route_day_totals(rec.route_stops(lines.coalesce(1), "weight")).collect()
    many = route_day_totals(rec.route_stops(lines.repartition(13, F.rand(5)), "weight")).collect()
    ok, why = same_rows(one, many)
    assert ok, why


def test_log_is_shuffled_first_only_where_the_session_says_so(spark, data_dir):
    from fleetlens.sources.io import LOG_PARTITIONS_KEY, spread

    log = spark.read.parquet(f"{data_dir}/sf0.001/stop_log.parquet")
    assert "Exchange" not in plan_of(spread(log, "line_id"))
    spark.conf.set(LOG_PARTITIONS_KEY, "4")
    try:
        assert "REPARTITION_BY_NUM" in plan_of(spread(log, "line_id"))
    finally:
        spark.conf.unset(LOG_PARTITIONS_KEY)


def test_no_training_row_moves_by_vehicle_type(spark, data_dir):
    """With small broadcasts, as on large data, only partial results are shuffled on the vehicle type."""
    from fleetlens.plans import models

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for job in (models.residuals_time_vs_weight, models.scatter_bins_time_vs_weight, models.residual_outliers_time_vs_weight):
            df = job(spark, f"{data_dir}/sf0.01")
            df.collect()
            lines = plan_of(df).splitlines()
            for at, line in enumerate(lines):
                if "Exchange hashpartitioning(vehicle_type" in line:
                    assert any(x in " ".join(lines[at + 1 : at + 4]) for x in ("partial_", "WindowGroupLimit")), line
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
