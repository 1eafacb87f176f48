"""Jobs over the stop log alone: ingestion, rejects, record-level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import sql
from fleetlens.functions.text import strip_ws
from fleetlens.operators import records as rec
from fleetlens.operators.records import LOG_KEYS
from fleetlens.operators.rollup import group_stats, quantiles_by_group
from fleetlens.plans.common import STOP_LOG, accepted_part, stop_log, store_outcomes, weight_stops
from fleetlens.sources.io import read_table, spread
from fleetlens.sources.paths import fresh_dir

STOP_COLUMNS = ("line_id", "pos", "route", "stop_date", "vehicle_type")


def ingest_stops(spark: SparkSession, base_dir: str, measure: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log once, store typed stops and rejects apart, return the typed stops.

    Rejected records are kept with ``line_id``, ``pos`` and ``reason`` in the
    ``outcome=rejected`` part of the same folder.
    """
    out_dir = out_dir or fresh_dir(spark, f"stops-{measure}")
    stored = store_outcomes(rec.parse_route_records(stop_log(spark, base_dir), measure), out_dir)
    return accepted_part(stored).select(*STOP_COLUMNS, measure)


def ingest_route_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop records with weight; the table the route fits start from."""
    return ingest_stops(spark, base_dir, "weight")


def ingest_parcel_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop records with parcel count; the table the price fit starts from."""
    return ingest_stops(spark, base_dir, "parcel_count")


def weight_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lenient weight reading; rejected records are stored apart with a reason."""
    out_dir = out_dir or fresh_dir(spark, "weight-records")
    stored = store_outcomes(rec.parse_weight_records(stop_log(spark, base_dir)), out_dir)
    return accepted_part(stored).select("line_id", "pos", "weight_group", "weight")


def explode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split into its records, with positions."""
    return rec.explode_records(stop_log(spark, base_dir))


def extract_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text of the six known keys in every readable record."""
    return rec.extract_fields(stop_log(spark, base_dir))


def route_date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite route-day ID, date and date length per record with both keys."""
    return rec.route_date_keys(stop_log(spark, base_dir))


def log_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records and lines per reason, route reading with weights."""
    return rec.reject_report(rec.rejected(rec.parse_route_records(stop_log(spark, base_dir), "weight")))


def weight_record_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records and lines per reason, lenient weight reading."""
    return rec.reject_report(rec.rejected(rec.parse_weight_records(stop_log(spark, base_dir))))


def _weight_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.weight_records(stop_log(spark, base_dir))


def weight_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean, min and max of stop weight per weight group."""
    return group_stats(_weight_records(spark, base_dir), "weight_group", "weight")


def weight_group_stats_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight-group statistics with min/max as the smaller/larger of sum and count."""
    return group_stats(_weight_records(spark, base_dir), "weight_group", "weight", compat=True)


def approx_weight_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weight per weight group."""
    return quantiles_by_group(_weight_records(spark, base_dir), "weight_group", "weight")


def weight_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle type over complete records: records, sum, mean, min, max of weight."""
    stats = group_stats(weight_stops(spark, base_dir), "vehicle_type", "weight")
    return stats.withColumnRenamed("count", "records")


def duplicate_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts sent more than once: first line holding each, copies, the text.

    Blank lines are ignored. One aggregation on the text, combined before the
    shuffle, so each text leaves a map task once.
    """
    lines = read_table(spark, base_dir, STOP_LOG).select("line_id", "value").where(strip_ws("value") != "")
    groups = lines.groupBy("value").agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_line_id", "copies", "value")


def first_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` log lines by line id (a per-split top-n; no spreading needed)."""
    lines = read_table(spark, base_dir, STOP_LOG).select("line_id", "value")
    return rec.first_rows(lines, n).select("line_id", "value")


# An ISO date: four, two and two digits.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _stop_log_with(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, base_dir, STOP_LOG).select("line_id", "value", *cols), "line_id")


def log_quality_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending terminal: lines, blank lines and what the route reading made of their records.

    ``records`` counts every record of the route reading, ``accepted`` the
    typed stops, ``several_equals`` and ``bad_weight`` the rejects and
    ``incomplete`` the records dropped for a missing key. A NULL source is a
    group of its own. One pass over the log and one aggregation whose
    partial step runs before the shuffle, so the busiest terminal costs one
    row per map task.
    """
    lines = _stop_log_with(spark, base_dir, "source").withColumn(
        "_blank", (strip_ws("value") == "").cast("int")
    )
    keys = {k: LOG_KEYS[k] for k in ("route", "stop_date", "vehicle_type", "weight_text")}
    recs = rec.route_fields(lines, keys, carry=("source", "_blank"))
    complete = (
        F.col("route").isNotNull() & F.col("stop_date").isNotNull()
        & F.col("vehicle_type").isNotNull() & F.col("weight_text").isNotNull()
    )
    weight = F.expr(sql.to_number("weight_text"))
    status = (
        F.when(F.col("several_equals"), F.lit("several_equals"))
        .when(~complete, F.lit("incomplete"))
        .when(weight.isNull(), F.lit("bad_weight"))
        .otherwise(F.lit("accepted"))
    )
    flagged = recs.select("source", "pos", "_blank", status.alias("_status"))

    def count_if(cond):
        return F.sum(cond.cast("long")).alias

    first = F.col("pos") == 0
    return flagged.groupBy("source").agg(
        count_if(first)("lines"),
        count_if(first & (F.col("_blank") == 1))("blank_lines"),
        F.count(F.lit(1)).alias("records"),
        count_if(F.col("_status") == "accepted")("accepted"),
        count_if(F.col("_status") == "several_equals")("several_equals"),
        count_if(F.col("_status") == "bad_weight")("bad_weight"),
        count_if(F.col("_status") == "incomplete")("incomplete"),
    )


def _typed_with_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop records of the route reading with their line's arrival lag in days."""
    lines = _stop_log_with(spark, base_dir, "received_at")
    keys = {k: LOG_KEYS[k] for k in ("route", "stop_date", "vehicle_type", "weight_text")}
    recs = rec.route_fields(lines, keys, carry=("received_at",))
    weight = F.expr(sql.to_number("weight_text"))
    stops = recs.where(
        ~F.col("several_equals") & F.col("route").isNotNull() & F.col("stop_date").isNotNull()
        & F.col("vehicle_type").isNotNull() & weight.isNotNull()
    )
    stop_day = F.when(F.col("stop_date").rlike(ISO_DATE), F.col("stop_date").try_cast("date"))
    return stops.select(
        "line_id", "route", "stop_date", weight.alias("weight"),
        F.datediff(F.to_date("received_at"), stop_day).alias("lag_days"),
    )


def late_route_days(spark: SparkSession, base_dir: str, days: int = 1) -> DataFrame:
    """Route-days that received records more than ``days`` days after their stop date.

    Per such route-day: the late records, the weight they added and the
    route-day's total weight. A total published on the day after the stops
    would have missed exactly these records. Stop dates that are not ISO
    dates have no lag and never count as late.
    """
    late = F.col("lag_days") > days
    agg = _typed_with_lag(spark, base_dir).groupBy("route", "stop_date").agg(
        F.sum(late.cast("long")).alias("late_records"),
        F.sum(F.when(late, F.col("weight"))).alias("late_weight"),
        F.sum("weight").alias("weight"),
    )
    return agg.where(F.col("late_records") > 0)


def arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after its stop date each typed stop record arrived.

    Per lag in whole days (arrival date minus stop date; NULL when the stop
    date is not an ISO date): records and distinct lines. This sizes how far
    back streamed route-day totals keep changing.
    """
    return _typed_with_lag(spark, base_dir).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("line_id").alias("lines")
    )
