"""Table access and shared building blocks of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parse import duration_minutes, to_number
from fleetlens.operators.records import route_stops
from fleetlens.operators.rollup import route_day_totals
from fleetlens.sources.io import read_table, spread

STOP_LOG = "stop_log"
ROUTE_SUMMARY = "route_summary"
TEXT_LINES = "text_lines"


def stop_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop log lines: only the id and the text are ever read."""
    return spread(read_table(spark, base_dir, STOP_LOG).select("line_id", "value"), "line_id")


def route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ROUTE_SUMMARY)


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TEXT_LINES)


def weight_stops(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Accepted stop records of the route reading, weight variant, from stored ``stops`` if given."""
    if stops is not None:
        return stops.where("weight is not null").drop("parcel_count")
    return route_stops(stop_log(spark, base_dir), "weight")


def parcel_stops(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Accepted stop records of the route reading, parcel-count variant, from stored ``stops`` if given."""
    if stops is not None:
        return stops.where("parcel_count is not null").drop("weight")
    return route_stops(stop_log(spark, base_dir), "parcel_count")


def weight_days(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Route-day weight totals with the first record's vehicle type."""
    return route_day_totals(weight_stops(spark, base_dir, stops), "weight")


def parcel_days(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Route-day parcel totals with the first record's vehicle type."""
    return route_day_totals(parcel_stops(spark, base_dir, stops), "parcel_count")


def summary_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary rows with a usable duration: ``route, stop_date, total_minutes``."""
    s = route_summary(spark, base_dir)
    return s.select("route", "stop_date", duration_minutes("total_time").alias("total_minutes")).where(
        F.col("total_minutes").isNotNull()
    )


def summary_number(spark: SparkSession, base_dir: str, col: str) -> DataFrame:
    """Summary rows whose ``col`` is a decimal number, as a 32-bit float."""
    s = route_summary(spark, base_dir)
    return s.select("route", "stop_date", to_number(col, "float").alias(col)).where(F.col(col).isNotNull())


def store_outcomes(parsed: DataFrame, path: str) -> DataFrame:
    """Write a parse in one pass, accepted and rejected records as two partitions, and read it back.

    The schema is passed on, as a parse without records leaves no file to read it from.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    rows = parsed.withColumn("outcome", outcome)
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return parsed.sparkSession.read.schema(rows.schema).parquet(path)


def accepted_part(stored: DataFrame) -> DataFrame:
    """The accepted records of a stored parse (partition pruning skips the others)."""
    return stored.where("outcome = 'accepted'").drop("outcome")


__all__ = [
    "accepted_part",
    "parcel_days",
    "parcel_stops",
    "route_summary",
    "stop_log",
    "store_outcomes",
    "summary_minutes",
    "summary_number",
    "text_lines",
    "weight_days",
    "weight_stops",
]
