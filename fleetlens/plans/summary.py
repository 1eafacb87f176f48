"""Jobs over the route summary alone: typing, conflicts, rejects, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parse import duration_minutes, is_decimal, is_duration, route_day_id as make_id, to_number
from fleetlens.plans.common import route_summary
from fleetlens.sources.io import read_csv, write_csv
from fleetlens.sources.paths import fresh_dir

SUMMARY_COLUMNS = ("route", "stop_date", "m", "total_distance", "total_weight", "total_time", "total_price")


def route_summary_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every summary row with minutes, reported weight and price as numbers."""
    s = route_summary(spark, base_dir)
    return s.select(
        "route",
        "stop_date",
        duration_minutes("total_time").alias("total_minutes"),
        to_number("total_weight").alias("total_weight"),
        to_number("total_price").alias("total_price"),
    )


def route_day_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The composite route-day ID of every summary row."""
    s = route_summary(spark, base_dir)
    return s.select("route", "stop_date", make_id("route", "stop_date").alias("id"))


def duration_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every summary duration text with its value in minutes (NULL if unusable)."""
    s = route_summary(spark, base_dir)
    return s.select("total_time", duration_minutes("total_time").alias("total_minutes"))


def to_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported weight and price texts with their numeric values (NULL if not numbers)."""
    s = route_summary(spark, base_dir)
    return s.select(
        "total_weight", "total_price",
        to_number("total_weight").alias("weight"), to_number("total_price").alias("price"),
    )


def labeled_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary rows with a usable duration, in minutes."""
    s = route_summary(spark, base_dir)
    return s.select("route", "stop_date", duration_minutes("total_time").alias("total_minutes")).where(
        F.col("total_minutes").isNotNull()
    )


def route_summary_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary rows holding an unreadable duration, weight or price (NULL is not bad)."""
    s = route_summary(spark, base_dir)
    flagged = s.select(
        "route",
        "stop_date",
        (F.col("total_time").isNotNull() & ~is_duration("total_time")).alias("bad_time"),
        (F.col("total_weight").isNotNull() & ~is_decimal("total_weight")).alias("bad_weight"),
        (F.col("total_price").isNotNull() & ~is_decimal("total_price")).alias("bad_price"),
    )
    return flagged.where(F.col("bad_time") | F.col("bad_weight") | F.col("bad_price"))


def route_summary_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-days on two or more summary rows, with rows and distinct versions.

    Two shuffles: rows are counted per full row first, so identical copies
    collapse map-side, then versions and rows are summed per route-day.
    """
    s = route_summary(spark, base_dir).where(F.col("route").isNotNull() & F.col("stop_date").isNotNull())
    per_version = s.groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_version.groupBy("route", "stop_date").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_day.where(F.col("rows") >= 2)


def export_frame(summary: DataFrame) -> DataFrame:
    """The exported columns: reported weight and price as text, then the ID."""
    return summary.select("total_weight", "total_price", make_id("route", "stop_date").alias("ID"))


def export_routes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary as a headerless CSV folder and return what was written.

    Nothing is filtered, cast or trimmed. Writing fails and leaves the target
    alone when the folder exists.
    """
    out_dir = out_dir or fresh_dir(spark, "route-export")
    write_csv(export_frame(route_summary(spark, base_dir)), out_dir, header=False)
    return read_csv(spark, out_dir, "total_weight string, total_price string, ID string")
