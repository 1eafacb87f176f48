"""Jobs over route-days: rollups, vehicle types, joins with the summary.

Jobs that take ``stops`` read the stored table of typed stops instead of the
log when it is given, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parse import to_number
from fleetlens.operators import rollup
from fleetlens.operators.transforms import select_group
from fleetlens.plans.common import (
    parcel_days, route_summary, summary_minutes, summary_number, weight_days, weight_stops,
)

DAY_COLUMNS = ("route", "stop_date", "vehicle_type")


def route_day_weight_totals(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Per route-day: total weight and the vehicle type of its first record."""
    return weight_days(spark, base_dir, stops)


def route_day_parcel_totals(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Per route-day: total parcel count and the vehicle type of its first record."""
    return parcel_days(spark, base_dir, stops)


def vehicle_types_before_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicle types of complete stop records."""
    return rollup.vehicle_types(weight_stops(spark, base_dir))


def vehicle_types_after_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicle types that label at least one route-day."""
    return rollup.vehicle_types(weight_days(spark, base_dir))


def mixed_type_route_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-days whose records name several vehicle types, with the assigned one."""
    return rollup.mixed_type_route_days(weight_stops(spark, base_dir))


def daily_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stop date and vehicle type: route-days and their total weight."""
    return rollup.daily_type_totals(weight_days(spark, base_dir))


def route_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route: days run, first and last date text, total weight."""
    return rollup.route_activity(weight_days(spark, base_dir))


def approx_distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct routes per vehicle type over route-days."""
    return rollup.distinct_values(weight_days(spark, base_dir), "vehicle_type", "route")


def heaviest_route_days(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` route-days with the largest total weight."""
    order = [F.col("weight").desc(), F.col("route").asc(), F.col("stop_date").asc()]
    return rollup.top_k(weight_days(spark, base_dir), order, k).select(
        "rank", "route", "stop_date", "vehicle_type", "weight"
    )


def select_vehicle_type(spark: SparkSession, base_dir: str, vehicle_type: str = "truck") -> DataFrame:
    """Route-days of one vehicle type: key and total weight."""
    return select_group(weight_days(spark, base_dir), "vehicle_type", vehicle_type, ["route", "stop_date", "weight"])


def _summary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_summary(spark, base_dir).select("route", "stop_date").where(
        F.col("route").isNotNull() & F.col("stop_date").isNotNull()
    )


def unmatched_route_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-days of the log with no summary row of the same key texts."""
    return weight_days(spark, base_dir).join(_summary_keys(spark, base_dir), ["route", "stop_date"], "left_anti")


def orphan_summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary key pairs with no route-day in the log, with their row counts."""
    counts = _summary_keys(spark, base_dir).groupBy("route", "stop_date").agg(F.count(F.lit(1)).alias("rows"))
    days = weight_days(spark, base_dir).select("route", "stop_date")
    return counts.join(days, ["route", "stop_date"], "left_anti")


def route_day_time_training(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Route-day weight totals joined to summary rows with a usable duration."""
    joined = rollup.join_route_days(weight_days(spark, base_dir, stops), summary_minutes(spark, base_dir))
    return joined.select(*DAY_COLUMNS, "weight", "total_minutes")


def route_day_weight_labels(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Route-day weight totals joined to summary rows with a numeric reported weight."""
    joined = rollup.join_route_days(weight_days(spark, base_dir, stops), summary_number(spark, base_dir, "total_weight"))
    return joined.select(*DAY_COLUMNS, "weight", "total_weight")


def route_day_price_labels(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Route-day parcel totals joined to summary rows with a numeric price."""
    joined = rollup.join_route_days(parcel_days(spark, base_dir, stops), summary_number(spark, base_dir, "total_price"))
    return joined.select(*DAY_COLUMNS, "parcel_count", "total_price")


def summary_weight_drift(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Summary rows whose reported weight disagrees with the log's summed stop weight.

    Each route-day of the log is paired with every summary row of the same
    key texts whose reported weight is a number. A pair is reported when the
    two differ by more than ``tolerance`` of the log's total (any difference
    when that total is 0), with the difference and the ratio of reported to
    logged weight (NULL when the logged total is 0). The test rounds both
    sides to six decimals, so a pair right at the threshold does not flip
    with the summation order of the logged weights.
    """
    reported = route_summary(spark, base_dir).select(
        "route", "stop_date", to_number("total_weight").alias("reported_weight")
    ).where(F.col("reported_weight").isNotNull())
    pairs = rollup.join_route_days(weight_days(spark, base_dir), reported)
    difference = F.col("reported_weight") - F.col("weight")
    out = pairs.select(
        *DAY_COLUMNS, "weight", "reported_weight",
        difference.alias("difference"),
        F.when(F.col("weight") != 0, F.col("reported_weight") / F.col("weight")).alias("ratio"),
    )
    return out.where(F.abs(F.round("difference", 6)) > F.lit(tolerance) * F.abs(F.round("weight", 6)))
