"""Per-vehicle-type fits, their residuals, plots data and the stored model table.

The three fits read the stored table of typed stops instead of the log when
``stops`` is given, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parse import duration_minutes, to_integer, to_number
from fleetlens.operators import regression as reg
from fleetlens.operators.records import LOG_KEYS, route_fields
from fleetlens.operators.rollup import ROUTE_DAY, join_route_days, top_k_per_group
from fleetlens.plans.common import route_summary, stop_log
from fleetlens.plans.route_days import (
    route_day_price_labels, route_day_time_training, route_day_weight_labels,
)
from fleetlens.sources.paths import fresh_dir

MODEL_COLUMNS = ("vehicle_type", "n", "slope", "intercept", "rmse", "r2")

# Each fit: its training table, feature column and label column.
FITS = {
    "time_vs_weight": (route_day_time_training, "weight", "total_minutes"),
    "total_weight_vs_weight": (route_day_weight_labels, "weight", "total_weight"),
    "price_vs_parcels": (route_day_price_labels, "parcel_count", "total_price"),
}


def _fit(spark: SparkSession, base_dir: str, variant: str, stops: DataFrame | None) -> DataFrame:
    training, x, y = FITS[variant]
    return reg.fit_by_group(training(spark, base_dir, stops), "vehicle_type", x, y).select(*MODEL_COLUMNS)


def time_vs_weight(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Per vehicle type: route minutes against the route-day's total weight."""
    return _fit(spark, base_dir, "time_vs_weight", stops)


def total_weight_vs_weight(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Per vehicle type: reported route weight against the route-day's total weight."""
    return _fit(spark, base_dir, "total_weight_vs_weight", stops)


def price_vs_parcels(spark: SparkSession, base_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Per vehicle type: route price against the route-day's total parcel count."""
    return _fit(spark, base_dir, "price_vs_parcels", stops)


def fit_linear_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fit of route minutes against total weight over all vehicle types."""
    return reg.fit_linear(route_day_time_training(spark, base_dir), "weight", "total_minutes")


def _residuals(spark: SparkSession, base_dir: str, variant: str) -> DataFrame:
    training, x, y = FITS[variant]
    rows = training(spark, base_dir)
    models = reg.fit_by_group(rows, "vehicle_type", x, y)
    out = reg.residuals(rows, models, "vehicle_type", x, y)
    return out.select("route", "stop_date", "vehicle_type", x, y, "prediction", "residual")


def residuals_time_vs_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time-against-weight training row with its prediction and residual."""
    return _residuals(spark, base_dir, "time_vs_weight")


def residuals_total_weight_vs_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reported-weight training row with its prediction and residual."""
    return _residuals(spark, base_dir, "total_weight_vs_weight")


def residuals_price_vs_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price training row with its prediction and residual."""
    return _residuals(spark, base_dir, "price_vs_parcels")


def residual_outliers_time_vs_weight(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per vehicle type, the ``k`` training route-days with the largest absolute residual."""
    res = residuals_time_vs_weight(spark, base_dir)
    order = [F.abs("residual").desc(), F.col("route").asc(), F.col("stop_date").asc(), F.col("total_minutes").asc()]
    return top_k_per_group(res, "vehicle_type", order, k).select(
        "vehicle_type", "rank", "route", "stop_date", "weight", "total_minutes", "residual"
    )


def scatter_bins_time_vs_weight(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Per vehicle type, a 2-D histogram of route minutes (label) against weight."""
    return reg.scatter_bins(route_day_time_training(spark, base_dir), "vehicle_type", "total_minutes", "weight", bins)


def training_trace_time_vs_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle type, iterations and objective history of MLlib's time-against-weight fit."""
    return reg.training_trace(route_day_time_training(spark, base_dir), "vehicle_type", "weight", "total_minutes")


def route_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three per-type fits in one pass over each input, tagged by variant.

    The log is parsed once with both measures. One conditional rollup gives,
    per route-day, the weight total and first type over records with a valid
    weight and the parcel total and first type over records with a valid
    parcel count. One join attaches the summary's three labels, and one
    aggregation keyed by (variant, vehicle type) fits all models. The rows
    are the same as those of the three separate fits.
    """
    keys = {k: LOG_KEYS[k] for k in ("route", "stop_date", "vehicle_type")}
    keys.update({"_w": LOG_KEYS["weight_text"], "_p": LOG_KEYS["parcel_text"]})
    recs = route_fields(stop_log(spark, base_dir), keys)
    complete = (
        ~F.col("several_equals") & F.col("route").isNotNull()
        & F.col("stop_date").isNotNull() & F.col("vehicle_type").isNotNull()
    )
    typed = recs.where(complete).select(
        *ROUTE_DAY, "vehicle_type", F.struct("line_id", "pos").alias("_seq"),
        to_number("_w").alias("_weight"), to_integer("_p").alias("_parcels"),
    )
    days = typed.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", F.when(F.col("_weight").isNotNull(), F.col("_seq"))).alias("w_type"),
        F.sum("_weight").alias("weight"),
        F.min_by("vehicle_type", F.when(F.col("_parcels").isNotNull(), F.col("_seq"))).alias("p_type"),
        F.sum("_parcels").alias("parcel_count"),
    )
    s = route_summary(spark, base_dir).select(
        *ROUTE_DAY,
        duration_minutes("total_time").cast("double").alias("total_minutes"),
        to_number("total_weight", "float").cast("double").alias("total_weight"),
        to_number("total_price", "float").cast("double").alias("total_price"),
    )
    s = s.where(F.col("total_minutes").isNotNull() | F.col("total_weight").isNotNull() | F.col("total_price").isNotNull())
    joined = join_route_days(days, s)

    def point(variant: str, vtype: str, x: str, y: str):
        return F.struct(
            F.lit(variant).alias("variant"), F.col(vtype).alias("vehicle_type"),
            F.col(x).cast("double").alias("x"), F.col(y).alias("y"),
        )

    stacked = joined.select(
        F.explode(F.array(
            point("time_vs_weight", "w_type", "weight", "total_minutes"),
            point("total_weight_vs_weight", "w_type", "weight", "total_weight"),
            point("price_vs_parcels", "p_type", "parcel_count", "total_price"),
        )).alias("_p")
    ).select("_p.*").where(F.col("vehicle_type").isNotNull())
    return reg.fit_by_group(stacked, ["variant", "vehicle_type"], "x", "y").select("variant", *MODEL_COLUMNS)


def route_models_all(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit all three variants from the raw inputs, store the model table, return it."""
    out_dir = out_dir or fresh_dir(spark, "route-models")
    route_models(spark, base_dir).coalesce(1).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
