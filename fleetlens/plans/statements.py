"""What deliveries cost, stated by month so that a closed month never changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.parse import to_number
from fleetlens.operators.rollup import ROUTE_DAY
from fleetlens.plans.facts import summary_deliveries, summary_versions
from fleetlens.sources.paths import fresh_dir

SCHEMA = "route string, new_days long, new_price double, changed_days long, old_price double, changed_price double, amount double, month string"


def price_statements(deliveries: DataFrame) -> DataFrame:
    """Per month and route, the prices that became known in it and those that it changed.

    A correction counts in the month it arrived in, not in that of the delivery.
    """
    month = F.date_format("valid_from", "yyyy-MM").alias("month")
    price = F.struct("version", to_number("total_price").alias("price"))
    newest = summary_versions(deliveries).groupBy(*ROUTE_DAY, month).agg(F.max_by(price, "version").alias("newest"))
    by_month = Window.partitionBy(*ROUTE_DAY).orderBy("month")
    ends = newest.withColumn("now", F.max("newest").over(by_month)["price"]).withColumn("before", F.lag("now").over(by_month))
    now, before = F.col("now"), F.col("before")
    is_new, is_changed = before.isNull() & now.isNotNull(), before.isNotNull() & ~before.eqNullSafe(now)
    total = lambda which, value: F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))
    sums = ends.groupBy("month", "route").agg(
        F.count_if(is_new).alias("new_days"), total(is_new, now).alias("new_price"),
        F.count_if(is_changed).alias("changed_days"), total(is_changed, before).alias("old_price"), total(is_changed, now).alias("changed_price"),
    )
    amount = F.round(F.col("new_price") + F.col("changed_price") - F.col("old_price"), 2)
    return sums.where("new_days > 0 or changed_days > 0").withColumn("amount", amount)


def read_statements(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(table).select("month", *(c.split()[0] for c in SCHEMA.split(", ")[:-1]))


def monthly_price_statements(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the statements of all months, a folder for each, and return them."""
    table = table or fresh_dir(spark, "price-statements")
    price_statements(summary_deliveries(spark, base_dir)).write.mode("errorifexists").partitionBy("month").parquet(table)
    return read_statements(spark, table)


def add_month(spark: SparkSession, base_dir: str, table: str, month: str) -> DataFrame:
    """Write the statements of one more month (``YYYY-MM``) to ``table`` and return them all.

    A month that has been written already is an error, so it can't change.
    """
    rows = price_statements(summary_deliveries(spark, base_dir)).where(F.col("month") == month).drop("month")
    rows.write.mode("errorifexists").parquet(f"{table}/month={month}")
    return read_statements(spark, table)
