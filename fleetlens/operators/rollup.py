"""Aggregations over stop records and route-days.

Every aggregation here is decomposable, so Spark combines rows map-side before
the shuffle. That matters for the busiest route, which carries about a tenth
of all records on a few days: after the partial aggregation it contributes one
row per map task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE_DAY = ("route", "stop_date")


def _order_key(order_cols: Sequence[str]) -> Column:
    if len(order_cols) == 1:
        return F.col(order_cols[0])
    return F.struct(*[F.col(c) for c in order_cols])


def route_day_totals(
    stops: DataFrame,
    measure: str = "weight",
    order_cols: Sequence[str] = ("line_id", "pos"),
    type_col: str = "vehicle_type",
) -> DataFrame:
    """Per route-day: the summed measure and the vehicle type of the first record.

    "First" is the smallest ``order_cols`` value, which makes the answer the
    same whatever the partitioning or merge order. The sum covers every record
    of the route-day whatever its type; the type is not a grouping key.
    """
    return stops.groupBy(*ROUTE_DAY).agg(
        F.min_by(F.col(type_col), _order_key(order_cols)).alias(type_col),
        F.sum(measure).alias(measure),
    ).select(*ROUTE_DAY, type_col, measure)


def vehicle_types(df: DataFrame, type_col: str = "vehicle_type") -> DataFrame:
    """Distinct vehicle type texts."""
    return df.select(type_col).distinct()


def mixed_type_route_days(
    stops: DataFrame, order_cols: Sequence[str] = ("line_id", "pos")
) -> DataFrame:
    """Route-days whose records name two or more vehicle types.

    ``types`` holds the distinct types (a small set per route-day, so the
    collected set stays bounded even for the busiest route), sorted by code
    point; ``first_type`` is the type the rollup assigns.
    """
    agg = stops.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", _order_key(order_cols)).alias("first_type"),
        F.sort_array(F.collect_set("vehicle_type")).alias("types"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.where(F.size("types") >= 2).select(*ROUTE_DAY, "first_type", "types", "records")


def group_stats(df: DataFrame, key: str, value: str, compat: bool = False) -> DataFrame:
    """Count, sum, mean, min and max of ``value`` per ``key`` in one aggregation.

    With ``compat=True`` min and max are the smaller and the larger of the
    group's sum and count, for comparison with earlier reports that published
    those numbers under these names.
    """
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(value).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    mean = (F.col("sum") / F.col("count")).alias("mean")
    if compat:
        n = F.col("count").cast("double")
        return agg.select(
            key, "count", "sum", mean,
            F.least(F.col("sum"), n).alias("min"),
            F.greatest(F.col("sum"), n).alias("max"),
        )
    return agg.select(key, "count", "sum", mean, "min", "max")


def quantiles_by_group(
    df: DataFrame,
    key: str,
    value: str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch.

    The rank error is at most ``1/accuracy`` of the group size; the sketch has
    a fixed size, so a huge group costs no more memory than a small one.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.groupBy(key).agg(q.alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Number of distinct ``value`` texts per ``key``, counted exactly.

    Repeated pairs are dropped before the shuffle, which spreads by pair, so a
    key with most of the rows is no single task's work.
    """
    return df.select(key, value).distinct().groupBy(key).agg(F.count(value).alias("routes"))


def daily_type_totals(days: DataFrame, measure: str = "weight") -> DataFrame:
    """Per stop date and vehicle type: number of route-days and their total."""
    return days.groupBy("stop_date", "vehicle_type").agg(
        F.count(F.lit(1)).alias("route_days"), F.sum(measure).alias(measure)
    )


def route_activity(days: DataFrame, measure: str = "weight") -> DataFrame:
    """Per route: days run, first and last stop date text, total measure.

    Route-days are unique per (route, stop_date), so counting rows counts
    distinct dates without a second shuffle.
    """
    return days.groupBy("route").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("stop_date").alias("first_date"),
        F.max("stop_date").alias("last_date"),
        F.sum(measure).alias(measure),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition, so only ``k * partitions`` rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group with most of the rows still ships only ``k`` rows per
    map task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def join_route_days(days: DataFrame, summary: DataFrame) -> DataFrame:
    """Inner equi-join of route-days and summary rows on the two key texts.

    NULL keys match nothing and each matching summary row gives one output
    row. No broadcast is forced: both sides grow with the data, and AQE picks
    a broadcast at run time only when a side turns out small.
    """
    return days.join(summary, list(ROUTE_DAY), "inner")
