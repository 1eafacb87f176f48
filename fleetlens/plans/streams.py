"""The stop log and the notes read as streams, each run until all present files are in.

A table is streamed as it lies there, a single parquet file or a folder of
them, in micro-batches limited by size. Output and progress go to new folders below
the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.parse import duration_minutes, to_number
from fleetlens.operators.rollup import ROUTE_DAY
from fleetlens.plans.common import STOP_LOG, TEXT_LINES
from fleetlens.sources.io import read_table
from fleetlens.sources.paths import fresh_dir
from fleetlens.streaming import jobs as st

# Large enough to keep a cluster busy: each batch has fixed costs, whatever it reads.
BYTES_PER_BATCH = 1 << 30


def _lines(spark: SparkSession, base_dir: str, table: str, columns: Sequence[str] = ("line_id", "value")) -> DataFrame:
    """A stream of some columns; the pattern lets the file source take a single file, too."""
    schema = read_table(spark, base_dir, table).select(*columns).schema
    return st.lines_stream(spark, f"{base_dir.rstrip('/')}/{table}.parque[t]", schema, max_bytes_per_trigger=BYTES_PER_BATCH)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _current(spark: SparkSession, lines: DataFrame, run, name: str, keys: list[str], columns: str) -> DataFrame:
    out = fresh_dir(spark, name)
    _finish(run(lines, out, fresh_dir(spark, f"{name}-progress")))
    return st.latest_rows(spark, out, keys, schema=f"{columns}, {st.BATCH_COL} bigint")


def stop_log_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop records, appended while log lines stream in."""
    out = fresh_dir(spark, "stream-stops")
    _finish(st.run_ingest_stream(_lines(spark, base_dir, STOP_LOG), out, fresh_dir(spark, "stream-stops-progress")))
    columns = "line_id bigint, pos int, route string, stop_date string, vehicle_type string, weight double"
    stops = spark.read.schema(f"{columns}, outcome string").parquet(out)
    return stops.where("outcome = 'accepted'").drop("outcome")


def route_day_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-day weight totals and first vehicle types, kept up to date while log lines stream in."""
    columns = "route string, stop_date string, vehicle_type string, weight double"
    return _current(spark, _lines(spark, base_dir, STOP_LOG), st.run_route_day_totals_stream, "stream-days", ["route", "stop_date"], columns)


def weight_group_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight statistics per weight group, kept up to date while log lines stream in."""
    columns = "weight_group string, count bigint, sum double, min double, max double"
    now = _current(spark, _lines(spark, base_dir, STOP_LOG), st.run_weight_group_stats_stream, "stream-groups", ["weight_group"], columns)
    return st.weight_group_stats_view(now)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, kept up to date while note lines stream in."""
    return _current(spark, _lines(spark, base_dir, TEXT_LINES), st.run_word_count_stream, "stream-words", ["word"], "word string, count bigint")


def changes(stop_days: DataFrame, summary_days: DataFrame) -> DataFrame:
    """Each route-day's facts on every day that changed them, from what each day's arrivals added.

    A late arrival changes the day it belongs to, so the order in which the
    streams deliver doesn't matter.
    """
    days = stop_days.join(summary_days, [*ROUTE_DAY, "as_of"], "full")
    so_far = Window.partitionBy(*ROUTE_DAY).orderBy("as_of")
    known = days.select(
        *ROUTE_DAY, "as_of", F.min("first").over(so_far)["vehicle_type"].alias("vehicle_type"),
        *(F.sum(c).over(so_far).alias(c) for c in ("stops", "weight", "parcel_count")), F.max("newest").over(so_far).alias("newest"),
    )
    numbers = known.where("stops is not null").select(
        *ROUTE_DAY, "as_of", "vehicle_type", "stops", "weight", "parcel_count",
        to_number(F.col("newest.total_distance")).alias("total_distance"), to_number(F.col("newest.total_weight")).alias("total_weight"),
        duration_minutes(F.col("newest.total_time")).alias("total_minutes"), to_number(F.col("newest.total_price")).alias("total_price"),
    )
    watched = F.struct("stops", "total_distance", "total_weight", "total_minutes", "total_price")
    return numbers.withColumn("same", watched.eqNullSafe(F.lag(watched).over(so_far))).where("not same").drop("same")


def route_day_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each route-day's facts changed from day to day, while log lines and summaries stream in."""
    columns = "route string, stop_date string, as_of date"
    stops = _current(
        spark, _lines(spark, base_dir, STOP_LOG, ["line_id", "received_at", "value"]), st.run_stop_days_stream, "stream-stop-days", [*ROUTE_DAY, "as_of"],
        f"{columns}, first struct<line_id:bigint,pos:int,vehicle_type:string>, stops bigint, weight double, parcel_count bigint",
    )
    cells = ["total_distance", "total_weight", "total_time", "total_price"]
    run = lambda rows, out, progress: st.run_summary_days_stream(rows, cells, out, progress)
    summaries = _current(
        spark, _lines(spark, base_dir, "summary_deliveries", ["line_id", "received_at", *ROUTE_DAY, *cells]), run, "stream-summary-days", [*ROUTE_DAY, "as_of"],
        f"{columns}, newest struct<line_id:bigint,{','.join(f'{c}:string' for c in cells)}>",
    )
    return changes(stops, summaries)
