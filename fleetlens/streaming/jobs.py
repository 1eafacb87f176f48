"""Streaming versions of ingestion, route-day totals, weight-group stats and word count.

Lines arrive as parquet files in a landing folder (any number of files, any
batch size). Each job keeps its progress in a checkpoint folder, so stopping
and restarting it neither loses nor repeats input.

* Ingestion is stateless: every micro-batch is parsed and appended to a
  parquet file sink, whose commit log makes the output exactly-once.
* The totals are Spark streaming aggregations kept in the state store with no
  watermark, so a line is never dropped for arriving late. Every aggregate is
  order-independent (sums, counts, extremes, and the first record by
  ``(line_id, pos)``), so batch boundaries do not change the result. Each
  micro-batch appends the groups it changed, tagged with its batch id, to an
  update log; :func:`latest_rows` reads the current table as the newest
  version of every key. A replayed batch appends identical rows under the
  same id, which the reader folds together, so nothing is ever deleted.

For large state, run the session with
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider
and ``spark.fleetlens.statePartitions`` to more than its default of 64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.operators import records as rec
from fleetlens.operators.rollup import ROUTE_DAY
from fleetlens.operators.words import words

BATCH_COL = "batch_id"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_KEY = "spark.fleetlens.statePartitions"
STATE_PARTITIONS = 64
_starting = Lock()


def lines_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over parquet files of lines landing in ``landing_dir``.

    A micro-batch can be limited by its files or by their size, not by both.
    Every batch of a stateful stream visits all state partitions, so many
    small files are better limited by size. A larger file is a batch of its own.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed stop records (and rejects, apart) as lines stream in.

    Output is one parquet table partitioned by ``outcome``: ``accepted`` holds
    the typed stops, ``rejected`` the records left out with their reason.
    """
    parsed = rec.parse_route_records(lines, "weight")
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    writer = (
        parsed.withColumn("outcome", outcome)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", out_dir)
    )
    return _start(writer, checkpoint_dir, available_now)


def _update_log_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .partitionBy(BATCH_COL)
            .parquet(table_dir)
        )

    return write


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within it keep their state in a limited number of partitions.

    In every batch the task of each state partition reports on all of them, so
    what reaches the driver grows with the square of their number. A stream
    takes the number from the session's shuffle partitions when it first
    starts and keeps it.
    """
    with _starting:
        before = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        most = int(spark.conf.get(STATE_PARTITIONS_KEY, str(STATE_PARTITIONS)))
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(min(int(before), most)))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, before)


def _run_updates(agg: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    nothing = agg.sparkSession.createDataFrame([], agg.schema)
    _update_log_writer(table_dir)(nothing, 0)  # the log exists before its first rows
    writer = agg.writeStream.outputMode("update").foreachBatch(_update_log_writer(table_dir))
    with _state_partitions(agg.sparkSession):
        return _start(writer, checkpoint_dir, available_now)


def _fold(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key, keeping its batch id."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"), F.max(BATCH_COL).alias(BATCH_COL)
    )
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], BATCH_COL)


def _with_snapshot(
    spark: SparkSession, table_dir: str, snapshot_dir: str | None, schema: StructType | str | None = None
) -> DataFrame:
    """Snapshot and log rows from the snapshot's newest batch on.

    That batch is read again, as some of its rows may have become visible
    after the snapshot; :func:`_fold` drops the repeats.
    """
    log = (spark.read.schema(schema) if schema else spark.read).parquet(table_dir)
    if snapshot_dir is None:
        return log
    snap = spark.read.parquet(snapshot_dir)
    covered = snap.agg(F.max(BATCH_COL)).scalar()
    newer = log.where(F.coalesce(F.col(BATCH_COL) >= covered, F.lit(True)))
    return snap.select(*log.columns).unionByName(newer)


def latest_rows(
    spark: SparkSession,
    table_dir: str,
    keys: Sequence[str],
    snapshot_dir: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """The current table of an update log: the newest version of every key.

    With ``snapshot_dir`` (written by :func:`compact`), only the batches
    after the snapshot are read from the log, so reading costs the snapshot
    plus the recent batches instead of the whole history. With ``schema``
    (the log's columns, ``batch_id`` included) a log without rows is an empty
    table.
    """
    return _fold(_with_snapshot(spark, table_dir, snapshot_dir, schema), keys).drop(BATCH_COL)


def compact(
    spark: SparkSession,
    table_dir: str,
    keys: Sequence[str],
    snapshot_dir: str,
    previous_snapshot: str | None = None,
) -> DataFrame:
    """Write the current table of an update log as a parquet snapshot.

    The snapshot keeps each row's batch id, so :func:`latest_rows` can start
    from it; a new snapshot can build on the previous one. The log itself is
    left as it is, so a running stream keeps appending to it.
    """
    _fold(_with_snapshot(spark, table_dir, previous_snapshot), keys).write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir).drop(BATCH_COL)


def run_route_day_totals_stream(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep route-day weight totals and first vehicle type up to date."""
    stops = rec.route_stops(lines, "weight")
    agg = stops.groupBy(*ROUTE_DAY).agg(
        F.min_by("vehicle_type", F.struct("line_id", "pos")).alias("vehicle_type"),
        F.sum("weight").alias("weight"),
    )
    return _run_updates(agg, table_dir, checkpoint_dir, available_now)


def run_weight_group_stats_stream(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep count, sum, min and max of weight per weight group up to date."""
    agg = rec.weight_records(lines).groupBy("weight_group").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("weight").alias("sum"),
        F.min("weight").alias("min"),
        F.max("weight").alias("max"),
    )
    return _run_updates(agg, table_dir, checkpoint_dir, available_now)


def weight_group_stats_view(current: DataFrame) -> DataFrame:
    """Add the mean to the current weight-group table."""
    return current.select(
        "weight_group", "count", "sum", (F.col("sum") / F.col("count")).alias("mean"), "min", "max"
    )


def run_word_count_stream(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep word counts up to date."""
    agg = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _run_updates(agg, table_dir, checkpoint_dir, available_now)


def run_stop_days_stream(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep up to date what the lines that arrived on each day add to each route-day."""
    stops = rec.parse_stops(lines, carry=["received_at"]).where(rec.is_stop())
    agg = stops.groupBy(*ROUTE_DAY, F.to_date("received_at").alias("as_of")).agg(
        F.min(F.struct("line_id", "pos", "vehicle_type")).alias("first"),
        F.count(F.lit(1)).alias("stops"),
        F.sum("weight").alias("weight"),
        F.sum("parcel_count").alias("parcel_count"),
    )
    return _run_updates(agg, table_dir, checkpoint_dir, available_now)


def run_summary_days_stream(
    deliveries: DataFrame, cells: Sequence[str], table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep up to date the newest summary of each route-day that arrived on each day."""
    named = deliveries.where("route is not null and stop_date is not null")
    agg = named.groupBy(*ROUTE_DAY, F.to_date("received_at").alias("as_of")).agg(F.max(F.struct("line_id", *cells)).alias("newest"))
    return _run_updates(agg, table_dir, checkpoint_dir, available_now)
