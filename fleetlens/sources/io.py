"""Sources and sinks.

The stop log and the notes arrive as text lines, the route summary as CSV with
a Lithuanian header. Readers keep every cell as text; typing happens in the
operators so that bad cells can be reported instead of failing a read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_PARTITIONS_KEY = "spark.fleetlens.logPartitions"

# Route summary CSV header names and the column names used in this library.
ROUTE_SUMMARY_HEADER = {
    "marsrutas": "route",
    "sustojimo data": "stop_date",
    "M": "m",
    "BendrasAtstumas": "total_distance",
    "BendrasSvoris": "total_weight",
    "BendrasLaikas": "total_time",
    "BendraKaina": "total_price",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned on ``key`` into as many parts as the session's setting says.

    A single file written as one row group reads as one task, which leaves the
    per-line parsing on one core. Setting ``spark.fleetlens.logPartitions``
    shuffles such a log first. It is off by default: logs of many files need
    no shuffle.
    """
    parts = df.sparkSession.conf.get(LOG_PARTITIONS_KEY, None)
    return df.repartition(int(parts), key) if parts else df


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``(seq, value)``.

    ``seq`` orders the lines as they appear in the input: file, split start and
    the row's position inside its split, taken right at the scan.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("seq"),
        "value",
    )


def scan_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Comma-separated text with every column a string; empty cells are NULL."""
    return (
        spark.read.option("header", header)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_route_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Route summary CSV under its header names, renamed to library names.

    Columns are matched by header name, never by position, and are all text.
    """
    raw = scan_csv(spark, path, header=True)
    return raw.select([F.col(f"`{h}`").alias(n) for h, n in ROUTE_SUMMARY_HEADER.items()])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` back exactly.

    An empty field is NULL and a quoted empty field (``""``) is empty text;
    white space, commas, quotes and line breaks inside values come back as
    they were written.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def from_values(spark: SparkSession, values: Iterable, schema: StructType | str) -> DataFrame:
    """Distribute a small literal list as a DataFrame."""
    return spark.createDataFrame(list(values), schema)


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give a DataFrame's columns new names, by position."""
    return df.toDF(*names)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write a folder of CSV parts; by default fail, touching nothing, if it exists.

    Values are written as they are: no trimming of white space, NULL as an
    empty field, and a value holding a comma, quote or line break quoted with
    doubled quotes.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
