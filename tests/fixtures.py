"""A small hand-written stop log and route summary with known answers.

The rows are made up for the tests: five log lines with nine stop records
(two route-days, one route with two days, a mixed-type route-day and a
route-day without a summary row) and a summary with a missing price, a
missing duration and a row for a route-day the log lacks.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

STOP_LINES = [
    "{{marsrutas=101}{sustojimo data=2018-01-02}{Masinos tipas=van}{svoris=10.5}{siuntu skaicius=1}{svorio grupe=<50}}"
    "{{marsrutas=101}{sustojimo data=2018-01-02}{Masinos tipas=van}{svoris=120}{siuntu skaicius=3}{svorio grupe=<300}}",
    "{{marsrutas=102}{sustojimo data=2018-01-02}{Masinos tipas=van}{svoris=40}{siuntu skaicius=2}{svorio grupe=<50}}"
    "{{marsrutas=102}{sustojimo data=2018-01-02}{Masinos tipas=bike}{svoris=2}{siuntu skaicius=1}{svorio grupe=<50}}",
    "{{marsrutas=101}{sustojimo data=2018-01-03}{Masinos tipas=van}{svoris=310}{siuntu skaicius=5}{svorio grupe=>300}}",
    "{{marsrutas=201}{sustojimo data=2018-01-02}{Masinos tipas=truck}{svoris=500}{siuntu skaicius=8}{svorio grupe=>300}}"
    "{{marsrutas=202}{sustojimo data=2018-01-02}{Masinos tipas=truck}{svoris=800}{siuntu skaicius=10}{svorio grupe=>300}}",
    "{{marsrutas=203}{sustojimo data=2018-01-02}{Masinos tipas=truck}{svoris=250}{siuntu skaicius=4}{svorio grupe=<300}}"
    "{{marsrutas=204}{sustojimo data=2018-01-02}{Masinos tipas=truck}{svoris=25}{siuntu skaicius=1}{svorio grupe=<50}}",
]

# route, stop_date, m, total_distance, total_weight, total_time, total_price
SUMMARY_ROWS = [
    ("101", "2018-01-02", "1", "55", "131", "2:10", "40.5"),
    ("102", "2018-01-02", "1", "20", "42", "1:05", "22"),
    ("101", "2018-01-03", "1", "80", "312", "3:45", "61"),
    ("201", "2018-01-02", "2", "140", "505", "5:00", "120"),
    ("202", "2018-01-02", "2", "210", "798", "7:30", "175.25"),
    ("203", "2018-01-02", "2", "95", "251", "3:20", None),
    ("999", "2018-01-02", "2", "10", "5", None, "9"),
]

SUMMARY_SCHEMA = (
    "route string, stop_date string, m string, total_distance string, "
    "total_weight string, total_time string, total_price string"
)


def write_tables(spark: SparkSession, folder: str, lines=STOP_LINES, summary=SUMMARY_ROWS, notes=None) -> str:
    """Write the tables as ``<folder>/<name>.parquet`` and return the folder."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(lines)], "line_id bigint, value string"
    ).coalesce(1).write.parquet(f"{folder}/stop_log.parquet")
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.parquet(f"{folder}/route_summary.parquet")
    spark.createDataFrame(
        [(i + 1, "notes.txt", v) for i, v in enumerate(notes or ["a b"])],
        "line_id bigint, file_name string, value string",
    ).coalesce(1).write.parquet(f"{folder}/text_lines.parquet")
    return folder
