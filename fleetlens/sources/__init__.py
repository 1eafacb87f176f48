"""Readers and writers: parquet tables, text lines, CSV, literals, output folders."""

from fleetlens.sources.io import (
    ROUTE_SUMMARY_HEADER,
    from_values,
    name_columns,
    read_csv,
    read_route_summary_csv,
    read_table,
    scan_csv,
    scan_text,
    spread,
    write_csv,
)
from fleetlens.sources.paths import fresh_dir, work_root

__all__ = [
    "ROUTE_SUMMARY_HEADER",
    "fresh_dir",
    "from_values",
    "name_columns",
    "read_csv",
    "read_route_summary_csv",
    "read_table",
    "scan_csv",
    "scan_text",
    "spread",
    "work_root",
    "write_csv",
]
