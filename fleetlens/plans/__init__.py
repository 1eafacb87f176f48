"""Named jobs over the three delivery tables.

Every job takes ``(spark, base_dir)``, reads ``stop_log``, ``route_summary``
and ``text_lines`` from ``<base_dir>/<table>.parquet`` and returns a
DataFrame. Jobs that must persist results write them to a new folder under
the session's ``spark.checkpoint.dir`` and return the table read back.
Where a job's result can be stated in SQL, that SQL (DuckDB dialect, over
views named after the tables) sits in ``plans/sql/<job>.sql`` and is read
with :func:`result_sql`; the tests run it and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def result_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns, over views of the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all jobs that come with result SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
