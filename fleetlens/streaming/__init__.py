"""Structured Streaming jobs: the stop log and the notes as unbounded inputs."""

from fleetlens.streaming.jobs import (
    compact,
    latest_rows,
    lines_stream,
    run_ingest_stream,
    run_route_day_totals_stream,
    run_weight_group_stats_stream,
    run_word_count_stream,
)

__all__ = [
    "compact",
    "latest_rows",
    "lines_stream",
    "run_ingest_stream",
    "run_route_day_totals_stream",
    "run_weight_group_stats_stream",
    "run_word_count_stream",
]
