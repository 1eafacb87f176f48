"""Named jobs, for running one from the command line.

``python -m fleetlens <job> <base_dir> <out_dir>`` runs the job over the tables
in ``base_dir`` and writes its result as parquet to ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import facts, logs, models, oversight, route_days, statements, streams, summary, words

Job = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Job]:
    """Every job by name."""
    return {
        "ingest_route_stops": logs.ingest_route_stops,
        "ingest_parcel_stops": logs.ingest_parcel_stops,
        "weight_records": logs.weight_records,
        "explode_records": logs.explode_records,
        "extract_fields": logs.extract_fields,
        "route_date_keys": logs.route_date_keys,
        "log_reject_report": logs.log_reject_report,
        "weight_record_reject_report": logs.weight_record_reject_report,
        "weight_group_stats": logs.weight_group_stats,
        "weight_group_stats_compat": logs.weight_group_stats_compat,
        "weight_stats_by_type": logs.weight_stats_by_type,
        "approx_weight_quantiles": logs.approx_weight_quantiles,
        "duplicate_log_lines": logs.duplicate_log_lines,
        "first_rows": logs.first_rows,
        "log_quality_by_source": logs.log_quality_by_source,
        "arrival_lag": logs.arrival_lag,
        "late_route_days": logs.late_route_days,
        "route_day_weight_totals": route_days.route_day_weight_totals,
        "route_day_parcel_totals": route_days.route_day_parcel_totals,
        "vehicle_types_before_rollup": route_days.vehicle_types_before_rollup,
        "vehicle_types_after_rollup": route_days.vehicle_types_after_rollup,
        "mixed_type_route_days": route_days.mixed_type_route_days,
        "daily_type_totals": route_days.daily_type_totals,
        "route_activity": route_days.route_activity,
        "approx_distinct_routes": route_days.approx_distinct_routes,
        "heaviest_route_days": route_days.heaviest_route_days,
        "select_vehicle_type": route_days.select_vehicle_type,
        "unmatched_route_days": route_days.unmatched_route_days,
        "orphan_summary_rows": route_days.orphan_summary_rows,
        "route_day_time_training": route_days.route_day_time_training,
        "route_day_weight_labels": route_days.route_day_weight_labels,
        "route_day_price_labels": route_days.route_day_price_labels,
        "summary_weight_drift": route_days.summary_weight_drift,
        "route_summary_typed": summary.route_summary_typed,
        "route_day_id": summary.route_day_id,
        "duration_minutes": summary.duration_minutes_job,
        "to_number": summary.to_number_job,
        "labeled_route_summary": summary.labeled_route_summary,
        "route_summary_rejects": summary.route_summary_rejects,
        "route_summary_key_conflicts": summary.route_summary_key_conflicts,
        "export_routes": summary.export_routes,
        "time_vs_weight": models.time_vs_weight,
        "total_weight_vs_weight": models.total_weight_vs_weight,
        "price_vs_parcels": models.price_vs_parcels,
        "fit_linear_all_types": models.fit_linear_all_types,
        "residuals_time_vs_weight": models.residuals_time_vs_weight,
        "residuals_total_weight_vs_weight": models.residuals_total_weight_vs_weight,
        "residuals_price_vs_parcels": models.residuals_price_vs_parcels,
        "residual_outliers_time_vs_weight": models.residual_outliers_time_vs_weight,
        "scatter_bins_time_vs_weight": models.scatter_bins_time_vs_weight,
        "training_trace_time_vs_weight": models.training_trace_time_vs_weight,
        "route_models_all": models.route_models_all,
        "route_day_facts": facts.route_day_facts,
        "route_summary_history": facts.route_summary_history,
        "time_model_holdout": facts.time_model_holdout,
        "monthly_fleet_costs": facts.monthly_fleet_costs,
        "estimated_route_times": facts.estimated_route_times,
        "resent_route_days": facts.resent_route_days,
        "terminal_outages": oversight.terminal_outages,
        "doubtful_route_times": oversight.doubtful_route_times,
        "route_weight_periods": oversight.route_weight_periods,
        "route_groups": oversight.route_groups,
        "monthly_price_statements": statements.monthly_price_statements,
        "route_day_changes": streams.route_day_changes,
        "word_count": words.word_count,
        "stop_log_stream_ingest": streams.stop_log_stream_ingest,
        "route_day_totals_stream": streams.route_day_totals_stream,
        "weight_group_stats_stream": streams.weight_group_stats_stream,
        "word_count_stream": streams.word_count_stream,
        "tokenize_lines": words.tokenize_lines,
        "top_words": words.top_words,
        "approx_top_words": words.approx_top_words,
        "pair_with_one": words.pair_with_one,
        "map_to_array": words.map_to_array,
        "flat_map": words.flat_map,
        "filter_not_equal": words.filter_not_equal,
        "filter_odd": words.filter_odd,
    }
