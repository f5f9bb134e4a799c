"""Named report jobs over a folder of stored tables.

Each job takes a session and the folder that holds the tables
(``<tables_dir>/access_log.parquet`` and so on) and returns a lazy
DataFrame; nothing is collected.  The jobs bind the operators in
:mod:`accesslens.operators` to the stored tables with their default
parameters, so a scheduler, a notebook or ``spark-submit`` can run a report
by name.
"""

from __future__ import annotations

import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.columns import minute_of, ts_literal
from accesslens.operators import clients, concurrency, endpoints, fields, files, flatten, incidents, models, quality, repair, sessions, sharing, traffic, visitors
from accesslens.plans import views
from accesslens.schema import CLEAN_COLUMNS
from accesslens.session import scratch_path
from accesslens.sources import sinks
from accesslens.sources.tables import access_log, file_events, file_loads, lines_by_file, log_lines, table_path
from accesslens.streaming import erasure, pipeline


#: The stored log and its loads are historical, so trailing windows end here and not now.
LOG_END = "2026-03-08 00:00:00"
LOADS_END = "2026-03-09 00:00:00"
#: Loads from here on came after the clean table got its added columns.
FIELDS_ADDED = "2026-03-08 12:00:00"
CRAWLER = "203.0.113.7"
#: The error burst in the stored log.
INCIDENT = ("2026-03-05 14:00:00", "2026-03-05 14:20:00")


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log(spark, tables_dir)


# ------------------------------------------------------------ per minute


def traffic_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_per_minute(_logs(spark, tables_dir))


def error_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.error_rate_per_minute(_logs(spark, tables_dir))


def request_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.request_series(_logs(spark, tables_dir))


def latest_request_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.request_series(_logs(spark, tables_dir), latest=True)


def error_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.error_series(_logs(spark, tables_dir))


def recent_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.recent_minutes(traffic.traffic_per_minute(_logs(spark, tables_dir)))


def status_class_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_class_per_minute(_logs(spark, tables_dir))


def slow_request_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.slow_request_rate_per_minute(_logs(spark, tables_dir))


def late_arrivals_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_arrivals_by_minute(_logs(spark, tables_dir))


def rolling_error_rate_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.rolling_error_rate_15m(_logs(spark, tables_dir))


def error_burst_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.error_burst_minutes(_logs(spark, tables_dir))


def traffic_anomaly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_anomaly_zscore(_logs(spark, tables_dir))


def load_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.load_latency_stats(_logs(spark, tables_dir))


# --------------------------------------------------------- hour and day


def hourly_traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_traffic_rollup(_logs(spark, tables_dir))


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_traffic_summary(_logs(spark, tables_dir))


def status_code_daily_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_code_daily_distribution(_logs(spark, tables_dir))


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.requests_by_method(_logs(spark, tables_dir))


# -------------------------------------------------------------- endpoints


def top_endpoints_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.top_endpoints(_logs(spark, tables_dir), LOG_END)


def p95_response_time_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.p95_response_time(_logs(spark, tables_dir), LOG_END)


def error_rate_by_endpoint_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.error_rate_by_endpoint(_logs(spark, tables_dir), LOG_END)


def top_error_endpoints_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.top_error_endpoints(_logs(spark, tables_dir), LOG_END)


def endpoint_family_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_family_stats(_logs(spark, tables_dir))


def latency_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.latency_percentiles_exact(_logs(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.latency_histogram(_logs(spark, tables_dir))


def latency_change_vs_prior_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.latency_change_vs_prior_hour(_logs(spark, tables_dir), LOG_END)


def per_minute_endpoint_family_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.per_minute_endpoint_family_matrix(_logs(spark, tables_dir), LOG_END)


def product_page_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.product_page_popularity(_logs(spark, tables_dir))


def heavy_hitter_endpoints_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.heavy_hitter_endpoints(_logs(spark, tables_dir))


def latency_sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percentiles from hourly sketches, which stay as a table of their own."""
    return endpoints.latency_sketch_rollup(_logs(spark, tables_dir), scratch_path(spark, "hourly_latency"))[1]


# ---------------------------------------------------------------- clients


def top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.top_client_ips(_logs(spark, tables_dir), LOG_END)


def high_rate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.high_rate_clients(_logs(spark, tables_dir))


def distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.distinct_clients_per_hour(_logs(spark, tables_dir))


def approx_distinct_clients_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.approx_distinct_clients_per_minute(_logs(spark, tables_dir))


def ip_subnet_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.ip_subnet_traffic(_logs(spark, tables_dir))


def user_agent_family_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.user_agent_family_breakdown(_logs(spark, tables_dir))


def bot_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.bot_traffic_share(_logs(spark, tables_dir))


# --------------------------------------------------------------- sessions


def sessionize_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize_clients(_logs(spark, tables_dir))


def session_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_daily_summary(_logs(spark, tables_dir))


def navigation_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.navigation_transitions(_logs(spark, tables_dir))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.checkout_funnel(_logs(spark, tables_dir))


def peak_concurrency_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.peak_concurrency_per_minute(_logs(spark, tables_dir))


# ------------------------------------------------------- raw to clean


def _flattened_loads(
    spark: SparkSession, tables_dir: str, name: str, batch_time: Column | None = None
) -> pipeline.PipelinePaths:
    """Store the records of all loads as a raw table, and let the streaming
    hop append them to a clean table and a quarantine table."""
    paths = pipeline.PipelinePaths.under(scratch_path(spark, name), landing="")
    raw = flatten.raw_table_rows(lines_by_file(spark, tables_dir), file_loads(spark, tables_dir))
    raw.write.mode("errorifexists").parquet(paths.raw)
    pipeline.flatten_available(spark, paths, batch_time)
    return paths


def flatten_raw_to_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _flattened_loads(spark, tables_dir, "flatten_raw_to_clean")
    return pipeline.read_clean(spark, paths.clean).select(*CLEAN_COLUMNS)


def streaming_clean_layer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all loads as if the flatten hop had run at every whole minute."""
    next_minute = minute_of("loaded_at") + F.expr("INTERVAL 1 MINUTE")
    return pipeline.clean_layer_lag(spark, _flattened_loads(spark, tables_dir, "clean_layer_lag", next_minute))


def clean_table_with_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move from a nine-column clean table to one with added fields.

    The first loads fill the old table.  A flatten hop with its own checkpoint
    then reads the raw table from its beginning, which fills the new columns of
    old rows too, and later loads reach it like any others.
    """
    root = scratch_path(spark, "clean_table_with_new_fields")
    old = pipeline.PipelinePaths.under(f"{root}/nine_columns", landing="")
    new = replace(pipeline.PipelinePaths.under(f"{root}/extended", landing=""), raw=old.raw)
    loads, lines = file_loads(spark, tables_dir), lines_by_file(spark, tables_dir)
    later = F.coalesce(F.col("loaded_at") >= ts_literal(FIELDS_ADDED), F.lit(False))
    flatten.raw_table_rows(lines, loads.where(~later)).write.parquet(old.raw)
    pipeline.flatten_available(spark, old)
    pipeline.flatten_available(spark, new, to_clean=fields.extended_rows)
    flatten.raw_table_rows(lines, loads.where(later)).write.mode("append").parquet(old.raw)
    pipeline.flatten_available(spark, new, to_clean=fields.extended_rows)
    return spark.read.schema(fields.EXTENDED_SCHEMA).parquet(new.clean).select(*fields.EXTENDED_SCHEMA.names)


def erase_client_from_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the crawler's address from the tables of all loads."""
    old = _flattened_loads(spark, tables_dir, "erase_client_before")
    new = pipeline.PipelinePaths.under(scratch_path(spark, "erase_client_after"), landing="")
    return erasure.erase_client(spark, CRAWLER, old, new)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = flatten.rejected_records(lines_by_file(spark, tables_dir), file_loads(spark, tables_dir))
    return sinks.quarantine(rejected, scratch_path(spark, "rejected_records"))


def quarantined_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of all loads with the place they came from."""
    records = flatten.loaded_records(lines_by_file(spark, tables_dir), file_loads(spark, tables_dir))
    return flatten.rejected_rows(flatten.with_verdict(records), "load_id", "line_number")


def repair_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a clean table and a quarantine from all loads, replay the
    quarantine, and return the rows that this added to the clean table.  The
    replay runs twice; the second finds nothing to add."""
    root = scratch_path(spark, "repair_rejected_records")
    clean, lines = f"{root}/clean", lines_by_file(spark, tables_dir)
    flatten.flatten_loads(lines, file_loads(spark, tables_dir)).write.parquet(clean)
    quarantine = sinks.quarantine(quarantined_loads(spark, tables_dir), f"{root}/quarantine")
    for _ in range(2):
        repair.replay_quarantine(quarantine, clean)
    sinks.quarantine(repair.still_rejected(quarantine), f"{root}/still_rejected")
    return repair.read_repaired(spark, clean).select(*repair.SOURCE_COLUMNS, *CLEAN_COLUMNS)


def rejected_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.rejected_reason_breakdown(
        lines_by_file(spark, tables_dir), file_loads(spark, tables_dir)
    )


def raw_clean_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.raw_clean_reconciliation(
        lines_by_file(spark, tables_dir), file_loads(spark, tables_dir)
    )


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.layer_counts(lines_by_file(spark, tables_dir), file_loads(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.load_history(lines_by_file(spark, tables_dir), file_loads(spark, tables_dir), LOADS_END)


# -------------------------------------------------- visitors and incidents


def error_recovery_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.error_recovery_by_family(_logs(spark, tables_dir))


def visitor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_retention_cohorts(_logs(spark, tables_dir))


def incident_error_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.incident_error_drivers(_logs(spark, tables_dir), *INCIDENT)


# ------------------------------------------------- notifications and loads


def file_arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_arrival_rate(file_events(spark, tables_dir))


def notification_to_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.notification_to_load_lag(file_events(spark, tables_dir), file_loads(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.reloaded_files(file_loads(spark, tables_dir), log_lines(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.pending_files(file_events(spark, tables_dir), file_loads(spark, tables_dir))


def duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.duplicate_notifications(file_events(spark, tables_dir))


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.duplicate_file_content(log_lines(spark, tables_dir))


def landing_folder_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.landing_folder_backlog(
        log_lines(spark, tables_dir), file_loads(spark, tables_dir), file_events(spark, tables_dir)
    )


def timestamp_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.timestamp_format_audit(log_lines(spark, tables_dir))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.schema_drift_keys(log_lines(spark, tables_dir))


# ------------------------------------------------------------ data quality


def dedup_clean_by_log_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_clean_by_log_id(_logs(spark, tables_dir))


def duplicate_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_log_ids(_logs(spark, tables_dir))


def validate_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    failing = quality.validate_clean_rows(_logs(spark, tables_dir))
    return sinks.quarantine(failing, scratch_path(spark, "failing_clean_rows"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(_logs(spark, tables_dir))


# -------------------------------------------------- catalog and storage


def register_analytics_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "catalog")
    names = views.register_views(
        spark,
        table_path(tables_dir, "access_log"),
        as_of=LOG_END,
        raw_location=f"{root}/raw",
        analytics_location=f"{root}/analytics",
    )
    return views.view_row_counts(spark, names)


def export_jsonl_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "export_jsonl")
    sinks.export_jsonl(_logs(spark, tables_dir), out)
    return sinks.read_jsonl_export(spark, out)


def compact_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "compacted_clean")
    sinks.compact(spark, table_path(tables_dir, "access_log"), out)
    return spark.read.schema(access_log(spark, tables_dir).schema).parquet(out)


def pseudonymized_clean_copy(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the clean table for others.  Without a ``key``, one is
    drawn and forgotten, so no later copy can be linked with this one."""
    out = scratch_path(spark, "pseudonymized_clean")
    logs = _logs(spark, tables_dir)
    sharing.pseudonymized(logs, key or secrets.token_bytes(32)).write.parquet(out)
    return spark.read.schema(logs.schema).parquet(out)


def partition_clean_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "clean_by_date")
    sinks.write_by_event_date(_logs(spark, tables_dir), out)
    return sinks.read_by_event_date(spark, out)


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard panels from one listing of the clean table, stored
    together as one table and read back."""
    logs = _logs(spark, tables_dir)
    out = scratch_path(spark, "dashboard_snapshot")
    endpoints.dashboard_panels(logs, LOG_END).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ models


def latency_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.latency_anomalies(_logs(spark, tables_dir))


def endpoint_profile_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.endpoint_profiles(_logs(spark, tables_dir))


def bot_client_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.bot_classifier(_logs(spark, tables_dir))


def traffic_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.traffic_forecast(_logs(spark, tables_dir), LOG_END)
