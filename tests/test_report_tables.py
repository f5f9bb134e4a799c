"""Tables that reports write, windows that end now, and column profiles.

All rows are made up for these tests.
"""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from accesslens.operators import endpoints, quality
from accesslens.plans import reports, views
from accesslens.schema import CLEAN_SCHEMA, FILE_LOADS_SCHEMA, LOG_LINES_SCHEMA

NOON = dt.datetime(2026, 3, 7, 12)


def _row(log_id, at, endpoint="/a", status=200, latency=10, loaded=NOON):
    return (log_id, at, "10.0.0.1", "GET", endpoint, status, latency, "-", loaded)


def _written_tables(spark, name):
    return set(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "accesslens", f"{name}-*")))


def test_last_hour_ends_now_and_tables_have_names(spark, run_dir):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    logs = spark.createDataFrame([_row("a", now, "/new"), _row("b", now - dt.timedelta(hours=2), "/old")], CLEAN_SCHEMA)
    assert [r.endpoint for r in endpoints.top_endpoints(logs).collect()] == ["/new"]
    logs.write.parquet(f"{run_dir}/clean")
    views.register_views(
        spark,
        f"{run_dir}/clean",
        raw_path=f"{run_dir}/clean",
        raw_location=f"{run_dir}/raw_db",
        analytics_location=f"{run_dir}/analytics_db",
    )
    for view in ("top_endpoints_last_hour", "p95_response_time_last_hour"):
        assert [r.endpoint for r in spark.sql(f"SELECT * FROM analytics.{view}").collect()] == ["/new"]
    for table in ("raw.raw_logs", "analytics.logs_clean"):
        assert spark.sql(f"SELECT count(*) AS n FROM {table}").first().n == 2


def test_flatten_streams_into_clean_and_quarantine_tables(spark, run_dir):
    lines = [("f", 1, '{"log_id": "a", "status_code": "200"}'), ("f", 2, "{oops"), ("f", 3, " "), ("g", 1, '{"log_id": "b"}')]
    loads = [(1, "f", NOON), (2, "f", NOON + dt.timedelta(hours=1))]
    spark.createDataFrame(lines, LOG_LINES_SCHEMA).write.parquet(f"{run_dir}/log_lines.parquet")
    spark.createDataFrame(loads, FILE_LOADS_SCHEMA).write.parquet(f"{run_dir}/file_loads.parquet")
    before = _written_tables(spark, "flatten_raw_to_clean")
    flattened = reports.flatten_raw_to_clean(spark, run_dir)
    assert flattened.columns == CLEAN_SCHEMA.names
    clean = flattened.collect()
    assert sorted((r.log_id, r.status_code, r.loaded_at) for r in clean) == [("a", 200, at) for _, _, at in loads]
    (run,) = _written_tables(spark, "flatten_raw_to_clean") - before
    assert [r.line for r in spark.read.parquet(f"{run}/rejected").collect()] == ["{oops"] * 2
    assert reports.rejected_records(spark, run_dir).count() == 2


def test_flatten_of_empty_tables_is_empty(spark, run_dir):
    spark.createDataFrame([], LOG_LINES_SCHEMA).write.parquet(f"{run_dir}/log_lines.parquet")
    spark.createDataFrame([], FILE_LOADS_SCHEMA).write.parquet(f"{run_dir}/file_loads.parquet")
    assert reports.flatten_raw_to_clean(spark, run_dir).collect() == []


def test_hourly_latency_sketches_stay_as_a_table(spark, run_dir):
    logs = [_row(str(i), NOON + dt.timedelta(hours=i % 2), latency=i) for i in range(1, 101)]
    spark.createDataFrame(logs, CLEAN_SCHEMA).write.parquet(f"{run_dir}/access_log.parquet")
    before = _written_tables(spark, "hourly_latency")
    (day,) = reports.latency_sketch_rollup(spark, run_dir).collect()
    assert (day.requests, day.p95_ms, day.p99_ms) == (100, 95.0, 99.0)
    (hourly,) = _written_tables(spark, "hourly_latency") - before
    assert [r.requests for r in spark.read.parquet(hourly).collect()] == [50, 50]


def test_frequent_endpoints_among_many_rare_ones(spark):
    rare = spark.range(200_000).select(F.concat(F.lit("/rare/"), "id").alias("endpoint"))
    common = spark.range(90_000).select(F.concat(F.lit("/common/"), F.col("id") % 9).alias("endpoint"))
    missing = spark.range(10).select(F.lit(None).cast("string").alias("endpoint"))
    top = endpoints.heavy_hitter_endpoints(rare.union(common).union(missing), k=9).collect()
    assert {r.endpoint for r in top} == {f"/common/{i}" for i in range(9)}
    assert all(abs(r.est_count - 10_000) <= 290 for r in top)


def test_null_profile_counts(spark):
    logs = [_row("a", NOON), _row("a", None, endpoint=" "), _row(None, NOON, endpoint=None, latency=None)]
    found = {r.column_name: tuple(r)[1:] for r in quality.null_profile(spark.createDataFrame(logs, CLEAN_SCHEMA)).collect()}
    assert list(found) == CLEAN_SCHEMA.names
    assert found["log_id"] == (3, 1, 0, 1)
    assert found["event_timestamp"] == (3, 1, 0, 1)
    assert found["endpoint"] == (3, 1, 1, 2)
    assert found["response_time_ms"] == (3, 1, 0, 1)
    assert found["user_agent"] == (3, 0, 3, 1)
