"""SQL catalog: raw and analytics schemas and the four live report views.

The views are SQL text over the clean table's path, not temporary views of
a DataFrame, so each query lists the table's files afresh and sees batches
appended after the views were created.  Defined this way any SQL client of
the session (``spark.sql``, a notebook, a BI connection through the same
session) can read the reports by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import use_utc
from accesslens.streaming import pipeline

RAW_SCHEMA_NAME = "raw"
ANALYTICS_SCHEMA_NAME = "analytics"
VIEW_NAMES = [
    "traffic_per_minute",
    "error_rate_per_minute",
    "top_endpoints_last_hour",
    "p95_response_time_last_hour",
]


def _source(clean_path: str) -> str:
    return "parquet.`" + clean_path.replace("`", "``") + "`"


def view_sql(name: str, clean_path: str, as_of: str | None = None, by_date: bool = False) -> str:
    """The SELECT text of one report view over the clean table at ``clean_path``.

    The last hour ends at ``as_of``; None means the time of each query.

    NULL minutes sort first in newest-first order; endpoint ties break by
    endpoint ascending with NULL last; the error percentage is exact decimal
    arithmetic rounded half up to two places.
    """
    src = _source(clean_path)
    now = "convert_timezone('UTC', CAST(current_timestamp() AS TIMESTAMP_NTZ))"
    since = f"{now if as_of is None else f"TIMESTAMP_NTZ '{as_of}'"} - INTERVAL 1 HOUR"
    window = f"event_timestamp >= {since}"
    if by_date:
        # the same bound on the partition column prunes whole days
        window += f" AND event_date >= CAST({since} AS DATE)"
    if name == "traffic_per_minute":
        return f"""
SELECT CAST(date_trunc('MINUTE', event_timestamp) AS TIMESTAMP_NTZ) AS minute,
       count(*) AS request_count,
       avg(response_time_ms) AS avg_response_time_ms
FROM {src}
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST"""
    if name == "error_rate_per_minute":
        return f"""
SELECT CAST(date_trunc('MINUTE', event_timestamp) AS TIMESTAMP_NTZ) AS minute,
       count(*) AS total_requests,
       count_if(status_code >= 400) AS error_count,
       CAST(round(100.0 * count_if(status_code >= 400) / nullif(count(*), 0), 2) AS DOUBLE)
         AS error_rate_pct
FROM {src}
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST"""
    if name == "top_endpoints_last_hour":
        return f"""
SELECT endpoint, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms
FROM {src}
WHERE {window}
GROUP BY endpoint
ORDER BY request_count DESC, endpoint ASC NULLS LAST
LIMIT 20"""
    if name == "p95_response_time_last_hour":
        return f"""
SELECT endpoint,
       CAST(percentile_approx(response_time_ms, 0.95, 10000) AS DOUBLE) AS p95_response_time_ms,
       count(*) AS request_count
FROM {src}
WHERE {window}
GROUP BY endpoint
ORDER BY p95_response_time_ms DESC NULLS FIRST, endpoint ASC NULLS LAST"""
    raise KeyError(name)


def register_views(
    spark: SparkSession,
    clean_path: str,
    as_of: str | None = None,
    raw_path: str | None = None,
    raw_location: str | None = None,
    analytics_location: str | None = None,
    by_date: bool = False,
) -> list[str]:
    """Create the raw and analytics schemas and (re)define the four views.

    ``analytics.logs_clean`` names the clean table itself, and with
    ``raw_path`` ``raw.raw_logs`` names the raw table.

    Re-running replaces the view definitions and keeps all data.  Set
    ``by_date`` for a clean table partitioned by ``event_date``.  Returns
    the qualified names of the four views.
    """
    use_utc(spark)
    for schema, loc in ((RAW_SCHEMA_NAME, raw_location), (ANALYTICS_SCHEMA_NAME, analytics_location)):
        where = f" LOCATION '{loc}'" if loc else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
    tables = {f"{ANALYTICS_SCHEMA_NAME}.logs_clean": clean_path, f"{RAW_SCHEMA_NAME}.raw_logs": raw_path}
    for table, path in tables.items():
        if path:
            spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {_source(path)}")
    names = []
    for name in VIEW_NAMES:
        qualified = f"{ANALYTICS_SCHEMA_NAME}.{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {view_sql(name, clean_path, as_of, by_date)}")
        names.append(qualified)
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``view_name, row_count`` for each view, each counted through SQL."""
    parts = [
        spark.sql(f"SELECT count(*) AS row_count FROM {q}").select(
            F.lit(q.split(".")[-1]).alias("view_name"), "row_count"
        )
        for q in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_warehouse(
    spark: SparkSession,
    paths: pipeline.PipelinePaths,
    raw_location: str | None = None,
    analytics_location: str | None = None,
) -> list[str]:
    """Bring the clean table up to date with the raw table, and give both
    tables and the four live views their names in SQL.  Returns all six names.

    Rows that later runs append show up under the same names, and the
    last-hour views end at the time of each query.
    """
    pipeline.flatten_available(spark, paths)
    reports = register_views(
        spark, paths.clean, None, paths.raw, raw_location, analytics_location, by_date=True
    )
    return [f"{RAW_SCHEMA_NAME}.raw_logs", f"{ANALYTICS_SCHEMA_NAME}.logs_clean", *reports]


def warehouse_contents(spark: SparkSession, names: list[str]) -> DataFrame:
    """``object_name, row_count, request_count`` of tables and views: a row of a
    table is one request, a row of a report stands for those it counts."""
    parts = []
    for name in names:
        rows = spark.table(name)
        counted = [c for c in ("request_count", "total_requests") if c in rows.columns]
        requests = F.coalesce(F.sum(counted[0]), F.lit(0)) if counted else F.count(F.lit(1))
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("row_count"), requests.cast("bigint").alias("request_count")).select(
                F.lit(name).alias("object_name"), "row_count", "request_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
