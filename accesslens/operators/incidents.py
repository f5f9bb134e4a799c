"""Which requests fail more than usual while something is wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import endpoint_family, error_count, ts_literal
from accesslens.operators.endpoints import FAMILY_SQL

DIMENSIONS = ["family", "http_method", "ip_address", "user_agent"]


def incident_error_drivers(logs: DataFrame, start: str, end: str, baseline: str = "24 hours") -> DataFrame:
    """Requests and errors of an incident (``start`` to ``end``, exclusive)
    per endpoint family, method, address and user agent, beside those of the
    ``baseline`` time before it and the errors that this baseline predicts.

    A value that the baseline lacks is held to the error rate of all baseline
    rows.  Grouping sets count all four dimensions in one scan, with a map-side
    part; the time bounds reach the scan.
    """
    since = ts_literal(start) - F.expr(f"INTERVAL {baseline}")
    rows = logs.where((F.col("event_timestamp") >= since) & (F.col("event_timestamp") < ts_literal(end))).select(
        endpoint_family().alias("family"),
        *DIMENSIONS[1:],
        (F.col("event_timestamp") >= ts_literal(start)).alias("during"),
        F.when(F.col("event_timestamp") >= ts_literal(start), F.col("status_code")).alias("status_during"),
        F.when(F.col("event_timestamp") < ts_literal(start), F.col("status_code")).alias("status_before"),
    )
    counts = [
        F.count_if("during").alias("incident_requests"),
        error_count("status_during").alias("incident_errors"),
        F.count_if(~F.col("during")).alias("baseline_requests"),
        error_count("status_before").alias("baseline_errors"),
    ]
    rate = F.try_divide("baseline_errors", "baseline_requests")
    usual = rows.agg(*counts[2:]).select(F.coalesce(rate, F.lit(0.0))).scalar()
    dimension, value = F.lit(None), F.lit(None)
    for name in DIMENSIONS:
        dimension = F.when(F.grouping(name) == 0, name).otherwise(dimension)
        value = F.when(F.grouping(name) == 0, F.col(name)).otherwise(value)
    grouped = rows.groupingSets([[name] for name in DIMENSIONS], *DIMENSIONS).agg(
        dimension.alias("dimension"), value.alias("value"), *counts
    )
    return grouped.drop(*DIMENSIONS).where("incident_requests > 0").withColumn(
        "expected_errors", F.col("incident_requests") * F.coalesce(rate, usual)
    )


INCIDENT_ERROR_DRIVERS_SQL = f"""
WITH r AS (
  SELECT {FAMILY_SQL} AS family,
         http_method, ip_address, user_agent, coalesce(status_code >= 400, false) AS bad,
         event_timestamp >= TIMESTAMP '2026-03-05 14:00:00' AS during
  FROM access_log
  WHERE event_timestamp >= TIMESTAMP '2026-03-04 14:00:00' AND event_timestamp < TIMESTAMP '2026-03-05 14:20:00'),
d AS (
  SELECT 'family' AS dimension, family AS value, bad, during FROM r
  UNION ALL SELECT 'http_method', http_method, bad, during FROM r
  UNION ALL SELECT 'ip_address', ip_address, bad, during FROM r
  UNION ALL SELECT 'user_agent', user_agent, bad, during FROM r),
g AS (
  SELECT dimension, value, count_if(during) AS n, count_if(during AND bad) AS e,
         count_if(NOT during) AS bn, count_if(NOT during AND bad) AS be
  FROM d GROUP BY 1, 2),
u AS (SELECT coalesce(count_if(NOT during AND bad) / nullif(count_if(NOT during), 0), 0) AS usual FROM r)
SELECT dimension, value, n, e, bn, be, n * coalesce(be / nullif(bn, 0), usual) FROM g, u WHERE n > 0"""
