"""Per-endpoint and per-family reports: top lists, errors and latency.

Trailing-window reports take ``as_of`` and a lookback; the bound is a
lower bound only (later and future event times count), and it is a plain
comparison on the stored column so it reaches the Parquet scan as a pushed
filter.  Top-k lists keep ``orderBy`` next to ``limit`` so Spark plans a
TakeOrderedAndProject (per-task top-k, then a merge) instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import (
    between_inclusive,
    day_of,
    endpoint_family,
    error_count,
    is_error,
    latency_bucket,
    minute_of,
    moment,
    pct_half_up,
)
from accesslens.operators.percentiles import exact_percentiles


def since(logs: DataFrame, as_of: str | None, lookback: str) -> DataFrame:
    """Rows with ``event_timestamp >= as_of - lookback``; no upper bound.
    Without ``as_of`` the window ends now.

    On a table partitioned by ``event_date`` the same bound is also stated
    on the date, so only the days that can hold such rows are read.
    """
    lower = moment(as_of) - F.expr(f"INTERVAL {lookback}")
    out = logs.where(F.col("event_timestamp") >= lower)
    if "event_date" in logs.columns:
        out = out.where(F.col("event_date") >= lower.cast("date"))
    return out


def top_endpoints(
    logs: DataFrame, as_of: str | None = None, lookback: str = "1 HOUR", k: int = 20
) -> DataFrame:
    """The ``k`` busiest literal endpoints in the trailing window, with mean
    latency; ties by endpoint ascending, NULL last."""
    return (
        since(logs, as_of, lookback)
        .groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        )
        .orderBy(F.col("request_count").desc(), F.col("endpoint").asc_nulls_last())
        .limit(k)
    )


TOP_ENDPOINTS_LAST_HOUR_SQL = """
SELECT endpoint, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms
FROM access_log
WHERE event_timestamp >= TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 1 HOUR
GROUP BY endpoint
ORDER BY request_count DESC, endpoint ASC NULLS LAST
LIMIT 20
"""


def p95_response_time(
    logs: DataFrame, as_of: str | None = None, lookback: str = "1 HOUR", accuracy: int = 10000
) -> DataFrame:
    """Approximate 95th-percentile latency per endpoint in the trailing
    window, slowest first; no limit.  ``percentile_approx`` keeps a
    mergeable summary per group, so hot endpoints aggregate map-side."""
    return (
        since(logs, as_of, lookback)
        .groupBy("endpoint")
        .agg(
            F.percentile_approx("response_time_ms", 0.95, accuracy).cast("double").alias("p95_response_time_ms"),
            F.count(F.lit(1)).alias("request_count"),
        )
        .orderBy(F.col("p95_response_time_ms").desc_nulls_first(), F.col("endpoint").asc_nulls_last())
    )


def error_rate_by_endpoint(
    logs: DataFrame, as_of: str | None = None, lookback: str = "1 HOUR"
) -> DataFrame:
    """Error percentage per literal endpoint in the trailing window."""
    return (
        since(logs, as_of, lookback)
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("total_requests"), error_count().alias("error_count"))
        .withColumn("error_rate_pct", pct_half_up("error_count", "total_requests"))
        .orderBy(F.col("error_rate_pct").desc(), F.col("endpoint").asc_nulls_last())
    )


ERROR_RATE_BY_ENDPOINT_LAST_HOUR_SQL = """
SELECT endpoint, total_requests, error_count,
       CAST((20000 * error_count + total_requests) // (2 * total_requests) AS DOUBLE) / 100 AS error_rate_pct
FROM (SELECT endpoint, count(*) AS total_requests,
             CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
      FROM access_log
      WHERE event_timestamp >= TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 1 HOUR
      GROUP BY endpoint)
"""


def top_error_endpoints(
    logs: DataFrame, as_of: str | None = None, lookback: str = "1 HOUR", k: int = 20
) -> DataFrame:
    """The ``k`` endpoints with most errors in the trailing window, with
    their server errors and most frequent status (smallest on ties)."""
    errors = since(logs, as_of, lookback).where(is_error())
    per_status = errors.groupBy("endpoint", "status_code").agg(F.count(F.lit(1)).alias("n"))
    top_key = F.struct(F.col("n"), -F.col("status_code"))
    return (
        per_status.groupBy("endpoint")
        .agg(
            F.sum("n").alias("error_count"),
            F.sum(F.when(between_inclusive("status_code", 500, 599), F.col("n")).otherwise(0)).alias("server_errors"),
            F.max_by("status_code", top_key).alias("top_status"),
        )
        .orderBy(F.col("error_count").desc(), F.col("endpoint").asc_nulls_last())
        .limit(k)
    )


TOP_ERROR_ENDPOINTS_LAST_HOUR_SQL = """
WITH e AS (
  SELECT endpoint, status_code, count(*) AS n FROM access_log
  WHERE event_timestamp >= TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 1 HOUR AND status_code >= 400
  GROUP BY 1, 2),
g AS (
  SELECT endpoint, CAST(sum(n) AS BIGINT) AS error_count,
         CAST(sum(CASE WHEN status_code BETWEEN 500 AND 599 THEN n ELSE 0 END) AS BIGINT) AS server_errors,
         arg_max(status_code, n * 100000 - status_code) AS top_status
  FROM e GROUP BY endpoint)
SELECT * FROM g ORDER BY error_count DESC, endpoint ASC NULLS LAST LIMIT 20
"""


def endpoint_family_stats(logs: DataFrame) -> DataFrame:
    """Traffic, errors, latency and distinct raw paths per endpoint family."""
    return (
        logs.groupBy(endpoint_family().alias("family"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            error_count().alias("error_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
        )
        .orderBy(F.col("request_count").desc(), F.col("family").asc_nulls_last())
    )


FAMILY_SQL = """
CASE WHEN regexp_full_match(split_part(endpoint, '?', 1), '/products/[0-9]+') THEN '/products/{id}'
     ELSE split_part(endpoint, '?', 1) END
"""

ENDPOINT_FAMILY_STATS_SQL = f"""
SELECT {FAMILY_SQL} AS family, count(*) AS request_count,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       avg(response_time_ms) AS avg_response_time_ms,
       count(DISTINCT endpoint) AS distinct_endpoints
FROM access_log GROUP BY 1
"""


def latency_percentiles_exact(logs: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 latency per literal endpoint over all history,
    at ranks ceil(q n) of the non-NULL latencies."""
    pct = exact_percentiles(
        logs.select("endpoint", "response_time_ms"),
        ["endpoint"],
        "response_time_ms",
        {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99},
    )
    counts = logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("request_count"))
    return counts.join(pct, counts["endpoint"].eqNullSafe(pct["endpoint"]), "left").select(
        counts["endpoint"], "request_count", "p50_ms", "p90_ms", "p99_ms"
    )


LATENCY_PERCENTILES_EXACT_SQL = """
WITH r AS (
  SELECT endpoint, response_time_ms AS v,
         row_number() OVER (PARTITION BY endpoint ORDER BY response_time_ms) AS rk,
         count(*) OVER (PARTITION BY endpoint) AS n
  FROM access_log WHERE response_time_ms IS NOT NULL),
p AS (
  SELECT endpoint,
         max(CASE WHEN rk = (50 * n + 99) // 100 THEN v END) AS p50_ms,
         max(CASE WHEN rk = (90 * n + 99) // 100 THEN v END) AS p90_ms,
         max(CASE WHEN rk = (99 * n + 99) // 100 THEN v END) AS p99_ms
  FROM r GROUP BY endpoint),
c AS (SELECT endpoint, count(*) AS request_count FROM access_log GROUP BY endpoint)
SELECT c.endpoint, c.request_count, p.p50_ms, p.p90_ms, p.p99_ms
FROM c LEFT JOIN p ON c.endpoint IS NOT DISTINCT FROM p.endpoint
"""


def latency_histogram(logs: DataFrame) -> DataFrame:
    """Requests per endpoint family and fixed latency bucket."""
    return (
        logs.where(F.col("response_time_ms").isNotNull())
        .groupBy(endpoint_family().alias("family"), latency_bucket().alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("family").asc_nulls_last(), "bucket_ms")
    )


LATENCY_HISTOGRAM_SQL = f"""
SELECT {FAMILY_SQL} AS family,
       CAST(CASE WHEN response_time_ms < 0 THEN -1 WHEN response_time_ms < 50 THEN 0
            WHEN response_time_ms < 100 THEN 50 WHEN response_time_ms < 250 THEN 100
            WHEN response_time_ms < 500 THEN 250 WHEN response_time_ms < 1000 THEN 500
            WHEN response_time_ms < 2500 THEN 1000 WHEN response_time_ms < 5000 THEN 2500
            ELSE 5000 END AS BIGINT) AS bucket_ms,
       count(*) AS requests
FROM access_log WHERE response_time_ms IS NOT NULL GROUP BY 1, 2
"""


def latency_change_vs_prior_hour(logs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Mean latency and traffic per family in the last hour against the hour
    before it; change_pct is NULL when either mean is NULL or prior is 0."""
    t = moment(as_of)
    one = F.expr("INTERVAL 1 HOUR")
    ts = F.col("event_timestamp")
    window = logs.where((ts >= t - one - one) & (ts < t))
    current = ts >= t - one
    rt = F.col("response_time_ms")
    out = window.groupBy(endpoint_family().alias("family")).agg(
        F.count_if(current).alias("current_requests"),
        F.count_if(~current).alias("prior_requests"),
        F.avg(F.when(current, rt)).alias("current_avg_ms"),
        F.avg(F.when(~current, rt)).alias("prior_avg_ms"),
    )
    change = F.when(
        F.col("prior_avg_ms") != 0,
        F.lit(100.0) * (F.col("current_avg_ms") - F.col("prior_avg_ms")) / F.col("prior_avg_ms"),
    )
    return out.withColumn("change_pct", change).orderBy(F.col("family").asc_nulls_last())


LATENCY_CHANGE_VS_PRIOR_HOUR_SQL = f"""
WITH w AS (
  SELECT {FAMILY_SQL} AS family, response_time_ms AS rt,
         event_timestamp >= TIMESTAMP '2026-03-07 23:00:00' AS cur
  FROM access_log
  WHERE event_timestamp >= TIMESTAMP '2026-03-07 22:00:00' AND event_timestamp < TIMESTAMP '2026-03-08 00:00:00'),
g AS (
  SELECT family, CAST(count(*) FILTER (WHERE cur) AS BIGINT) AS current_requests,
         CAST(count(*) FILTER (WHERE NOT cur) AS BIGINT) AS prior_requests,
         avg(CASE WHEN cur THEN rt END) AS current_avg_ms,
         avg(CASE WHEN NOT cur THEN rt END) AS prior_avg_ms
  FROM w GROUP BY family)
SELECT *, CASE WHEN prior_avg_ms <> 0 THEN 100.0 * (current_avg_ms - prior_avg_ms) / prior_avg_ms END AS change_pct
FROM g
"""


def per_minute_endpoint_family_matrix(
    logs: DataFrame, as_of: str | None = None, lookback: str = "6 HOURS"
) -> DataFrame:
    """Requests and errors per minute and endpoint family in the trailing
    window, for heat maps; empty cells are absent."""
    return (
        since(logs, as_of, lookback)
        .groupBy(minute_of("event_timestamp").alias("minute"), endpoint_family().alias("family"))
        .agg(F.count(F.lit(1)).alias("request_count"), error_count().alias("error_count"))
        .orderBy("minute", F.col("family").asc_nulls_last())
    )


PER_MINUTE_ENDPOINT_FAMILY_MATRIX_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS minute, {FAMILY_SQL} AS family,
       count(*) AS request_count, CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
FROM access_log
WHERE event_timestamp >= TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 6 HOUR
GROUP BY 1, 2
"""


def product_page_popularity(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product pages with most successful views per day.

    Only exact ``/products/<digits>`` paths with a 2xx status count; the id
    is the digits as a number.  Ranking runs over the (day, product)
    aggregate, one row per product viewed that day.
    """
    ep = F.col("endpoint")
    views = (
        logs.where(
            ep.rlike(r"^/products/[0-9]+\z")
            & between_inclusive("status_code", 200, 299)
            & F.col("event_timestamp").isNotNull()
        )
        .select(
            day_of("event_timestamp").alias("day"),
            F.substring(ep, 11, 1 << 20).try_cast("decimal(38,0)").try_cast("bigint").alias("product_id"),
            "ip_address",
        )
        .groupBy("day", "product_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("ip_address").alias("distinct_clients"))
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("product_id").asc_nulls_last())
    )
    return (
        views.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", "rank", "product_id", "views", "distinct_clients")
        .orderBy("day", "rank")
    )


PRODUCT_PAGE_POPULARITY_SQL = """
WITH v AS (
  SELECT CAST(event_timestamp AS DATE) AS day, CAST(substr(endpoint, 11) AS BIGINT) AS product_id,
         count(*) AS views, count(DISTINCT ip_address) AS distinct_clients
  FROM access_log
  WHERE regexp_full_match(endpoint, '/products/[0-9]+') AND status_code BETWEEN 200 AND 299
    AND event_timestamp IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, product_id) AS INTEGER) AS rank
      FROM v)
SELECT day, rank, product_id, views, distinct_clients FROM r WHERE rank <= 10
"""


#: Endpoints that one frequency sketch tracks.  The sketch's error is at most
#: 3.5 / 16,384 of all rows, about 0.02 %.
TRACKED_ENDPOINTS = 10_000


def heavy_hitter_endpoints(logs: DataFrame, k: int = 20) -> DataFrame:
    """About the top ``k`` endpoints by request count over all history (NULL
    left out), in bounded memory.

    Every task fills one frequency sketch of at most ``TRACKED_ENDPOINTS``
    counters, and the sketches are merged, so memory does not grow with the
    number of distinct endpoints.
    """
    top = F.expr(f"approx_top_k(endpoint, {k}, {TRACKED_ENDPOINTS})")
    return (
        logs.where(F.col("endpoint").isNotNull())
        .agg(top.alias("top"))
        .select(F.inline("top"))
        .select(F.col("item").alias("endpoint"), F.col("count").alias("est_count"))
        .orderBy(F.col("est_count").desc(), "endpoint")
    )


def latency_sketch_rollup(logs: DataFrame, hourly_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Hourly mergeable latency sketches per family, rolled up to days.

    Returns ``(hourly, daily)``.  ``hourly`` has one KLL sketch per (hour,
    family); ``daily`` merges the hourly sketches of each day and reads
    p95 and p99 from the merged sketch, so a day never rescans raw rows.
    When ``hourly_path`` is given the hourly table is written there first
    and the daily rollup reads it back.
    """
    used = logs.where(F.col("event_timestamp").isNotNull() & F.col("response_time_ms").isNotNull())
    hourly = used.groupBy(
        F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("hour"),
        endpoint_family().alias("family"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.kll_sketch_agg_bigint("response_time_ms", 400).alias("sketch"),
    )
    if hourly_path is not None:
        hourly.write.mode("errorifexists").parquet(hourly_path)
        hourly = logs.sparkSession.read.parquet(hourly_path)
    daily = (
        hourly.groupBy(day_of("hour").alias("day"), "family")
        .agg(F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
        .select(
            "day",
            "family",
            "requests",
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.95)).cast("double").alias("p95_ms"),
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.99)).cast("double").alias("p99_ms"),
        )
        .orderBy("day", F.col("family").asc_nulls_last())
    )
    return hourly, daily


def dashboard_panels(logs: DataFrame, as_of: str | None = None) -> DataFrame:
    """The four dashboard panels as one long table.

    ``panel`` is ``requests`` (earliest 60 minutes of traffic),
    ``error_rate`` (earliest 60 minutes of error percentage),
    ``top_endpoints`` (20 busiest endpoints of the trailing hour, value =
    mean latency) or ``p95`` (approximate 95th-percentile latency per
    endpoint in the trailing hour).  All four come from the one ``logs``
    DataFrame, whose file listing is fixed when it is created, so they
    describe the same version of the table.
    """
    from accesslens.operators.traffic import error_series, request_series

    null_ts = F.lit(None).cast("timestamp_ntz")
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")
    requests = request_series(logs).select(
        F.lit("requests").alias("panel"), "minute", null_str.alias("endpoint"),
        "request_count", F.col("request_count").cast("double").alias("value"),
    )
    errors = error_series(logs).select(
        F.lit("error_rate").alias("panel"), "minute", null_str.alias("endpoint"),
        null_long.alias("request_count"), F.col("error_rate_pct").cast("double").alias("value"),
    )
    top = top_endpoints(logs, as_of).select(
        F.lit("top_endpoints").alias("panel"), null_ts.alias("minute"), "endpoint",
        "request_count", F.col("avg_response_time_ms").cast("double").alias("value"),
    )
    p95 = p95_response_time(logs, as_of).select(
        F.lit("p95").alias("panel"), null_ts.alias("minute"), "endpoint",
        "request_count", F.col("p95_response_time_ms").cast("double").alias("value"),
    )
    return requests.unionByName(errors).unionByName(top).unionByName(p95)
