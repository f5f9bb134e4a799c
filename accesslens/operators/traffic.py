"""Traffic over event time: per-minute series, rollups and trailing windows.

Every function takes the clean request log (``logs``) and returns a lazy
DataFrame.  Grouping happens on truncated event time, so Spark plans a
partial aggregate before one shuffle on the time key; the shuffle carries
one row per key per task, however hot a minute is.  Trailing windows are
computed by fanning each minute's counts out to the minutes whose window
contains it and re-aggregating, which stays distributed instead of sorting
the whole series in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import (
    between_inclusive,
    day_of,
    epoch_micros,
    epoch_minute,
    error_count,
    floor_div,
    hour_of,
    minute_from_index,
    minute_of,
    pct_half_up,
    ts_literal,
)

# ---------------------------------------------------------------- per minute


def traffic_per_minute(logs: DataFrame) -> DataFrame:
    """Requests and mean latency per minute of event time, newest first.

    NULL event times form one NULL minute, listed first.  Repeated rows
    count; the mean covers non-NULL latencies and is not rounded.
    """
    return (
        logs.groupBy(minute_of("event_timestamp").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        )
        .orderBy(F.col("minute").desc_nulls_first())
    )


TRAFFIC_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_timestamp) AS minute,
       count(*) AS request_count,
       avg(response_time_ms) AS avg_response_time_ms
FROM access_log
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST
"""


def error_rate_per_minute(logs: DataFrame, min_status: int = 400) -> DataFrame:
    """Total requests, errors (status >= min_status) and error percentage
    per minute, newest first; the percentage is exact, rounded half up."""
    return (
        logs.groupBy(minute_of("event_timestamp").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            error_count("status_code", min_status).alias("error_count"),
        )
        .withColumn("error_rate_pct", pct_half_up("error_count", "total_requests"))
        .orderBy(F.col("minute").desc_nulls_first())
    )


ERROR_RATE_PER_MINUTE_SQL = """
SELECT minute, total_requests, error_count,
       CAST((20000 * error_count + total_requests) // (2 * total_requests) AS DOUBLE) / 100
         AS error_rate_pct
FROM (SELECT date_trunc('minute', event_timestamp) AS minute,
             count(*) AS total_requests,
             CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
      FROM access_log GROUP BY 1)
ORDER BY minute DESC NULLS FIRST
"""


def request_series(logs: DataFrame, n: int = 60, latest: bool = False) -> DataFrame:
    """Chart series of requests per minute, ascending.

    By default the earliest ``n`` rows of traffic_per_minute (NULL minute
    last, so it appears only when fewer than ``n`` minutes exist).  With
    ``latest=True`` the newest ``n`` non-NULL minutes instead.
    """
    per_minute = traffic_per_minute(logs).select("minute", "request_count")
    if latest:
        newest = per_minute.where(F.col("minute").isNotNull()).orderBy(F.col("minute").desc()).limit(n)
        return newest.orderBy("minute")
    return per_minute.orderBy(F.col("minute").asc_nulls_last()).limit(n)


REQUEST_SERIES_SQL = """
SELECT minute, request_count FROM (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS request_count
  FROM access_log GROUP BY 1)
ORDER BY minute ASC NULLS LAST
LIMIT 60
"""

LATEST_REQUEST_SERIES_SQL = """
SELECT minute, request_count FROM (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS request_count
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1
  ORDER BY minute DESC LIMIT 60)
ORDER BY minute
"""


def error_series(logs: DataFrame, n: int = 60, latest: bool = False) -> DataFrame:
    """Chart series of error percentage per minute, ascending; the earliest
    ``n`` rows of error_rate_per_minute (or the newest with ``latest``)."""
    per_minute = error_rate_per_minute(logs).select("minute", "error_rate_pct")
    if latest:
        newest = per_minute.where(F.col("minute").isNotNull()).orderBy(F.col("minute").desc()).limit(n)
        return newest.orderBy("minute")
    return per_minute.orderBy(F.col("minute").asc_nulls_last()).limit(n)


ERROR_SERIES_SQL = """
SELECT minute,
       CAST((20000 * e + t) // (2 * t) AS DOUBLE) / 100 AS error_rate_pct
FROM (SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS t,
             CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS e
      FROM access_log GROUP BY 1)
ORDER BY minute ASC NULLS LAST
LIMIT 60
"""


def recent_minutes(per_minute: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a per-minute view in its newest-first order."""
    return per_minute.orderBy(F.col("minute").desc_nulls_first()).limit(n)


RECENT_MINUTES_SQL = """
SELECT date_trunc('minute', event_timestamp) AS minute,
       count(*) AS request_count,
       avg(response_time_ms) AS avg_response_time_ms
FROM access_log
GROUP BY 1
ORDER BY 1 DESC NULLS FIRST
LIMIT 20
"""


def status_class_per_minute(logs: DataFrame) -> DataFrame:
    """Requests per minute by status class; ``other`` holds every other or
    NULL status, so the five counts sum to the minute's rows."""
    s = "status_code"
    return (
        logs.groupBy(minute_of("event_timestamp").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(between_inclusive(s, 200, 299)).alias("s2xx"),
            F.count_if(between_inclusive(s, 300, 399)).alias("s3xx"),
            F.count_if(between_inclusive(s, 400, 499)).alias("s4xx"),
            F.count_if(between_inclusive(s, 500, 599)).alias("s5xx"),
        )
        .withColumn("other", F.col("_rows") - F.col("s2xx") - F.col("s3xx") - F.col("s4xx") - F.col("s5xx"))
        .drop("_rows")
        .orderBy(F.col("minute").desc_nulls_first())
    )


STATUS_CLASS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', event_timestamp) AS minute,
       CAST(count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS BIGINT) AS s2xx,
       CAST(count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS BIGINT) AS s3xx,
       CAST(count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS BIGINT) AS s4xx,
       CAST(count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS BIGINT) AS s5xx,
       CAST(count(*) FILTER (WHERE status_code IS NULL OR status_code < 200 OR status_code > 599) AS BIGINT) AS other
FROM access_log GROUP BY 1
"""


def slow_request_rate_per_minute(logs: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    """Share of timed requests per minute slower than ``threshold_ms``."""
    rt = F.col("response_time_ms")
    return (
        logs.groupBy(minute_of("event_timestamp").alias("minute"))
        .agg(
            F.count(rt).alias("timed_requests"),
            F.count_if(F.coalesce(rt > F.lit(threshold_ms), F.lit(False))).alias("slow_requests"),
        )
        .withColumn("slow_pct", pct_half_up("slow_requests", "timed_requests"))
        .orderBy(F.col("minute").desc_nulls_first())
    )


SLOW_REQUEST_RATE_PER_MINUTE_SQL = """
SELECT minute, timed_requests, slow_requests,
       CASE WHEN timed_requests > 0 THEN
         CAST((20000 * slow_requests + timed_requests) // (2 * timed_requests) AS DOUBLE) / 100
       END AS slow_pct
FROM (SELECT date_trunc('minute', event_timestamp) AS minute,
             count(response_time_ms) AS timed_requests,
             CAST(count(*) FILTER (WHERE response_time_ms > 1000) AS BIGINT) AS slow_requests
      FROM access_log GROUP BY 1)
"""


def late_arrivals_by_minute(logs: DataFrame, grace_minutes: int = 5) -> DataFrame:
    """Event minutes that received rows after they were first reportable.

    A row is on time when it loaded before the minute's end plus the grace
    period (``loaded_at < minute + 1 + grace`` minutes).  Only minutes with
    at least one late row are listed.
    """
    minute = minute_of("event_timestamp")
    deadline = minute + F.expr(f"INTERVAL {grace_minutes + 1} MINUTES")
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .groupBy(minute.alias("minute"))
        .agg(
            F.count_if(F.col("loaded_at") < deadline).alias("on_time_rows"),
            F.count(F.lit(1)).alias("_rows"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .withColumn("late_rows", F.col("_rows") - F.col("on_time_rows"))
        .where(F.col("late_rows") > 0)
        .select("minute", "on_time_rows", "late_rows", "last_loaded")
        .orderBy("minute")
    )


LATE_ARRIVALS_BY_MINUTE_SQL = """
SELECT minute, on_time_rows, late_rows, last_loaded FROM (
  SELECT date_trunc('minute', event_timestamp) AS minute,
         CAST(count(*) FILTER (WHERE loaded_at < date_trunc('minute', event_timestamp) + INTERVAL 6 MINUTE) AS BIGINT)
           AS on_time_rows,
         CAST(count(*) FILTER (WHERE loaded_at >= date_trunc('minute', event_timestamp) + INTERVAL 6 MINUTE) AS BIGINT)
           AS late_rows,
         max(loaded_at) AS last_loaded
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1)
WHERE late_rows > 0
"""

# ------------------------------------------------------------ hour and day


def hourly_traffic_rollup(logs: DataFrame) -> DataFrame:
    """Requests, errors, mean latency and exact distinct clients per hour of
    event time; NULL event times form the NULL hour."""
    return (
        logs.groupBy(hour_of("event_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            error_count().alias("error_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.count_distinct("ip_address").alias("distinct_clients"),
        )
        .orderBy(F.col("hour").desc_nulls_first())
    )


HOURLY_TRAFFIC_ROLLUP_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour,
       count(*) AS request_count,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       avg(response_time_ms) AS avg_response_time_ms,
       count(DISTINCT ip_address) AS distinct_clients
FROM access_log GROUP BY 1
"""


def daily_traffic_summary(logs: DataFrame) -> DataFrame:
    """Per day of event time: requests, error rate, mean latency and the
    busiest minute (earliest on ties) with its request count.

    One aggregation to (day, minute) feeds both the day totals and the peak,
    so the raw rows are shuffled once.
    """
    per_minute = (
        logs.where(F.col("event_timestamp").isNotNull())
        .groupBy(
            day_of("event_timestamp").alias("day"),
            minute_of("event_timestamp").alias("minute"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            error_count().alias("errors"),
            F.sum("response_time_ms").alias("latency_sum"),
            F.count("response_time_ms").alias("latency_n"),
        )
    )
    # Highest count first, then the earliest minute.
    peak_key = F.struct(F.col("n"), -epoch_micros("minute"))
    return (
        per_minute.groupBy("day")
        .agg(
            F.sum("n").alias("request_count"),
            F.sum("errors").alias("errors"),
            F.sum("latency_sum").alias("latency_sum"),
            F.sum("latency_n").alias("latency_n"),
            F.max_by("minute", peak_key).alias("peak_minute"),
            F.max("n").alias("peak_requests"),
        )
        .select(
            "day",
            "request_count",
            pct_half_up("errors", "request_count").alias("error_rate_pct"),
            (F.col("latency_sum").cast("double") / F.col("latency_n")).alias("avg_response_time_ms"),
            "peak_minute",
            "peak_requests",
        )
        .orderBy("day")
    )


DAILY_TRAFFIC_SUMMARY_SQL = """
WITH m AS (
  SELECT CAST(event_timestamp AS DATE) AS day, date_trunc('minute', event_timestamp) AS minute,
         count(*) AS n
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2),
peak AS (
  SELECT day, minute AS peak_minute, n AS peak_requests FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, minute ASC) AS rk FROM m)
  WHERE rk = 1),
d AS (
  SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS request_count,
         CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS errors,
         avg(response_time_ms) AS avg_response_time_ms
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1)
SELECT d.day, d.request_count,
       CAST((20000 * errors + request_count) // (2 * request_count) AS DOUBLE) / 100 AS error_rate_pct,
       d.avg_response_time_ms, peak.peak_minute, peak.peak_requests
FROM d JOIN peak USING (day)
"""


def status_code_daily_distribution(logs: DataFrame) -> DataFrame:
    """Requests per status code per day with the code's share of the day.

    The day total comes from a window over the (day, status) aggregate,
    which holds one row per distinct status code of the day.
    """
    from pyspark.sql import Window

    per_code = (
        logs.where(F.col("event_timestamp").isNotNull())
        .groupBy(day_of("event_timestamp").alias("day"), "status_code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return (
        per_code.withColumn("share_pct", pct_half_up(F.col("requests"), day_total))
        .orderBy("day", F.col("status_code").asc_nulls_last())
    )


STATUS_CODE_DAILY_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT CAST(event_timestamp AS DATE) AS day, status_code, count(*) AS requests
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, CAST(sum(requests) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT c.day, c.status_code, c.requests,
       CAST((20000 * c.requests + t.total) // (2 * t.total) AS DOUBLE) / 100 AS share_pct
FROM c JOIN t USING (day)
"""


def requests_by_method(logs: DataFrame) -> DataFrame:
    """Requests, errors and mean latency per HTTP method as stored (case
    matters; NULL is one group)."""
    return (
        logs.groupBy("http_method")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            error_count().alias("error_count"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
        )
        .orderBy(F.col("request_count").desc(), F.col("http_method").asc_nulls_last())
    )


REQUESTS_BY_METHOD_SQL = """
SELECT http_method, count(*) AS request_count,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       avg(response_time_ms) AS avg_response_time_ms
FROM access_log GROUP BY 1
"""

# -------------------------------------------------------- trailing windows


def _minute_counts(logs: DataFrame) -> DataFrame:
    """Rows and errors per non-NULL event minute, keyed by minute index."""
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .groupBy(epoch_minute("event_timestamp").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), error_count().alias("e"))
    )


def rolling_error_rate_15m(logs: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Trailing error rate at every minute with rows.

    The window of minute m covers event times in [m - 14 min, m + 1 min).
    Each minute's counts are sent to the ``window_minutes`` minutes whose
    window contains it and summed there; minutes without rows still feed
    their neighbours but get no row themselves.
    """
    counts = _minute_counts(logs)
    spread = counts.select(
        "m", "n", "e", F.explode(F.sequence(F.lit(0), F.lit(window_minutes - 1))).alias("k")
    ).select((F.col("m") + F.col("k")).alias("m"), "n", "e")
    windows = spread.groupBy("m").agg(
        F.sum("n").alias("window_requests"), F.sum("e").alias("window_errors")
    )
    return (
        windows.join(counts.select("m"), "m")
        .select(
            minute_from_index("m").alias("minute"),
            "window_requests",
            "window_errors",
            pct_half_up("window_errors", "window_requests").alias("window_error_pct"),
        )
        .orderBy("minute")
    )


ROLLING_ERROR_RATE_15M_SQL = """
WITH m AS (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS n,
         CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS e
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1)
SELECT a.minute,
       CAST(sum(b.n) AS BIGINT) AS window_requests,
       CAST(sum(b.e) AS BIGINT) AS window_errors,
       CAST((20000 * sum(b.e) + sum(b.n)) // (2 * sum(b.n)) AS DOUBLE) / 100 AS window_error_pct
FROM m a JOIN m b ON b.minute >= a.minute - INTERVAL 14 MINUTE AND b.minute <= a.minute
GROUP BY a.minute
"""


def error_burst_minutes(
    logs: DataFrame, threshold_pct: float = 20, min_requests: int = 20
) -> DataFrame:
    """Minutes whose error rate exceeds ``threshold_pct`` with at least
    ``min_requests`` requests, labelled with the run of consecutive
    qualifying minutes they belong to.

    Runs are found with the gaps-and-islands rule (minute index minus its
    rank is constant along a run).  The window sees only alert minutes,
    an already aggregated and filtered set bounded by the time span.
    """
    from pyspark.sql import Window

    counts = _minute_counts(logs)
    alerts = counts.where(
        (F.col("n") >= F.lit(min_requests)) & (F.col("e") * F.lit(100) > F.lit(threshold_pct) * F.col("n"))
    )
    island = F.col("m") - F.row_number().over(Window.orderBy("m"))
    runs = alerts.withColumn("island", island)
    by_island = Window.partitionBy("island")
    return (
        runs.select(
            minute_from_index("m").alias("minute"),
            F.col("n").alias("total_requests"),
            F.col("e").alias("error_count"),
            minute_from_index(F.min("m").over(by_island)).alias("burst_start"),
            F.count(F.lit(1)).over(by_island).alias("run_length"),
        )
        .orderBy("minute")
    )


ERROR_BURST_MINUTES_SQL = """
WITH m AS (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS total_requests,
         CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1),
q AS (SELECT *, epoch(minute) // 60 AS idx FROM m
      WHERE total_requests >= 20 AND 100 * error_count > 20 * total_requests),
g AS (SELECT *, idx - row_number() OVER (ORDER BY minute) AS island FROM q)
SELECT minute, total_requests, error_count,
       min(minute) OVER (PARTITION BY island) AS burst_start,
       count(*) OVER (PARTITION BY island) AS run_length
FROM g
"""


def traffic_anomaly_zscore(
    logs: DataFrame,
    range_start: str = "2026-03-01 00:00:00",
    range_end: str = "2026-03-08 00:00:00",
    baseline_minutes: int = 60,
    z_limit: float = 3.0,
) -> DataFrame:
    """Minutes whose request count departs sharply from the trailing mean.

    Counts cover every minute in [range_start, range_end), empty minutes
    counting 0.  For minutes at least ``baseline_minutes`` after the start,
    the baseline is the mean and population standard deviation of the
    preceding ``baseline_minutes`` counts; a minute is flagged when the
    deviation is positive and |z| > ``z_limit``.  Sums of counts and of
    squared counts are gathered by fanning each non-empty minute out to the
    minutes whose baseline includes it, so the variance is exact integer
    arithmetic until the final square root.
    """
    spark = logs.sparkSession
    lo, hi = ts_literal(range_start), ts_literal(range_end)
    start_idx = spark.range(1).select(epoch_minute(lo).alias("s"), epoch_minute(hi).alias("e"))
    counts = (
        logs.where((F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi))
        .groupBy(epoch_minute("event_timestamp").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = start_idx.first()
    grid = spark.range(bounds["s"] + baseline_minutes, bounds["e"]).select(F.col("id").alias("m"))
    spread = counts.select(
        "m", "n", F.explode(F.sequence(F.lit(1), F.lit(baseline_minutes))).alias("k")
    ).select((F.col("m") + F.col("k")).alias("m"), F.col("n").alias("x"))
    baseline = spread.groupBy("m").agg(
        F.sum("x").alias("s1"), F.sum(F.col("x") * F.col("x")).alias("s2")
    )
    w = float(baseline_minutes)
    joined = (
        grid.join(baseline, "m", "left")
        .join(counts, "m", "left")
        .select(
            "m",
            F.coalesce("n", F.lit(0)).alias("request_count"),
            F.coalesce("s1", F.lit(0)).alias("s1"),
            F.coalesce("s2", F.lit(0)).alias("s2"),
        )
    )
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # squares of busy hours exceed a long
    var_num = F.lit(baseline_minutes) * wide("s2") - wide("s1") * wide("s1")
    out = joined.select(
        minute_from_index("m").alias("minute"),
        F.col("request_count").cast("long").alias("request_count"),
        (F.col("s1") / F.lit(w)).alias("baseline_mean"),
        (F.sqrt(var_num.cast("double")) / F.lit(w)).alias("baseline_std"),
        F.col("s1"),
        var_num.alias("var_num"),
    ).withColumn("z_score", (F.col("request_count") - F.col("baseline_mean")) / F.col("baseline_std"))
    # |z| > limit decided in exact integer arithmetic: (w*n - s1)^2 > limit^2 * (w*s2 - s1^2)
    dev = (F.lit(baseline_minutes) * F.col("request_count") - F.col("s1")).cast("decimal(19,0)")
    flagged = (F.col("var_num") > 0) & (
        (dev * dev).cast("double") > F.lit(z_limit * z_limit) * F.col("var_num").cast("double")
    )
    return out.where(flagged).drop("s1", "var_num").orderBy("minute")


TRAFFIC_ANOMALY_ZSCORE_SQL = """
WITH grid AS (
  SELECT range AS minute FROM range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-03-08 00:00:00',
                                    INTERVAL 1 MINUTE)),
c AS (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS n FROM access_log
  WHERE event_timestamp >= TIMESTAMP '2026-03-01 00:00:00' AND event_timestamp < TIMESTAMP '2026-03-08 00:00:00'
  GROUP BY 1),
f AS (SELECT grid.minute, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (minute)),
b AS (
  SELECT minute, n,
         avg(n) OVER w AS baseline_mean, stddev_pop(n) OVER w AS baseline_std,
         sum(n) OVER w AS s1, sum(n * n) OVER w AS s2
  FROM f WINDOW w AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, CAST(n AS BIGINT) AS request_count, baseline_mean, baseline_std,
       (n - baseline_mean) / baseline_std AS z_score
FROM b
WHERE minute >= TIMESTAMP '2026-03-01 01:00:00' AND 60 * s2 - s1 * s1 > 0
  AND (60 * n - s1) * (60 * n - s1) > 9 * (60 * s2 - s1 * s1)
"""


def load_latency_stats(logs: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Freshness per hour of load time: how long after the event each
    request reached the raw table.

    delay is ``loaded_at - event_timestamp`` in whole seconds rounded down.
    p50 and p95 are the delays at ranks ceil(0.5 n) and ceil(0.95 n).
    """
    from accesslens.operators.percentiles import exact_percentiles

    delay = floor_div(epoch_micros("loaded_at") - epoch_micros("event_timestamp"), 1_000_000)
    rows = logs.where(F.col("event_timestamp").isNotNull()).select(
        hour_of("loaded_at").alias("load_hour"), delay.alias("delay")
    )
    pct = exact_percentiles(rows, ["load_hour"], "delay", {"p50_delay_s": 50, "p95_delay_s": 95})
    stats = rows.groupBy("load_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > F.lit(late_after_s)).alias("late_rows"),
    )
    return (
        stats.join(pct, "load_hour")
        .select("load_hour", "rows", "p50_delay_s", "p95_delay_s", "max_delay_s", "late_rows")
        .orderBy("load_hour")
    )


LOAD_LATENCY_STATS_SQL = """
WITH d AS (
  SELECT date_trunc('hour', loaded_at) AS load_hour,
         CAST(floor((epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1000000.0) AS BIGINT) AS delay
  FROM access_log WHERE event_timestamp IS NOT NULL),
r AS (SELECT load_hour, delay,
             row_number() OVER (PARTITION BY load_hour ORDER BY delay) AS rk,
             count(*) OVER (PARTITION BY load_hour) AS n FROM d)
SELECT load_hour, n AS rows,
       max(CASE WHEN rk = (50 * n + 99) // 100 THEN delay END) AS p50_delay_s,
       max(CASE WHEN rk = (95 * n + 99) // 100 THEN delay END) AS p95_delay_s,
       max(delay) AS max_delay_s,
       CAST(count(*) FILTER (WHERE delay > 300) AS BIGINT) AS late_rows
FROM r GROUP BY load_hour, n
"""
