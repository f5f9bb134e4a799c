"""Client-side reports: busy addresses, networks, agents and automation.

Per-client work is always pre-aggregated to (client, minute) or (client,
hour) before anything groups by client alone, so a single crawler sending
a large share of all rows reaches the per-client step as at most one row
per minute of the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import (
    agent_family,
    client_address,
    epoch_micros,
    error_count,
    hour_of,
    ip_subnet,
    is_automated_agent,
    minute_of,
    pct_half_up,
)
from accesslens.operators.endpoints import since


def top_client_ips(
    logs: DataFrame, as_of: str | None = None, lookback: str = "24 HOURS", k: int = 20
) -> DataFrame:
    """The ``k`` busiest client addresses in the trailing window with their
    errors and distinct endpoints; ties by address ascending."""
    return (
        since(logs, as_of, lookback)
        .select(client_address().alias("ip_address"), "status_code", "endpoint")
        .where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            error_count().alias("error_count"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
        )
        .orderBy(F.col("request_count").desc(), F.col("ip_address"))
        .limit(k)
    )


TOP_CLIENT_IPS_SQL = """
SELECT trim(ip_address, ' ') AS ip_address, count(*) AS request_count,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       count(DISTINCT endpoint) AS distinct_endpoints
FROM access_log
WHERE event_timestamp >= TIMESTAMP '2026-03-08 00:00:00' - INTERVAL 24 HOUR
  AND ip_address IS NOT NULL AND trim(ip_address, ' ') NOT IN ('', '-')
GROUP BY 1 ORDER BY request_count DESC, ip_address LIMIT 20
"""


def high_rate_clients(logs: DataFrame, limit: int = 60) -> DataFrame:
    """Addresses that sent more than ``limit`` requests in some minute."""
    per_minute = (
        logs.where(F.col("event_timestamp").isNotNull())
        .select(client_address().alias("ip_address"), minute_of("event_timestamp").alias("minute"))
        .where(F.col("ip_address").isNotNull())
        .groupBy("ip_address", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    peak_key = F.struct(F.col("n"), -epoch_micros("minute"))
    return (
        per_minute.groupBy("ip_address")
        .agg(
            F.count_if(F.col("n") > F.lit(limit)).alias("minutes_over"),
            F.max("n").alias("peak_requests"),
            F.max_by("minute", peak_key).alias("peak_minute"),
            F.sum("n").alias("total_requests"),
        )
        .where(F.col("minutes_over") > 0)
        .orderBy(F.col("peak_requests").desc(), "ip_address")
    )


HIGH_RATE_CLIENTS_SQL = """
WITH m AS (
  SELECT trim(ip_address, ' ') AS ip, date_trunc('minute', event_timestamp) AS minute, count(*) AS n
  FROM access_log
  WHERE event_timestamp IS NOT NULL AND ip_address IS NOT NULL AND trim(ip_address, ' ') NOT IN ('', '-')
  GROUP BY 1, 2),
p AS (SELECT ip, minute, n, row_number() OVER (PARTITION BY ip ORDER BY n DESC, minute) AS rk FROM m)
SELECT ip AS ip_address,
       CAST(count(*) FILTER (WHERE n > 60) AS BIGINT) AS minutes_over,
       max(n) AS peak_requests,
       max(CASE WHEN rk = 1 THEN minute END) AS peak_minute,
       CAST(sum(n) AS BIGINT) AS total_requests
FROM p GROUP BY ip HAVING count(*) FILTER (WHERE n > 60) > 0
"""


def distinct_clients_per_hour(logs: DataFrame) -> DataFrame:
    """Exact distinct addresses and (address, agent) pairs per hour."""
    ip = client_address()
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .select(hour_of("event_timestamp").alias("hour"), ip.alias("ip"), "user_agent")
        .groupBy("hour")
        .agg(
            F.count_distinct("ip").alias("distinct_ips"),
            F.count_distinct(
                F.when(F.col("ip").isNotNull(), F.struct("ip", F.col("user_agent").isNull(), "user_agent"))
            ).alias("distinct_visitors"),
            F.count(F.lit(1)).alias("requests"),
        )
        .orderBy("hour")
    )


DISTINCT_CLIENTS_PER_HOUR_SQL = """
WITH r AS (
  SELECT date_trunc('hour', event_timestamp) AS hour,
         CASE WHEN trim(ip_address, ' ') NOT IN ('', '-') THEN trim(ip_address, ' ') END AS ip, user_agent
  FROM access_log WHERE event_timestamp IS NOT NULL)
SELECT hour, count(DISTINCT ip) AS distinct_ips,
       count(DISTINCT CASE WHEN ip IS NOT NULL THEN row(ip, user_agent IS NULL, coalesce(user_agent, '')) END)
         AS distinct_visitors,
       count(*) AS requests
FROM r GROUP BY hour
"""


def approx_distinct_clients_per_minute(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per minute from HLL sketches.

    Each task builds a fixed-size sketch per minute and sketches are merged
    after the shuffle, so memory per minute is bounded (2^lg_config_k
    registers) however many clients there are.  Exact row counts ride
    along.  Relative standard error is about 1.04 / 2^(lg_config_k / 2).
    """
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .select(minute_of("event_timestamp").alias("minute"), client_address().alias("ip"))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.hll_sketch_agg("ip", lg_config_k).alias("sketch"),
        )
        .select("minute", "requests", F.hll_sketch_estimate("sketch").alias("approx_clients"))
        .orderBy("minute")
    )


def ip_subnet_traffic(logs: DataFrame) -> DataFrame:
    """Requests, distinct clients and errors per /24 (IPv4) or /48 (IPv6)."""
    return (
        logs.select(
            ip_subnet().alias("subnet"),
            F.trim(F.col("ip_address")).alias("ip"),
            "status_code",
        )
        .groupBy("subnet")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_distinct("ip").alias("distinct_clients"),
            error_count().alias("error_count"),
        )
        .orderBy(F.col("request_count").desc(), "subnet")
    )


def user_agent_family_breakdown(logs: DataFrame) -> DataFrame:
    """Requests, distinct clients and errors per user-agent product family."""
    return (
        logs.groupBy(agent_family().alias("agent_family"))
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_distinct("ip_address").alias("distinct_clients"),
            error_count().alias("error_count"),
        )
        .orderBy(F.col("request_count").desc(), "agent_family")
    )


def bot_traffic_share(logs: DataFrame) -> DataFrame:
    """Share of requests per hour from self-declared automated clients."""
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .groupBy(hour_of("event_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(is_automated_agent()).alias("bot_requests"),
        )
        .withColumn("bot_share_pct", pct_half_up("bot_requests", "total_requests"))
        .orderBy("hour")
    )


BOT_TRAFFIC_SHARE_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS total_requests,
       CAST(count(*) FILTER (WHERE regexp_matches(lower(user_agent), 'bot|crawler|spider|probe|compatible;')) AS BIGINT)
         AS bot_requests,
       CAST((20000 * count(*) FILTER (WHERE regexp_matches(lower(user_agent), 'bot|crawler|spider|probe|compatible;'))
             + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS bot_share_pct
FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1
"""
