"""What visitors do over time: retries after errors, and returns on later days.

Both jobs reduce a visitor to a digest of address and user agent before the
first shuffle, so long user agents never travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import day_of, endpoint_family, epoch_micros, error_count, floor_div, pct_half_up
from accesslens.operators.endpoints import FAMILY_SQL
from accesslens.operators.percentiles import exact_percentiles
from accesslens.operators.sessions import session_rows


def digest_of(*texts: str) -> Column:
    """A 128-bit digest of several texts, each NULL or not; lengths keep their borders apart."""
    parts = [x for t in texts for x in (F.coalesce(F.length(t), F.lit(-1)).cast("string"), F.coalesce(t, F.lit("")))]
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def error_recovery_by_family(logs: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Per endpoint family: failed requests, how many of them the visitor
    tried again within the time limit, how many got through, and the median
    time until then in whole milliseconds.

    A retry is a later request of the same visitor for exactly the same
    endpoint.  Time is cut into pieces as long as the limit: what follows a
    failure lies in its own piece or the next one.  Only the first request and
    the first success of each piece are passed on, so a crawler's requests are
    spread over as many tasks as there are pieces.
    """
    limit = within_minutes * 60_000_000
    rows = (
        session_rows(logs)
        .where("endpoint is not null")
        .select(
            digest_of("ip_address", "user_agent", "endpoint").alias("page"),
            endpoint_family().alias("family"),
            epoch_micros("event_timestamp").alias("at"),
            "status_code",
        )
        .withColumn("piece", floor_div("at", limit))
    )
    moments = rows.groupBy("page", "piece", "family", "at").agg(
        error_count().alias("failures"), F.count_if(F.col("status_code") < 400).alias("successes")
    )
    success_at = F.when(F.col("successes") > 0, F.col("at"))
    latest_first = Window.partitionBy("page", "piece").orderBy(F.desc("at"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.withColumn("retry", F.lag("at").over(latest_first)).withColumn(
        "success", F.last(success_at, ignorenulls=True).over(later)
    )
    next_piece = rows.groupBy("page", (F.col("piece") - 1).alias("piece")).agg(
        F.min("at").alias("next_retry"), F.min(F.when(F.col("status_code") < 400, F.col("at"))).alias("next_success")
    )
    waits = (
        moments.where("failures > 0")
        .join(next_piece, ["page", "piece"], "left")
        .select(
            "family",
            "failures",
            (F.coalesce("retry", "next_retry") - F.col("at")).alias("retry_wait"),
            (F.coalesce("success", "next_success") - F.col("at")).alias("success_wait"),
        )
        .select(
            "family",
            "failures",
            F.when(F.col("retry_wait") <= limit, F.col("failures")).alias("retried"),
            F.when(F.col("success_wait") <= limit, F.col("failures")).alias("recovered"),
            F.when(F.col("success_wait") <= limit, floor_div("success_wait", 1000)).alias("recovery_ms"),
        )
    )
    counts = waits.groupBy("family").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("failures", "retried", "recovered"))
    )
    medians = exact_percentiles(waits, ["family"], "recovery_ms", {"median_recovery_ms": 50}, times="recovered")
    return counts.join(medians, "family", "left")


ERROR_RECOVERY_BY_FAMILY_SQL = f"""
WITH r AS (
  SELECT trim(ip_address, ' ') AS ip, user_agent, endpoint, status_code, event_timestamp AS ts
  FROM access_log
  WHERE event_timestamp IS NOT NULL AND endpoint IS NOT NULL
    AND ip_address IS NOT NULL AND trim(ip_address, ' ') NOT IN ('', '-')),
f AS (SELECT *, row_number() OVER () AS id FROM r WHERE status_code >= 400),
w AS (
  SELECT f.id, any_value(f.endpoint) AS endpoint, count(r.ts) > 0 AS retried,
         date_diff('microsecond', any_value(f.ts), min(r.ts) FILTER (WHERE r.status_code < 400)) // 1000 AS ms
  FROM f LEFT JOIN r ON r.ip = f.ip AND r.user_agent IS NOT DISTINCT FROM f.user_agent
    AND r.endpoint = f.endpoint AND r.ts > f.ts AND r.ts <= f.ts + INTERVAL 30 MINUTE
  GROUP BY f.id)
SELECT {FAMILY_SQL} AS family,
       count(*) AS failures, count_if(retried) AS retried, count(ms) AS recovered,
       quantile_disc(ms, 0.5) AS median_recovery_ms
FROM w GROUP BY 1"""


def visitor_retention_cohorts(logs: DataFrame) -> DataFrame:
    """Visitors grouped by their first day, and how many of each group were
    active so many days later.

    Each visitor's set of active days is one aggregate with a map-side part,
    so repeated rows are dropped before the only shuffle of visitors.
    """
    visitors = (
        session_rows(logs)
        .groupBy(digest_of("ip_address", "user_agent").alias("visitor"))
        .agg(F.collect_set(day_of("event_timestamp")).alias("days"))
    )
    active = visitors.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_visitors")
    )
    first_day = F.max(F.when(F.col("days_later") == 0, F.col("active_visitors")))
    sized = counts.withColumn("cohort_size", first_day.over(Window.partitionBy("cohort_day")))
    return sized.select(
        "cohort_day",
        "days_later",
        "cohort_size",
        "active_visitors",
        pct_half_up("active_visitors", "cohort_size").alias("retention_pct"),
    )


VISITOR_RETENTION_COHORTS_SQL = """
WITH v AS (
  SELECT DISTINCT trim(ip_address, ' ') AS ip, user_agent, CAST(event_timestamp AS DATE) AS day
  FROM access_log
  WHERE event_timestamp IS NOT NULL AND ip_address IS NOT NULL AND trim(ip_address, ' ') NOT IN ('', '-')),
c AS (SELECT *, min(day) OVER (PARTITION BY ip, user_agent) AS cohort_day FROM v),
n AS (SELECT cohort_day, day - cohort_day AS days_later, count(*) AS active FROM c GROUP BY 1, 2),
s AS (SELECT *, max(active) FILTER (WHERE days_later = 0) OVER (PARTITION BY cohort_day) AS size FROM n)
SELECT cohort_day, days_later, size, active, ((20000 * active + size) // (2 * size)) / 100.0
FROM s"""
