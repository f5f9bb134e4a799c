"""How many requests the site serves at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import epoch_micros, floor_div, minute_from_index
from accesslens.operators.quality import DEDUP_CLEAN_BY_LOG_ID_SQL, dedup_clean_by_log_id

SECOND = 1_000_000
MINUTE = 60 * SECOND
#: Longer latencies are taken for faulty measurements.
LONGEST_MS = 3_600_000


def peak_concurrency_per_minute(logs: DataFrame, longest_ms: int = LONGEST_MS) -> DataFrame:
    """Per minute, the largest number of requests in progress at one instant,
    the first such instant, and the mean number over the minute.

    A request is in progress from its event time until its latency has passed,
    the end excluded; redelivered records count once.  Every request adds one
    at its start and takes one at its end in each minute it touches.  These
    changes are summed per instant before they are shuffled, then per second;
    running totals over the seconds of a minute give what each second starts
    with, so no task ever sorts more than the instants of one second.
    """
    start = epoch_micros("event_timestamp")
    # The user agent is the last column to decide between copies, so the times do not depend on it.
    spans = (
        dedup_clean_by_log_id(logs.drop("user_agent"))
        .where(F.col("event_timestamp").isNotNull() & F.col("response_time_ms").between(1, longest_ms))
        .select(start.alias("start"), (start + F.col("response_time_ms") * 1000).alias("end"))
    )
    first, last = floor_div("start", MINUTE), floor_div(F.col("end") - 1, MINUTE)
    parts = spans.select("start", "end", F.explode(F.sequence(first, last)).alias("minute")).select(
        "minute",
        F.greatest("start", F.col("minute") * MINUTE).alias("start"),
        F.least("end", (F.col("minute") + 1) * MINUTE).alias("end"),
    )
    # An end at the minute's last instant belongs to the next minute: it only adds its time here.
    ends_within = F.col("end") < (F.col("minute") + 1) * MINUTE
    changes = parts.select(
        "minute",
        F.inline(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy")),
                F.struct(F.when(ends_within, F.col("end")).alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("busy")),
            )
        ),
    ).where(F.col("at").isNotNull())
    instants = changes.groupBy("minute", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    instants = instants.withColumn("second", floor_div("at", SECOND))

    running = Window.partitionBy("minute", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seconds = instants.withColumn("more", F.sum("change").over(running)).groupBy("minute", "second").agg(
        F.sum("change").alias("change"),
        F.sum("busy").alias("busy"),
        F.max(F.struct("more", (-F.col("at")).alias("before"))).alias("top"),
    )
    earlier = Window.partitionBy("minute").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    at_start = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = seconds.select("minute", "busy", F.struct((at_start + F.col("top.more")).alias("n"), "top.before").alias("peak"))
    return peaks.groupBy("minute").agg(F.max("peak").alias("peak"), F.sum("busy").alias("busy")).select(
        minute_from_index("minute").alias("minute"),
        F.col("peak.n").cast("bigint").alias("peak_in_progress"),
        F.timestamp_micros(-F.col("peak.before")).cast("timestamp_ntz").alias("peak_at"),
        (F.col("busy") / F.lit(float(MINUTE))).alias("mean_in_progress"),
    )


PEAK_CONCURRENCY_PER_MINUTE_SQL = f"""
WITH spans AS (
  SELECT event_timestamp AS s, event_timestamp + to_milliseconds(response_time_ms) AS e
  FROM ({DEDUP_CLEAN_BY_LOG_ID_SQL})
  WHERE event_timestamp IS NOT NULL AND response_time_ms BETWEEN 1 AND {LONGEST_MS}),
parts AS (
  SELECT minute, greatest(s, minute) AS s, least(e, minute + INTERVAL 1 MINUTE) AS e
  FROM (SELECT s, e, unnest(generate_series(date_trunc('minute', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS minute
        FROM spans)),
counted AS (
  SELECT a.minute, a.s AS instant, count(*) AS n
  FROM (SELECT DISTINCT minute, s FROM parts) a JOIN parts b ON a.minute = b.minute AND b.s <= a.s AND a.s < b.e
  GROUP BY 1, 2),
peaks AS (
  SELECT minute, n, instant FROM counted QUALIFY row_number() OVER (PARTITION BY minute ORDER BY n DESC, instant) = 1)
SELECT minute, n AS peak_in_progress, instant AS peak_at, busy / 60e6 AS mean_in_progress
FROM peaks JOIN (SELECT minute, sum(epoch_us(e) - epoch_us(s)) AS busy FROM parts GROUP BY 1) USING (minute)
"""
