"""Visitor sessions: 30 minutes of inactivity ends a session.

A visitor is (address trimmed of spaces, user agent as stored, NULL being
one value).  Sessions are built without sorting any visitor's raw rows in
one task: rows are first aggregated to (visitor, minute) chunks, and since
a chunk spans less than the inactivity gap it always lies inside one
session.  Only the chunks - at most one per minute a visitor was active -
are ordered per visitor to find session boundaries.  Row-level details
(distinct endpoints, navigation, funnel steps) are attached back to
sessions through a join on (visitor, minute), a key that spreads even a
single hot visitor across the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import (
    client_address,
    day_of,
    endpoint_family,
    epoch_micros,
    error_count,
    minute_of,
)

GAP = "30 MINUTES"


def visitor_key() -> Column:
    """Null-safe equality key of a visitor: all struct fields are non-NULL."""
    ua = F.col("user_agent")
    return F.struct(F.col("ip_address"), ua.isNull().alias("ua_null"), F.coalesce(ua, F.lit("")).alias("ua"))


def visitor_digest() -> Column:
    """128 bits that stand for ``vkey`` where its texts are not needed, as a
    user agent can be longer than the rest of its row."""
    ip, ua = F.col("vkey.ip_address"), F.col("vkey.ua")
    text = F.concat(F.octet_length(ip).cast("string"), F.lit(":"), ip, F.when(F.col("vkey.ua_null"), "-").otherwise("+"), ua)
    # Never NULL, or joins would test it for NULL in the scan and so compute it twice.
    return F.coalesce(F.unhex(F.left(F.sha2(text, 256), F.lit(32))), F.lit(b""))


def session_rows(logs: DataFrame) -> DataFrame:
    """Rows that take part in sessions, with visitor key and chunk minute."""
    return (
        logs.where(F.col("event_timestamp").isNotNull())
        .withColumn("ip_address", client_address())
        .where(F.col("ip_address").isNotNull())
        .withColumn("vkey", visitor_key())
        .withColumn("minute", minute_of("event_timestamp"))
    )


def chunk_sessions(chunks: DataFrame, gap: str = GAP) -> DataFrame:
    """Assign each (visitor, minute) chunk to its session.

    ``chunks`` needs vkey, minute, first_ts and
    last_ts.  A chunk opens a new session when it starts more than ``gap``
    after the previous chunk of the same visitor ended; exactly ``gap``
    continues the session.  Adds ``session_start``.
    """
    by_visitor = Window.partitionBy("vkey").orderBy("minute")
    running = by_visitor.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("last_ts").over(by_visitor)
    opens = prev_last.isNull() | (F.col("first_ts") > prev_last + F.expr(f"INTERVAL {gap}"))
    return chunks.withColumn("_opens", opens).withColumn(
        "session_start", F.last(F.when(F.col("_opens"), F.col("first_ts")), ignorenulls=True).over(running)
    ).drop("_opens")


def session_chunks(rows: DataFrame, gap: str = GAP) -> DataFrame:
    """(visitor, minute) chunks of ``session_rows`` with their session."""
    # Only fixed-width aggregates, so Spark plans a hash aggregate; the
    # visitor's address and agent are read back from its key.
    chunks = rows.groupBy("vkey", "minute").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        error_count().alias("error_count"),
    )
    return chunk_sessions(chunks, gap)


def sessions_from_chunks(chunks: DataFrame) -> DataFrame:
    """One row per session from session-labelled chunks."""
    return chunks.groupBy("vkey", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("error_count").alias("error_count"),
    ).select(
        "vkey",
        F.col("vkey.ip_address").alias("ip_address"),
        F.when(~F.col("vkey.ua_null"), F.col("vkey.ua")).alias("user_agent"),
        "session_start",
        "session_end",
        "requests",
        "error_count",
    )


def _with_session(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Attach ``session_start`` to rows through their (visitor, minute)."""
    return rows.join(chunks.select("vkey", "minute", "session_start"), ["vkey", "minute"])


def sessionize_clients(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per visitor session with its span, requests, distinct
    endpoints and errors.

    Endpoints are counted by the visitor's digest; only the sessions carry the
    address and user agent.
    """
    rows = session_rows(logs)
    sessions = sessions_from_chunks(session_chunks(rows, gap)).withColumn("vkey", visitor_digest())
    narrow = rows.withColumn("vkey", visitor_digest())
    endpoints = (
        _with_session(
            narrow.where(F.col("endpoint").isNotNull()).select("vkey", "minute", "endpoint").distinct(),
            session_chunks(narrow, gap),
        )
        .groupBy("vkey", "session_start")
        .agg(F.count_distinct("endpoint").alias("distinct_endpoints"))
    )
    return (
        sessions.join(endpoints, ["vkey", "session_start"], "left")
        .select(
            "ip_address",
            "user_agent",
            "session_start",
            "session_end",
            "requests",
            F.coalesce("distinct_endpoints", F.lit(0)).alias("distinct_endpoints"),
            "error_count",
        )
        .orderBy("ip_address", F.col("user_agent").asc_nulls_last(), "session_start")
    )


SESSIONIZE_CLIENTS_SQL = """
WITH r AS (
  SELECT trim(ip_address, ' ') AS ip, user_agent, event_timestamp AS ts, endpoint, status_code
  FROM access_log
  WHERE event_timestamp IS NOT NULL AND ip_address IS NOT NULL AND trim(ip_address, ' ') NOT IN ('', '-')),
o AS (
  SELECT *, lag(ts) OVER (PARTITION BY ip, user_agent ORDER BY ts) AS prev FROM r),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, user_agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn
  FROM o)
SELECT ip AS ip_address, user_agent, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS requests, count(DISTINCT endpoint) AS distinct_endpoints,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
FROM s GROUP BY ip, user_agent, sn
"""


def session_daily_summary(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Per day of session start: sessions, visitors, mean requests, mean
    duration in seconds and single-request bounces."""
    rows = session_rows(logs)
    sessions = sessions_from_chunks(session_chunks(rows, gap))
    duration = (epoch_micros("session_end") - epoch_micros("session_start")).cast("double") / F.lit(1e6)
    return (
        sessions.groupBy(day_of("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("vkey").alias("visitors"),
            F.avg("requests").alias("avg_requests"),
            F.avg(duration).alias("avg_duration_s"),
            F.count_if(F.col("requests") == 1).alias("bounces"),
        )
        .orderBy("day")
    )


SESSION_DAILY_SUMMARY_SQL = (
    "WITH sess AS ("
    + SESSIONIZE_CLIENTS_SQL
    + """)
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT row(ip_address, user_agent IS NULL, coalesce(user_agent, ''))) AS visitors,
       avg(requests) AS avg_requests,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_s,
       CAST(count(*) FILTER (WHERE requests = 1) AS BIGINT) AS bounces
FROM sess GROUP BY 1
"""
)


def _order_key(family: Column) -> Column:
    """Row order inside a session: event time, then family with NULL last."""
    return F.struct(F.col("event_timestamp"), family.isNull(), family)


def navigation_transitions(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Counts of moves from one endpoint family to the next within sessions.

    Moves inside a (visitor, minute) chunk come from a window over that
    chunk's rows; moves across chunks pair a chunk's last row with the next
    chunk's first row when both belong to the same session.
    """
    rows = session_rows(logs).withColumn("family", endpoint_family())
    chunks = session_chunks(rows, gap)

    in_chunk = Window.partitionBy("vkey", "minute").orderBy(
        "event_timestamp", F.col("family").asc_nulls_last()
    )
    inner = (
        rows.select("vkey", "minute", "event_timestamp", "family")
        .withColumn("to_family", F.lead("family").over(in_chunk))
        .withColumn("_has_next", F.lead(F.lit(True)).over(in_chunk))
        .where(F.col("_has_next"))
        .select("vkey", "minute", F.col("family").alias("from_family"), "to_family")
    )
    inner = _with_session(inner, chunks).select("vkey", "session_start", "from_family", "to_family")

    ends = rows.groupBy("vkey", "minute").agg(
        F.min(_order_key(F.col("family"))).alias("first_row"),
        F.max(_order_key(F.col("family"))).alias("last_row"),
    )
    by_visitor = Window.partitionBy("vkey").orderBy("minute")
    across = (
        ends.join(chunks.select("vkey", "minute", "session_start"), ["vkey", "minute"])
        .withColumn("_prev_last", F.lag("last_row").over(by_visitor))
        .withColumn("_prev_session", F.lag("session_start").over(by_visitor))
        .where(F.col("_prev_session") == F.col("session_start"))
        .select(
            "vkey",
            "session_start",
            F.col("_prev_last.family").alias("from_family"),
            F.col("first_row.family").alias("to_family"),
        )
    )
    moves = inner.unionByName(across)
    return (
        moves.groupBy("from_family", "to_family")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct(F.struct("vkey", "session_start")).alias("sessions"),
        )
        .orderBy(F.col("transitions").desc(), F.col("from_family").asc_nulls_last(), F.col("to_family").asc_nulls_last())
    )


def checkout_funnel(logs: DataFrame, gap: str = GAP) -> DataFrame:
    """Per day of session start: sessions, and sessions that viewed a
    product, then reached the cart, then checkout, each strictly later.

    Per chunk the earliest product view and latest checkout are kept; the
    session's first product view is then attached to cart rows through the
    (visitor, minute) join to find the earliest cart visit after it.
    """
    fam = endpoint_family()
    rows = session_rows(logs).withColumn("family", fam)
    ts = F.col("event_timestamp")
    chunks = rows.groupBy("vkey", "minute").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.min(F.when(F.col("family") == "/products/{id}", ts)).alias("product_ts"),
        F.max(F.when(F.col("family") == "/checkout", ts)).alias("checkout_ts"),
    )
    chunks = chunk_sessions(chunks, gap)
    per_session = chunks.groupBy("vkey", "session_start").agg(
        F.min("product_ts").alias("t1"), F.max("checkout_ts").alias("last_checkout")
    )
    chunk_t1 = chunks.select("vkey", "minute", "session_start").join(
        per_session.select("vkey", "session_start", "t1"), ["vkey", "session_start"]
    )
    carts = (
        rows.where(F.col("family") == "/cart")
        .select("vkey", "minute", "event_timestamp")
        .join(chunk_t1.where(F.col("t1").isNotNull()), ["vkey", "minute"])
        .where(F.col("event_timestamp") > F.col("t1"))
        .groupBy("vkey", "session_start")
        .agg(F.min("event_timestamp").alias("t2"))
    )
    flags = per_session.join(carts, ["vkey", "session_start"], "left")
    return (
        flags.groupBy(day_of("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("t1").isNotNull()).alias("product_sessions"),
            F.count_if(F.col("t2").isNotNull()).alias("cart_sessions"),
            F.count_if(F.coalesce(F.col("last_checkout") > F.col("t2"), F.lit(False))).alias("checkout_sessions"),
        )
        .orderBy("day")
    )
