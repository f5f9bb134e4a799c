"""Stateful streaming jobs over the clean table, and the tables they keep.

Late rows are never dropped by these jobs except where a lateness limit is
the point (``traffic_with_watermark``): the clean table is append-only and
rows may land hours after their event, so an old minute must still change.

Each micro-batch appends what it learned to a plain Parquet table, and readers
combine the rows of a key.  So a batch costs what its own rows cost, however
long the history is.  A batch that runs again after a failure appends the same
rows again, which must not count twice.  There are two ways to that end:

* Running totals and extremes (alerts, sliding counts, file facts): readers take
  the largest value, and a repeated row changes nothing.
* Sums of one batch (minute rollup, session chunks): rows carry the id of their
  batch, and readers take one row per key and batch before they add up.

The rows keep their meaning in any copy, so many small files can be rewritten
into fewer like those of any other Parquet table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from accesslens.functions.columns import endpoint_family, error_count, minute_of
from accesslens.operators.files import CREATED_PREFIX, LOG_PREFIX, LOG_SUFFIX, REMOVED_PREFIX
from accesslens.operators.sessions import chunk_sessions, session_rows, sessions_from_chunks
from accesslens.schema import CLEAN_SCHEMA
from accesslens.session import use_utc
from accesslens.streaming.pipeline import MAX_FILE_AGE

_TYPES = {"TS": TimestampNTZType(), "BIGINT": LongType(), "STRING": StringType(), "BOOL": BooleanType()}


def _schema(*fields: tuple[str, object]) -> StructType:
    """A schema from (name, type) pairs; a type is a key of _TYPES or a schema."""
    return StructType(
        [StructField(n, _TYPES[t] if isinstance(t, str) else t) for n, t in fields]
    )


_VISITOR = _schema(("ip_address", "STRING"), ("ua_null", "BOOL"), ("ua", "STRING"))


def _stored(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of all batches so far; none before the first batch."""
    use_utc(spark)
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def append_sums(sums: DataFrame, batch_id: int, table_dir: str) -> None:
    """Append the sums of one batch, one row per key."""
    sums.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)


def sums_once(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """What :func:`append_sums` stored, each batch once however often it ran."""
    stored = _stored(spark, table_dir, StructType([*schema.fields, StructField("batch_id", LongType())]))
    return stored.dropDuplicates([*keys, "batch_id"]).drop("batch_id")


def append_totals(changed: DataFrame, table_dir: str) -> None:
    """Append the running totals that a batch changed.  They come in as many
    partitions as the state has; rebalancing joins them into few files."""
    changed.hint("rebalance").write.mode("append").parquet(table_dir)


def _total(name: str):
    return F.sum(name).cast("bigint").alias(name)


def clean_stream(spark: SparkSession, clean_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean table as an append-only stream."""
    use_utc(spark)
    reader = spark.readStream.schema(CLEAN_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(clean_dir)


def _foreach(df: DataFrame, fn, checkpoint: str, trigger: dict, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(fn)
        .start()
    )


AVAILABLE_NOW = {"availableNow": True}

# ------------------------------------------------------- minute rollup upsert

MINUTE_ROLLUP_SCHEMA = _schema(
    ("minute", "TS"),
    ("request_count", "BIGINT"),
    ("error_count", "BIGINT"),
    ("response_time_sum", "BIGINT"),
    ("response_time_count", "BIGINT"),
)


def minute_partials(logs: DataFrame) -> DataFrame:
    """Per-minute partial sums of a batch of clean rows (NULL minute kept)."""
    return logs.groupBy(minute_of("event_timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("request_count"),
        error_count().alias("error_count"),
        F.coalesce(F.sum("response_time_ms"), F.lit(0)).cast("bigint").alias("response_time_sum"),
        F.count("response_time_ms").alias("response_time_count"),
    )


def start_minute_rollup(
    source: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Add each micro-batch's per-minute sums to the rollup table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        append_sums(minute_partials(batch), batch_id, table_dir)

    return _foreach(source, add, checkpoint, trigger)


def read_minute_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per minute over all batches, late rows included."""
    sums = sums_once(spark, table_dir, MINUTE_ROLLUP_SCHEMA, ["minute"])
    return sums.groupBy("minute").agg(*[_total(c) for c in MINUTE_ROLLUP_SCHEMA.names[1:]])


# ------------------------------------------------------ error-rate alerts

ALERT_SCHEMA = _schema(("minute", "TS"), ("total_requests", "BIGINT"), ("error_count", "BIGINT"))


def start_error_rate_counts(
    source: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Per-minute request and error counts, kept in the streaming state store
    (update mode, no watermark: late rows still count).  Each batch stores the
    new counts of the minutes it changed."""
    counts = (
        source.where(F.col("event_timestamp").isNotNull())
        .groupBy(minute_of("event_timestamp").alias("minute"))
        .agg(F.count(F.lit(1)).alias("total_requests"), error_count().alias("error_count"))
    )
    return _foreach(counts, lambda changed, _: append_totals(changed, table_dir), checkpoint, trigger, "update")


def read_alerts(spark: SparkSession, table_dir: str, threshold_pct: int = 20, min_requests: int = 20) -> DataFrame:
    """The minutes whose counts so far are over the threshold.  Counts only
    grow, so the largest are the newest."""
    newest = _stored(spark, table_dir, ALERT_SCHEMA).groupBy("minute").agg(
        F.max("total_requests").alias("total_requests"), F.max("error_count").alias("error_count")
    )
    return newest.where(
        (F.col("total_requests") >= F.lit(min_requests))
        & (F.lit(100) * F.col("error_count") > F.lit(threshold_pct) * F.col("total_requests"))
    )


# ------------------------------------------------- sliding family counts

SLIDING_SCHEMA = _schema(
    ("window_start", "TS"), ("window_end", "TS"), ("family", "STRING"), ("request_count", "BIGINT")
)


def start_sliding_family_counts(
    source: DataFrame,
    table_dir: str,
    checkpoint: str,
    length: str = "10 minutes",
    slide: str = "1 minute",
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Requests per endpoint family in sliding windows, kept current as rows
    stream in (update mode, no watermark, so late rows still count)."""
    w = F.window("event_timestamp", length, slide)
    counts = (
        source.where(F.col("event_timestamp").isNotNull())
        .groupBy(w.alias("w"), endpoint_family("endpoint").alias("family"))
        .agg(F.count(F.lit(1)).alias("request_count"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "family",
            "request_count",
        )
    )
    return _foreach(counts, lambda changed, _: append_totals(changed, table_dir), checkpoint, trigger, "update")


def read_sliding_family_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per window and family.  Counts only grow, so the largest is the newest."""
    stored = _stored(spark, table_dir, SLIDING_SCHEMA)
    return stored.groupBy(*SLIDING_SCHEMA.names[:3]).agg(F.max("request_count").alias("request_count"))


# ----------------------------------------------- traffic with a watermark


CLOCK_SKEW = "5 minutes"


def start_traffic_with_watermark(
    source: DataFrame, out_dir: str, checkpoint: str, lateness: str = "10 minutes", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Per-minute requests and mean latency with a lateness limit.

    The watermark (on the event time as a zoned timestamp, which watermarks
    require; the session is UTC) lets Spark drop state of minutes that can
    no longer change and emit each finished minute once, in append mode.
    Rows later than the limit are dropped by design.

    A request cannot happen after it was loaded.  Rows whose event time lies
    more than ``CLOCK_SKEW`` after their load time come from a wrong clock; they
    are left out, because one of them would move the watermark ahead and drop
    the normal rows that follow.
    """
    ts = F.col("event_timestamp").cast("timestamp")
    per_minute = (
        source.where(F.col("event_timestamp") <= F.col("loaded_at") + F.expr(f"INTERVAL {CLOCK_SKEW}"))
        .withColumn("event_time", ts)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("request_count"), F.avg("response_time_ms").alias("avg_response_time_ms"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("minute"), "request_count", "avg_response_time_ms")
    )
    return (
        per_minute.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(out_dir)
    )


# ---------------------------------------------------------------- sessions

CHUNK_SCHEMA = _schema(
    ("vkey", _VISITOR),
    ("minute", "TS"),
    ("first_ts", "TS"),
    ("last_ts", "TS"),
    ("requests", "BIGINT"),
    ("error_count", "BIGINT"),
)


def session_partials(logs: DataFrame) -> DataFrame:
    """The (visitor, minute) chunks of a batch of clean rows."""
    return session_rows(logs).groupBy("vkey", "minute").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        error_count().alias("error_count"),
    )


def start_sessions(
    source: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep what visitor sessions are made of current from the stream.

    Each batch folds its rows into (visitor, minute) chunks and adds them to
    the table.  A hot visitor costs at most one row per active minute and
    batch, whatever its request count.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        append_sums(session_partials(batch), batch_id, table_dir)

    return _foreach(source, add, checkpoint, trigger)


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions of every visitor as of the last batch.  They are cut when
    read, so a late row can split, join or extend them."""
    keys = ["vkey", "minute"]
    chunks = sums_once(spark, table_dir, CHUNK_SCHEMA, keys).groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), _total("requests"), _total("error_count")
    )
    sessions = sessions_from_chunks(chunk_sessions(chunks))
    return sessions.select("ip_address", "user_agent", "session_start", "session_end", "requests")


# ------------------------------------------------------ pending file monitor

FILE_FACTS_SCHEMA = _schema(
    ("object_key", "STRING"),
    ("first_created", _schema(("event_time", "TS"), ("message_id", "STRING"), ("size_bytes", "BIGINT"))),
    ("last_created", "TS"),
    ("removed_at", "TS"),
    ("loaded", "BOOL"),
)


def file_facts(rows: DataFrame) -> DataFrame:
    """What is known of each file.  These are extremes only, so facts can be
    combined again, and repeated ones change nothing."""
    return rows.groupBy("object_key").agg(
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.max("removed_at").alias("removed_at"),
        F.max("loaded").alias("loaded"),
    )


def start_pending_file_monitor(
    events: DataFrame, loads: DataFrame, table_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Per-file notification and load facts kept from two streams.

    Redelivered notifications are dropped by ``message_id`` within each
    micro-batch.  One that lands in a later batch repeats known facts, so
    no streaming state is needed and no event is dropped for lateness.
    """
    created = F.col("event_name").startswith(CREATED_PREFIX)
    notices = events.where(F.col("object_key").isNotNull()).select(
        "object_key",
        "message_id",
        F.when(created, F.struct("event_time", "message_id", "size_bytes")).alias("first_created"),
        F.when(created, F.col("event_time")).alias("last_created"),
        F.when(F.col("event_name").startswith(REMOVED_PREFIX), F.col("event_time")).alias("removed_at"),
        F.lit(False).alias("loaded"),
    )
    loaded = loads.select("object_key", F.lit(True).alias("loaded"))

    def add(batch: DataFrame, _: int) -> None:
        named = F.col("message_id").isNotNull()
        once = batch.where(named).dropDuplicates(["message_id"]).unionByName(batch.where(~named))
        file_facts(once).write.mode("append").parquet(table_dir)

    return _foreach(notices.unionByName(loaded, allowMissingColumns=True), add, checkpoint, trigger)


def read_pending_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The announced, not removed, never loaded log files."""
    key = F.col("object_key")
    return file_facts(_stored(spark, table_dir, FILE_FACTS_SCHEMA)).where(
        F.col("first_created").isNotNull()
        & key.startswith(LOG_PREFIX)
        & key.endswith(LOG_SUFFIX)
        & (F.col("removed_at").isNull() | (F.col("removed_at") < F.col("last_created")))
        & ~F.col("loaded")
    ).select(
        "object_key",
        F.col("first_created.event_time").alias("first_seen"),
        F.col("first_created.size_bytes").alias("size_bytes"),
    )


MINUTE_ROLLUP_SQL = """
SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS request_count,
       CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       CAST(coalesce(sum(response_time_ms), 0) AS BIGINT) AS response_time_sum,
       count(response_time_ms) AS response_time_count
FROM access_log GROUP BY 1
"""

ERROR_RATE_ALERTS_SQL = """
SELECT minute, total_requests, error_count FROM (
  SELECT date_trunc('minute', event_timestamp) AS minute, count(*) AS total_requests,
         CAST(count(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
  FROM access_log WHERE event_timestamp IS NOT NULL GROUP BY 1)
WHERE total_requests >= 20 AND 100 * error_count > 20 * total_requests
"""


def _sessions_sql() -> str:
    from accesslens.operators.sessions import SESSIONIZE_CLIENTS_SQL

    return (
        "SELECT ip_address, user_agent, session_start, session_end, requests FROM ("
        + SESSIONIZE_CLIENTS_SQL
        + ")"
    )


STREAMING_SESSIONS_SQL = _sessions_sql()
