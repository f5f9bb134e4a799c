"""Data-quality jobs over the clean table: duplicates, rule checks, profiles.

The clean table keeps every appended record, repeats and late rows included,
so these jobs make duplicates and bad values visible (or produce a
deduplicated copy) without changing the table itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from accesslens.schema import CLEAN_COLUMNS

RECORD_COLUMNS = CLEAN_COLUMNS[1:8]
VALID_METHODS = ["GET", "POST", "PUT", "DELETE"]


def _nulls_last_key(columns: list[str]) -> list[Column]:
    """Sort-key fields that order each column ascending with NULLs last."""
    out: list[Column] = []
    for c in columns:
        out.append(F.col(c).isNull().alias(f"{c}__null"))
        out.append(F.col(c).alias(c))
    return out


def dedup_clean_by_log_id(logs: DataFrame) -> DataFrame:
    """One row per non-NULL ``log_id`` (exact, case-sensitive): the copy with
    the smallest ``loaded_at``, ties broken by the other columns in column
    order, NULLs last.  Rows with a NULL id are kept as they are.

    The choice is a ``min`` over a struct with a map-side partial step, so
    each task ships at most one row per id it saw.  The row is read back from
    the struct that orders it, so every value is shipped once.  ``logs`` may
    lack columns; the others decide then.
    """
    order = [c for c in ("loaded_at", *RECORD_COLUMNS) if c in logs.columns]
    columns = [c for c in CLEAN_COLUMNS if c in logs.columns]
    first = F.min(F.struct(*_nulls_last_key(order))).alias("first")
    kept = logs.where(F.col("log_id").isNotNull()).groupBy("log_id").agg(first).select("log_id", "first.*")
    return kept.select(*columns).unionByName(logs.where(F.col("log_id").isNull()).select(*columns))


def duplicate_log_ids(logs: DataFrame) -> DataFrame:
    """Ids with more than one row: copies, distinct record variants (the
    seven record columns, NULLs equal, ``loaded_at`` ignored) and the range
    of load times.  Rows are first combined per (id, variant), so the second
    aggregate sees one row per variant."""
    per_variant = (
        logs.where(F.col("log_id").isNotNull())
        .groupBy("log_id", *RECORD_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("loaded_at").alias("lo"),
            F.max("loaded_at").alias("hi"),
        )
    )
    return (
        per_variant.groupBy("log_id")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.min("lo").alias("first_loaded"),
            F.max("hi").alias("last_loaded"),
        )
        .where(F.col("copies") > F.lit(1))
    )


def failed_rules(min_year: str = "2000-01-01", max_latency_ms: int = 300_000) -> Column:
    """Sorted names of the rules a clean row breaks (empty when it passes)."""
    ts = F.col("event_timestamp")
    status = F.col("status_code")
    latency = F.col("response_time_ms")
    method = F.col("http_method")
    rules = [
        ("ancient_timestamp", ts < F.lit(min_year).cast("timestamp_ntz")),
        ("bad_latency", (latency < F.lit(0)) | (latency > F.lit(max_latency_ms))),
        ("bad_method", method.isNotNull() & ~method.isin(*VALID_METHODS)),
        ("bad_status", status.isNotNull() & ((status < F.lit(100)) | (status > F.lit(599)))),
        ("future_timestamp", ts > F.col("loaded_at") + F.expr("INTERVAL 1 HOUR")),
        ("null_log_id", F.col("log_id").isNull()),
        ("null_timestamp", ts.isNull()),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def validate_clean_rows(logs: DataFrame) -> DataFrame:
    """Every row occurrence that breaks at least one rule, with its id, load
    time and the sorted rule names."""
    checked = logs.select("log_id", "loaded_at", failed_rules().alias("failed"))
    return checked.where(F.size("failed") > F.lit(0))


def null_profile(logs: DataFrame) -> DataFrame:
    """Per clean column: total rows, NULLs, blank or ``-`` strings and
    distinct non-NULL values.

    Each column has its own aggregate, which reads that column alone.  One
    aggregate with a distinct count per column would copy every row once for
    each of them.
    """

    def profile(c: str) -> DataFrame:
        blank = F.lit(False)
        if isinstance(logs.schema[c].dataType, StringType):
            blank = F.col(c).rlike(r"^\s*\z") | (F.col(c) == F.lit("-"))
        return logs.agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_if(blank).alias("blank_count"),
            F.count_distinct(c).alias("distinct_count"),
        )

    return reduce(DataFrame.unionByName, map(profile, CLEAN_COLUMNS))


DEDUP_CLEAN_BY_LOG_ID_SQL = """
SELECT log_id, event_timestamp, ip_address, http_method, endpoint, status_code,
       response_time_ms, user_agent, loaded_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY log_id
           ORDER BY loaded_at, event_timestamp NULLS LAST, ip_address NULLS LAST,
                    http_method NULLS LAST, endpoint NULLS LAST, status_code NULLS LAST,
                    response_time_ms NULLS LAST, user_agent NULLS LAST) AS rn
  FROM access_log WHERE log_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM access_log WHERE log_id IS NULL
"""

DUPLICATE_LOG_IDS_SQL = """
SELECT log_id, count(*) AS copies,
       count(DISTINCT (event_timestamp, ip_address, http_method, endpoint, status_code,
                       response_time_ms, user_agent)) AS variants,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM access_log
WHERE log_id IS NOT NULL
GROUP BY log_id
HAVING count(*) > 1
"""

VALIDATE_CLEAN_ROWS_SQL = """
SELECT log_id, loaded_at, failed FROM (
  SELECT log_id, loaded_at, list_sort(list_filter([
      CASE WHEN event_timestamp < TIMESTAMP '2000-01-01' THEN 'ancient_timestamp' END,
      CASE WHEN response_time_ms < 0 OR response_time_ms > 300000 THEN 'bad_latency' END,
      CASE WHEN http_method IS NOT NULL AND http_method NOT IN ('GET', 'POST', 'PUT', 'DELETE')
           THEN 'bad_method' END,
      CASE WHEN status_code IS NOT NULL AND (status_code < 100 OR status_code > 599)
           THEN 'bad_status' END,
      CASE WHEN event_timestamp > loaded_at + INTERVAL 1 HOUR THEN 'future_timestamp' END,
      CASE WHEN log_id IS NULL THEN 'null_log_id' END,
      CASE WHEN event_timestamp IS NULL THEN 'null_timestamp' END], lambda x: x IS NOT NULL)) AS failed
  FROM access_log)
WHERE len(failed) > 0
"""
