"""Declared schemas of the log tables.  Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

CLEAN_COLUMNS = [
    "log_id",
    "event_timestamp",
    "ip_address",
    "http_method",
    "endpoint",
    "status_code",
    "response_time_ms",
    "user_agent",
    "loaded_at",
]

# The typed request log: one row per request record, no key, all nullable.
CLEAN_SCHEMA = StructType(
    [
        StructField("log_id", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("ip_address", StringType()),
        StructField("http_method", StringType()),
        StructField("endpoint", StringType()),
        StructField("status_code", LongType()),
        StructField("response_time_ms", LongType()),
        StructField("user_agent", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# One row per physical line of each landed file.
LOG_LINES_SCHEMA = StructType(
    [
        StructField("object_key", StringType()),
        StructField("line_number", LongType()),
        StructField("line", StringType()),
    ]
)

# One row per delivered bucket notification.
FILE_EVENTS_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("event_name", StringType()),
        StructField("object_key", StringType()),
        StructField("size_bytes", LongType()),
        StructField("etag", StringType()),
    ]
)

# One row per load of one file into the raw table.
FILE_LOADS_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("object_key", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

# The raw table: every non-blank landed line, its parsed record when the line
# is exactly one JSON value, and the load time of its micro-batch.
RAW_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line", StringType()),
        StructField("is_json", BooleanType()),
        StructField("record", VariantType()),
        StructField("corrupt_line", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "access_log": CLEAN_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "file_events": FILE_EVENTS_SCHEMA,
    "file_loads": FILE_LOADS_SCHEMA,
}
