"""Expressions that turn landed JSON lines into typed record fields.

A landed line is a raw record when it is not blank.  It is *valid* when,
trimmed of surrounding JSON white space, it is exactly one JSON value with
no repeated key in any object.  Spark's ``try_parse_json`` already rejects
repeated keys, but it stops after the first value and ignores what
follows.  To see the whole line we parse it inside an array followed by a
sentinel element: ``[<line>,0]`` is a two-element array ending in ``0``
exactly when the line is one value.  If the line itself contains ``]`` it
could close the array early, so a second parse with sentinel ``1`` must
end in ``1`` too; text inside the line cannot end both arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import col

# Keys of a wire record, in wire order, and the clean column each feeds.
WIRE_KEYS = [
    "log_id",
    "timestamp",
    "ip_address",
    "method",
    "endpoint",
    "status_code",
    "response_time_ms",
    "user_agent",
]
TEXT_FIELDS = {
    "log_id": "log_id",
    "ip_address": "ip_address",
    "method": "http_method",
    "endpoint": "endpoint",
    "user_agent": "user_agent",
}
NUMBER_FIELDS = {"status_code": "status_code", "response_time_ms": "response_time_ms"}

_JSON_WS = "[ \\t\\r\\n]"

# ISO-8601 date-time: date, 'T' or one space, time with up to six fraction
# digits, then an optional zone suffix that is dropped, not applied.
DATE_TIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
TIMESTAMP_RE = DATE_TIME_RE + r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def json_trim(line: str | Column) -> Column:
    """Strip surrounding JSON white space (space, tab, CR, LF)."""
    return F.regexp_replace(col(line), f"^{_JSON_WS}+|{_JSON_WS}+\\z", "")


def is_blank(line: str | Column) -> Column:
    """Empty or white-space-only lines; they are not records."""
    return col(line).rlike(r"^\s*\z")


def _sentinel_parse(trimmed: Column, sentinel: int) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f",{sentinel}]")))


def _ends_with(wrapped: Column, sentinel: int) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "int") == F.lit(sentinel)


def single_json_value(line: str | Column) -> Column:
    """The parsed VARIANT when the line is exactly one JSON value, else NULL.

    A single expression, convenient on small inputs; over tables prefer
    :func:`with_record`, which computes each parse once per row.
    """
    t = json_trim(line)
    w0 = _sentinel_parse(t, 0)
    size_two = F.size(F.try_variant_get(w0, "$", "array<variant>")) == F.lit(2)
    closed_by_sentinel = (F.instr(t, "]") == F.lit(0)) | _ends_with(_sentinel_parse(t, 1), 1)
    ok = F.coalesce(size_two & _ends_with(w0, 0) & closed_by_sentinel, F.lit(False))
    return F.when(ok, F.try_variant_get(w0, "$[0]", "variant"))


def with_record(df: DataFrame, line: str = "line", out: str = "record") -> DataFrame:
    """Add ``out``: the parsed VARIANT of ``line`` when it is exactly one JSON
    value, else NULL.

    The trim and each sentinel parse are separate projections, so every
    parse runs once per row and the generated code stays small enough for
    whole-stage code generation.
    """
    t, w0, w1 = "__rec_trim", "__rec_w0", "__rec_w1"
    staged = (
        df.withColumn(t, json_trim(line))
        .withColumn(w0, _sentinel_parse(F.col(t), 0))
        .withColumn(
            w1,
            F.when(F.instr(F.col(t), "]") > F.lit(0), _sentinel_parse(F.col(t), 1)),
        )
    )
    size_two = F.size(F.try_variant_get(F.col(w0), "$", "array<variant>")) == F.lit(2)
    closed = F.col(w1).isNull() & (F.instr(F.col(t), "]") == F.lit(0)) | _ends_with(F.col(w1), 1)
    ok = F.coalesce(size_two & _ends_with(F.col(w0), 0) & closed, F.lit(False))
    parsed = staged.withColumn(out, F.when(ok, F.try_variant_get(F.col(w0), "$[0]", "variant")))
    return fenced(parsed.drop(t, w0, w1))


def fenced(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-row generator per row.

    A later filter on a parsed or derived column would otherwise be pushed
    below the projections that compute it, copying the whole parse-and-cast
    expression into the scan's filter: every record would be parsed twice
    and the generated code could outgrow the JVM's method limit.  A filter
    cannot move below a generator whose output it reads, so each expensive
    column is computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def field(record: str | Column, key: str) -> Column:
    """The VARIANT under a top-level key; NULL when missing or not an object."""
    return F.try_variant_get(col(record), f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, null, object, array.

    The type is looked up in a map, so that the schema of a value is worked out
    once and not for every name it is compared with.
    """
    names = F.create_map(*[F.lit(x) for t in ("STRING", "BOOLEAN", "OBJECT", "ARRAY") for x in (t, t.lower())])
    outer = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .otherwise(F.coalesce(F.try_element_at(names, outer), F.lit("number")))
    )


def is_present(value: Column) -> Column:
    """A key that exists with a non-null JSON value."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Strings as they are; numbers and booleans as their text; objects and
    arrays as compact JSON."""
    return F.try_variant_get(value, "$", "string")


def as_whole_number(value: Column, kind: Column | None = None) -> Column:
    """A JSON number or numeric text, rounded half away from zero, as BIGINT.

    NULL when the value is of another type, not numeric, or out of range.
    """
    kind = json_type(value) if kind is None else kind
    rounded = F.try_variant_get(value, "$", "decimal(38,0)")
    return F.when(kind.isin("number", "string"), rounded.try_cast("bigint"))


def as_event_time(value: Column, kind: Column | None = None) -> Column:
    """ISO-8601 date-time text as a zoneless timestamp; any zone suffix is
    dropped.  NULL for other types and unusable text."""
    kind = json_type(value) if kind is None else kind
    text = F.when(kind == F.lit("string"), as_text(value))
    # text that does not match gives '', which is no timestamp
    return F.regexp_extract(text, TIMESTAMP_RE, 1).try_cast("timestamp_ntz")


def timestamp_form(record: Column) -> Column:
    """Textual form of a record's ``timestamp`` value, for format audits.

    missing, null, number, other_type, or for text: utc_offset (date-time
    ending +00:00), z (ending Z), other_offset (another +hh:mm or -hh:mm),
    no_zone (a bare date-time) and invalid (any other text).
    """
    value = field(record, "timestamp")
    kind = json_type(value)
    text = as_text(value)
    dt = DATE_TIME_RE
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(kind == F.lit("null"), F.lit("null"))
        .when(kind == F.lit("number"), F.lit("number"))
        .when(kind != F.lit("string"), F.lit("other_type"))
        .when(text.rlike(dt + r"\+00:00\z"), F.lit("utc_offset"))
        .when(text.rlike(dt + r"Z\z"), F.lit("z"))
        .when(text.rlike(dt + r"[+-][0-9]{2}:[0-9]{2}\z"), F.lit("other_offset"))
        .when(text.rlike(dt + r"\z"), F.lit("no_zone"))
        .otherwise(F.lit("invalid"))
    )
