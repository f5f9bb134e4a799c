"""Reusable column expressions over the clean log columns.

Everything here compiles to built-in Catalyst expressions, so the
operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates and times in the tables are zoneless UTC values; the session time
# zone is pinned to UTC (accesslens.session.use_utc) so truncation is exact.


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of(ts: str | Column) -> Column:
    """Event time floored to the minute, still zoneless."""
    return F.date_trunc("minute", col(ts)).cast("timestamp_ntz")


def hour_of(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def day_of(ts: str | Column) -> Column:
    return col(ts).cast("date")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless UTC timestamp."""
    return F.unix_micros(col(ts).cast("timestamp"))


def epoch_minute(ts: str | Column) -> Column:
    """Whole minutes since 1970-01-01 (floor), as a long."""
    return floor_div(epoch_micros(ts), 60_000_000)


def minute_from_index(idx: str | Column) -> Column:
    """Inverse of epoch_minute: the zoneless timestamp of a minute index."""
    return F.timestamp_micros(col(idx) * F.lit(60_000_000)).cast("timestamp_ntz")


def ts_literal(value: str | datetime) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def moment(as_of: str | None) -> Column:
    """``as_of`` as a zoneless UTC time; None means now."""
    return F.current_timestamp().cast("timestamp_ntz") if as_of is None else ts_literal(as_of)


def floor_div(a: str | Column, b: int | Column) -> Column:
    """Exact floor division of longs (rounds toward minus infinity)."""
    a = col(a)
    b = b if isinstance(b, Column) else F.lit(b)
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b
    return exact.cast("long")


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, exactly, rounded half up to two places.

    Integer arithmetic avoids the double-rounding misses of
    ``round(double, 2)``: floor((20000 * part + whole) / (2 * whole)) / 100.
    NULL when ``whole`` is 0 or NULL.  Inputs are non-negative counts.
    """
    part, whole = col(part), col(whole)
    hundredths = floor_div(part * F.lit(20000) + whole, whole * F.lit(2))
    return F.when(whole > 0, hundredths.cast("double") / F.lit(100.0))


def is_error(status: str | Column = "status_code", min_status: int = 400) -> Column:
    """Client and server errors; NULL status is not an error."""
    return col(status) >= F.lit(min_status)


def error_count(status: str | Column = "status_code", min_status: int = 400) -> Column:
    return F.count_if(F.coalesce(is_error(status, min_status), F.lit(False)))


def between_inclusive(c: str | Column, lo: int, hi: int) -> Column:
    c = col(c)
    return F.coalesce((c >= F.lit(lo)) & (c <= F.lit(hi)), F.lit(False))


def client_address(ip: str | Column = "ip_address") -> Column:
    """The address trimmed of surrounding spaces; NULL when it is no client.

    NULL, empty and ``-`` addresses do not identify a client.
    """
    t = F.trim(col(ip))
    return F.when(t.isNotNull() & (t != F.lit("")) & (t != F.lit("-")), t)


def endpoint_family(endpoint: str | Column = "endpoint") -> Column:
    """Fold an endpoint path into its route.

    Everything from the first ``?`` is removed; ``/products/<digits>``
    becomes ``/products/{id}``.  Case, trailing slashes and spaces are kept,
    and a NULL endpoint gives a NULL family.
    """
    path = F.substring_index(col(endpoint), "?", 1)
    return F.when(path.rlike(r"^/products/[0-9]+\z"), F.lit("/products/{id}")).otherwise(path)


def latency_bucket(latency: str | Column = "response_time_ms") -> Column:
    """Lower bound of the fixed latency bucket; -1 for negative latencies.

    Buckets are [0,50), [50,100), [100,250), [250,500), [500,1000),
    [1000,2500), [2500,5000) and [5000, no bound).
    """
    bounds = [0, 50, 100, 250, 500, 1000, 2500, 5000]
    x = col(latency)
    expr = F.when(x < 0, F.lit(-1))
    for lo, hi in zip(bounds, bounds[1:]):
        expr = expr.when(x < hi, F.lit(lo))
    return expr.otherwise(F.lit(bounds[-1])).cast("long")


def is_automated_agent(user_agent: str | Column = "user_agent") -> Column:
    """Self-declared automated clients, by user-agent text.

    Case-insensitive markers: bot, crawler, spider, probe, compatible;.
    NULL, empty or ``-`` agents are not automated.
    """
    markers = ["bot", "crawler", "spider", "probe", "compatible;"]
    low = F.lower(col(user_agent))
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.coalesce(F.contains(low, F.lit(m)), F.lit(False))
    return hit


def _outside_parentheses(text: Column) -> Column:
    """``text`` with a space for every parenthesis group, however deep; an open one ends the text."""

    def step(state: Column, piece: Column) -> Column:  # a piece starts at a parenthesis
        depth, kept = state["depth"], state["kept"]
        opens, closes = piece.startswith("("), piece.startswith(")") & (depth > 0)
        after = depth + opens.cast("int") - closes.cast("int")
        added = F.when(after > 0, "").when(closes, F.concat(F.lit(" "), F.substring(piece, 2, 2**31 - 1))).otherwise(piece)
        return F.struct(after.alias("depth"), F.concat(kept, added).alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.aggregate(F.split(text, r"(?=[()])"), start, step, lambda state: state["kept"])


def agent_family(user_agent: str | Column = "user_agent") -> Column:
    """Product family of a user-agent text.

    The name before ``/`` of the last space-separated ``Name/version`` token
    outside parentheses; the whole trimmed text when there is none; and
    ``(none)`` for NULL, empty or ``-`` agents.  Case is kept.
    """
    ua = col(user_agent)
    outside = _outside_parentheses(ua)
    tokens = F.filter(F.split(outside, " "), lambda t: t.rlike(r"^[^/]+/.+"))
    last = F.try_element_at(tokens, F.lit(-1))
    trimmed = F.trim(ua)
    family = F.when(F.size(tokens) > 0, F.substring_index(last, "/", 1)).otherwise(trimmed)
    none = ua.isNull() | (trimmed == F.lit("")) | (trimmed == F.lit("-"))
    return F.when(none, F.lit("(none)")).otherwise(family)


_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
_HEX_GROUP = r"^[0-9A-Fa-f]{1,4}$"


def ip_subnet(ip: str | Column = "ip_address") -> Column:
    """Client network: ``a.b.c.0/24`` for IPv4, first 48 bits for IPv6.

    IPv6 groups are expanded around ``::`` and written in lower-case hex
    without leading zeros, followed by ``::/48``.  Anything else, NULL
    included, is ``(invalid)``.
    """
    t = F.trim(col(ip))
    octets = [F.regexp_extract(t, _IPV4, i) for i in range(1, 5)]
    v4_ok = t.rlike(_IPV4)
    for o in octets:
        v4_ok = v4_ok & (o.cast("int") <= F.lit(255))
    v4 = F.concat_ws(".", octets[0], octets[1], octets[2], F.lit("0/24"))

    halves = F.split(t, "::", -1)
    n_halves = F.size(halves)
    left = F.when(F.try_element_at(halves, F.lit(1)) == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(F.try_element_at(halves, F.lit(1)), ":", -1)
    )
    right_text = F.when(n_halves == 2, F.try_element_at(halves, F.lit(2)))
    right = F.when(
        right_text.isNull() | (right_text == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(right_text, ":", -1))

    def group_count(arr: Column) -> Column:
        # A trailing dotted IPv4 part stands for two 16-bit groups.
        tail_v4 = F.coalesce(F.try_element_at(arr, F.lit(-1)).rlike(_IPV4), F.lit(False))
        return F.size(arr) + F.when(tail_v4, 1).otherwise(0)

    def groups_ok(arr: Column, may_end_v4: Column) -> Column:
        n = F.size(arr)
        return F.forall(
            F.transform(arr, lambda g, i: g.rlike(_HEX_GROUP) | ((i == n - 1) & may_end_v4 & g.rlike(_IPV4))),
            lambda ok: ok,
        )

    n_left, n_right = group_count(left), group_count(right)
    compressed = n_halves == 2
    v6_ok = (
        t.contains(":")
        & (n_halves <= 2)
        & F.when(compressed, (n_left + n_right) <= 7).otherwise(n_left == 8)
        & groups_ok(left, ~compressed)
        & groups_ok(right, F.lit(True))
    )
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), F.lit(8) - n_left - n_right))
    full = F.when(compressed, F.concat(left, zeros, right)).otherwise(left)
    first3 = F.transform(F.slice(full, 1, 3), lambda g: F.lower(F.conv(g, 16, 16)))
    v6 = F.concat(F.array_join(first3, ":"), F.lit("::/48"))
    return (
        F.when(t.isNull(), F.lit("(invalid)"))
        .when(v4_ok, v4)
        .when(v6_ok, v6)
        .otherwise(F.lit("(invalid)"))
    )
