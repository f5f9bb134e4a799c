"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["access_log", "log_lines", "file_events", "file_loads"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows):
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows),
        key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r),
    )


def close(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(got_rows, want_rows, label=""):
    got, want = canon(got_rows), canon(want_rows)
    assert len(got) == len(want), (label, len(got), len(want))
    bad = [
        (g, w)
        for g, w in zip(got, want)
        if len(g) != len(w) or not all(close(x, y) for x, y in zip(g, w))
    ]
    assert not bad, (label, bad[:3])
