"""Golden rows, the incremental scenario, properties and plan checks.

All rows and files here are made up for the tests.
"""

import contextlib
import datetime as dt
import io
import json
import os
import time
from hypothesis import strategies as st

from accesslens.functions.columns import pct_half_up
from accesslens.operators import endpoints, traffic
from accesslens.schema import CLEAN_SCHEMA

AS_OF = "2024-01-01 11:00:00"
D = dt.datetime


def _golden(spark):
    rows = [
        ("a", D(2024, 1, 1, 9, 59, 59, 999999), "/home", 200, 100),
        ("b", D(2024, 1, 1, 10, 0, 0), "/home", 200, 20),
        ("c", D(2024, 1, 1, 10, 0, 30), "/home", 399, 40),
        ("d", D(2024, 1, 1, 10, 0, 59, 999999), "/cart", 400, 300),
        ("e", D(2024, 1, 1, 10, 2, 0), "/cart", 503, 3000),
        ("e", D(2024, 1, 1, 10, 2, 0), "/cart", 503, 3000),
        ("f", D(2024, 1, 1, 10, 2, 10), None, None, None),
        ("g", D(2024, 1, 1, 11, 30, 0), "/home", 301, 60),
        ("h", None, "/home", 500, 900),
    ]
    full = [(i, ts, "1.2.3.4", "GET", ep, s, r, "ua", D(2024, 1, 2)) for i, ts, ep, s, r in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_per_minute_views_in_order(spark):
    logs = _golden(spark)
    q1 = [tuple(r) for r in traffic.traffic_per_minute(logs).collect()]
    assert q1 == [
        (None, 1, 900.0),
        (D(2024, 1, 1, 11, 30), 1, 60.0),
        (D(2024, 1, 1, 10, 2), 3, 3000.0),
        (D(2024, 1, 1, 10, 0), 3, 120.0),
        (D(2024, 1, 1, 9, 59), 1, 100.0),
    ]
    q2 = [tuple(r) for r in traffic.error_rate_per_minute(logs).collect()]
    assert q2 == [
        (None, 1, 1, 100.0),
        (D(2024, 1, 1, 11, 30), 1, 0, 0.0),
        (D(2024, 1, 1, 10, 2), 3, 2, 66.67),
        (D(2024, 1, 1, 10, 0), 3, 1, 33.33),
        (D(2024, 1, 1, 9, 59), 1, 0, 0.0),
    ]


def test_last_hour_views_in_order(spark):
    logs = _golden(spark)
    q3 = [tuple(r) for r in endpoints.top_endpoints(logs, as_of=AS_OF).collect()]
    assert q3 == [("/cart", 3, 2100.0), ("/home", 3, 40.0), (None, 1, None)]
    q4 = [tuple(r) for r in endpoints.p95_response_time(logs, as_of=AS_OF).collect()]
    assert q4 == [(None, None, 1), ("/cart", 3000.0, 3), ("/home", 60.0, 3)]


def test_percentage_rounding_ties(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (201, 20000)], "e long, n long")
    got = [r.p for r in df.select(pct_half_up("e", "n").alias("p")).collect()]
    assert got == [3.13, 14.38, 1.01]


def _write(path, lines, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = path + ".tmp"
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("".join(ln + "\n" for ln in lines))
    if mtime is not None:
        os.utime(tmp, (mtime, mtime))
    os.replace(tmp, path)


def _record(i):
    return json.dumps({"log_id": f"r{i}", "timestamp": "2024-01-01T10:00:00+00:00", "status_code": 200})


record_st = st.fixed_dictionaries(
    {},
    optional={
        "log_id": st.one_of(st.text(max_size=5), st.integers(-5, 5), st.none()),
        "timestamp": st.one_of(
            st.sampled_from(["2024-01-01T10:00:00+00:00", "2024-01-01 10:00:01", "nope", "2024-01-01T10:00:00Z"]),
            st.integers(0, 2_000_000_000),
            st.none(),
        ),
        "status_code": st.one_of(st.integers(100, 599), st.sampled_from(["404", "abc", "12.5"]), st.none()),
        "endpoint": st.one_of(st.sampled_from(["/", "/cart", "/products/7?x=1"]), st.none()),
    },
)
line_st = st.one_of(
    record_st.map(json.dumps),
    st.sampled_from(["", "   ", "{bad", '{"a":1,"a":2}', '{"a":1} {"a":2}', "[1,2]"]),
)


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_plans_push_filters_use_top_k_and_stay_in_the_jvm(spark, run_dir):
    path = os.path.join(run_dir, "clean")
    _golden(spark).write.parquet(path)
    logs = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    top = _plan(endpoints.top_endpoints(logs, as_of=AS_OF))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in top
    assert "TakeOrderedAndProject" in top
    assert "ReadSchema: struct<event_timestamp:timestamp_ntz,endpoint:string,response_time_ms:bigint>" in top
    for df in (traffic.error_rate_per_minute(logs), endpoints.p95_response_time(logs, as_of=AS_OF)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
