"""Cases where a limit or an unusual value once cut off rows or ended a job.

All rows and files are made up for these tests.
"""

import os
from datetime import datetime, timedelta
from random import Random

from accesslens.functions.columns import agent_family, ip_subnet
from accesslens.operators import concurrency, quality
from accesslens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

RECORD = '{"log_id": "a", "timestamp": "2026-03-08T10:00:00+00:00", "status_code": 200}\n'


def _write(path, text, modified=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)
    if modified is not None:
        os.utime(path, (modified, modified))


def test_short_ipv6_addresses_have_a_subnet(spark):
    rows = spark.createDataFrame([("::1",), ("::",), ("2001:db8:1::",), ("2001:db8:1:2::7",)], "ip string")
    found = {r.ip: r.net for r in rows.select("ip", ip_subnet("ip").alias("net")).collect()}
    assert found["::1"] == found["::"]
    assert found["2001:db8:1::"] == found["2001:db8:1:2::7"]
    assert "(invalid)" not in found.values()


def test_agent_names_inside_deep_parentheses_are_skipped(spark):
    expected = {
        "Real/1.0 (a (b (c (d (e) Wrong/2 ) Wrong/3 ) Wrong/4 ) Wrong/5 )": "Real",
        "(x) Real/1 (a (b) Wrong/2": "Real",
        "Old/1 (x)Real/2": "Real",
        "Old/1 ) Real/2": "Real",
        "plain (x)": "plain (x)",
        "": "(none)",
    }
    rows = spark.createDataFrame([*((x,) for x in expected), (None,)], "ua string")
    found = {r.ua: r.family for r in rows.select("ua", agent_family("ua").alias("family")).collect()}
    assert found == {**expected, None: "(none)"}


def test_earliest_copies_without_all_columns(spark):
    # made-up rows: two copies tie on their load time, and one id is missing
    day = datetime(2026, 3, 1)
    rows = [("a", day, "ip", "GET", "/x", 200, 7, "new", day), ("a", day, "ip", "GET", "/x", 200, 5, "old", day)]
    logs = spark.createDataFrame([*rows, (None, None, None, None, None, None, 1, None, day)], CLEAN_SCHEMA)
    found = quality.dedup_clean_by_log_id(logs.drop("user_agent"))
    assert found.columns == [c for c in CLEAN_COLUMNS if c != "user_agent"]
    assert {(r.log_id, r.response_time_ms, r.loaded_at) for r in found.collect()} == {("a", 5, day), (None, 1, day)}


def test_concurrency_does_not_read_user_agents(spark, run_dir):
    spark.createDataFrame([], CLEAN_SCHEMA).write.parquet(f"{run_dir}/access_log")
    logs = spark.read.schema(CLEAN_SCHEMA).parquet(f"{run_dir}/access_log")
    used = concurrency.peak_concurrency_per_minute(logs)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<" in used and "user_agent:" not in used
