"""The streaming hops, the SQL views and the writers on a tiny landing folder.

Every file and record here is made up for the tests.
"""

import contextlib
import datetime as dt
import io
import os
from accesslens.plans import views
from accesslens.schema import CLEAN_SCHEMA


def _rec(i, ts="2026-03-08T10:00:00+00:00", status=200):
    return (
        f'{{"log_id":"id{i}","timestamp":"{ts}","ip_address":"10.0.0.{i % 7}","method":"GET",'
        f'"endpoint":"/p/{i % 3}","status_code":{status},"response_time_ms":{i},"user_agent":"ua"}}'
    )


FILES = {
    "raw/logs_a.json": [_rec(1), "", _rec(2, status=500) + "\r", "garbage", "   "],
    "raw/logs_b.json": [_rec(3, ts="2026-03-08 10:01:00"), '{"log_id":"x","status_code":"nope"}'],
    "raw/only_blank.json": ["", " "],
}
LATE = {"raw/logs_c.json": [_rec(4, ts="2026-03-08T09:00:00Z"), _rec(1)]}


def _land(root, files):
    for key, lines in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        tmp = path + ".tmp"
        with open(tmp, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        os.replace(tmp, path)


def _clean_frame(spark, n=30):
    base = dt.datetime(2026, 3, 7, 23, 0)
    rows = [
        (f"id{i}", base + dt.timedelta(minutes=2 * i) if i % 9 else None, "10.0.0.1", "GET",
         f"/e{i % 4}", 500 if i % 5 == 0 else 200, i if i % 7 else None, "ua é", base)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_views_see_appended_files(spark, run_dir):
    clean_path = os.path.join(run_dir, "clean")
    _clean_frame(spark).write.parquet(clean_path)
    names = views.register_views(
        spark, clean_path, raw_location=f"{run_dir}/raw_db", analytics_location=f"{run_dir}/an_db"
    )
    before = spark.sql("SELECT sum(request_count) AS n FROM analytics.traffic_per_minute").first().n
    _clean_frame(spark, 10).write.mode("append").parquet(clean_path)
    after = spark.sql("SELECT sum(request_count) AS n FROM analytics.traffic_per_minute").first().n
    assert (before, after) == (30, 40)
    counts = {r.view_name: r.row_count for r in views.view_row_counts(spark, names).collect()}
    assert set(counts) == set(views.VIEW_NAMES)


def test_command_line_lists_every_report():
    from accesslens.__main__ import report_names
    from accesslens.plans import reports

    names = report_names()
    assert "error_rate_per_minute" in names and "flatten_raw_to_clean" in names
    assert all(callable(getattr(reports, n)) for n in names)
