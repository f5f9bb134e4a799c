"""Each report with reference SQL equals DuckDB's answer over the sf0.01 tables."""

import os

import pytest
from accesslens.plans import reports


def test_sql_views_equal_dataframe_jobs(spark, data_dir, run_dir):
    from accesslens.plans import views
    from accesslens.sources.tables import table_path

    tables = os.path.join(data_dir, "sf0.01")
    views.register_views(
        spark,
        table_path(tables, "access_log"),
        as_of=reports.LOG_END,
        raw_location=f"{run_dir}/raw_db",
        analytics_location=f"{run_dir}/analytics_db",
    )
    for name in views.VIEW_NAMES:
        got = spark.sql(f"SELECT * FROM analytics.{name}").collect()
        want = getattr(reports, name)(spark, tables).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in want], name
