"""Erasure and lag over raw table, clean table and quarantine; all records are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from accesslens.plans import reports
from accesslens.schema import CLEAN_COLUMNS
from accesslens.streaming import erasure

T = dt.datetime(2026, 3, 8, 12)
CLIENT = "203.0.113.7"
LINES = [
    ('{"log_id":"a","ip_address":"203.0.113.7"}', True),
    ('{"log_id":"b","ip_address":"203.0.113.70"}', False),
    ('{"log_id":"c","ip_address":"1203.0.113.7"}', False),
    ('{"log_id":"d","referrer":"http://203.0.113.7/"}', True),  # not in the clean table
    ('{"log_id":"e","ip_address":"203x0x113x7"}', False),
    ("broken 203.0.113.7", True),
    ("broken", False),
    (" ", False),
]


def test_layer_jobs_keep_their_laws(spark, data_dir):
    tables = f"{data_dir}/odd"
    whole = reports.layer_counts(spark, tables).first()
    lag = reports.streaming_clean_layer_lag(spark, tables)
    assert lag.columns == ["batch_time", "trailing_rows", "trailing_seconds", "clean_rows", "rejected_rows"]
    assert tuple(lag.agg(F.sum("trailing_rows"), F.sum("clean_rows"), F.sum("rejected_rows")).first()) == tuple(whole)
    erased = {r.layer: r for r in reports.erase_client_from_all_layers(spark, tables).collect()}
    assert [erased[x].rows_before for x in erasure.LAYERS] == list(whole) and erased["raw"].rows_removed > 0
    for column in ("rows_before", "rows_removed", "rows_after"):
        assert erased["raw"][column] == erased["clean"][column] + erased["quarantine"][column]
    assert reports.flatten_raw_to_clean(spark, tables).columns == CLEAN_COLUMNS
