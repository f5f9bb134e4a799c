"""Repair of rejected records on hand-made lines; all lines are made up for the tests."""

import datetime as dt

import pytest

from accesslens.operators import repair
from accesslens.plans import reports
from accesslens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

T = dt.datetime(2026, 3, 8, 12)
QUARANTINE = "load_id long, line_number long, line string, loaded_at timestamp_ntz"
LINES = [
    '{"log_id":"a","log_id":"b","status_code":12.50,"endpoint":{"x":1,"x":2.50}}',
    ' {"log_id":"c"}\t{"log_id":"d","timestamp":"2026-03-08T10:00:00Z"}\r',
    '{"log_id":"e","timestamp":1772928000.1234567,"status_code":"nope"}',
    '{"log_id":"f","timestamp":1e20,"response_time_ms":"7.5"}{"log_id":"g","timestamp":-0.5}',
    '{"log_id":"cut',
    '{"log_id":"h"} 5',
    '{"log_id":"i"},{"log_id":"j"}',
    '{"log_id":NaN}',
    "[" * 100_000,
    "no json",
]


@pytest.fixture()
def quarantine(spark):
    return spark.createDataFrame([(1, k, line, T) for k, line in enumerate(LINES, 1)], QUARANTINE)


def test_objects_become_rows_and_the_rest_stays(quarantine):
    rows = {r.log_id: r for r in repair.repaired_rows(quarantine).collect()}
    assert {k: (r.line_number, r.record_number) for k, r in rows.items()} == {
        "b": (1, 1), "c": (2, 1), "d": (2, 2), "e": (3, 1), "f": (4, 1), "g": (4, 2),
    }
    assert rows["b"].status_code == 13 and '"x":1' not in rows["b"].endpoint
    assert rows["d"].event_timestamp == dt.datetime(2026, 3, 8, 10)
    assert rows["e"].event_timestamp == dt.datetime(2026, 3, 8, 0, 0, 0, 123456) and rows["e"].status_code is None
    assert rows["f"].event_timestamp is None and rows["f"].response_time_ms == 8
    assert rows["g"].event_timestamp == dt.datetime(1969, 12, 31, 23, 59, 59, 500000)
    assert all(r.loaded_at == T for r in rows.values())
    assert {r.line_number for r in repair.still_rejected(quarantine).collect()} == set(range(5, len(LINES) + 1))


def test_replay_adds_only_what_is_missing(spark, quarantine, run_dir):
    clean = f"{run_dir}/clean"
    spark.createDataFrame([("old", None, None, None, None, 200, 1, None, T)], CLEAN_SCHEMA).write.parquet(clean)
    repair.replay_quarantine(quarantine.where("line_number < 3"), clean)  # as if a first run had failed half-way
    for _ in range(2):
        repair.replay_quarantine(quarantine, clean)
        assert sorted(r.log_id for r in spark.read.schema(CLEAN_SCHEMA).parquet(clean).collect()) == ["b", "c", "d", "e", "f", "g", "old"]
    assert repair.read_repaired(spark, clean).count() == 6


def test_every_rejected_record_is_repaired_or_kept(spark, data_dir):
    tables = f"{data_dir}/odd"
    repaired = reports.repair_rejected_records(spark, tables)
    assert repaired.columns == [*repair.SOURCE_COLUMNS, *CLEAN_COLUMNS]
    places = repaired.select("load_id", "line_number").distinct().count()
    rejected = reports.quarantined_loads(spark, tables)
    assert places > 0 and places + repair.still_rejected(rejected).count() == rejected.count()
    assert repaired.count() == repaired.select(*repair.SOURCE_COLUMNS).distinct().count()
