"""Streaming jobs whose batches only add rows: late rows, restarts and repeated
batches (made-up requests)."""

from datetime import datetime, timedelta

import pytest

from accesslens.schema import CLEAN_SCHEMA
from accesslens.streaming import state

T0 = datetime(2026, 3, 1, 12, 0)


def _logs(spark, *rows):
    """Clean rows from (minutes after T0 or None, status) of one visitor."""
    facts = [
        (str(i), None if m is None else T0 + timedelta(minutes=m), "192.0.2.1", "GET", "/cart", status, 10, None, T0)
        for i, (m, status) in enumerate(rows)
    ]
    return spark.createDataFrame(facts, CLEAN_SCHEMA)


def _run(spark, run_dir, start, *batches):
    """Append each batch to a stream folder and restart the job after each."""
    for rows in batches:
        _logs(spark, *rows).write.mode("append").parquet(f"{run_dir}/in")
        start(state.clean_stream(spark, f"{run_dir}/in"), f"{run_dir}/out", f"{run_dir}/check").awaitTermination()


def test_readers_give_no_rows_before_the_first_batch(spark, run_dir):
    for read in (
        state.read_minute_rollup,
        state.read_alerts,
        state.read_sliding_family_counts,
        state.read_sessions,
        state.read_pending_files,
    ):
        assert read(spark, f"{run_dir}/none").count() == 0


def test_rollup_adds_late_rows_and_counts_a_repeated_batch_once(spark, run_dir):
    _run(spark, run_dir, state.start_minute_rollup, [(0, 200), (None, 500)], [(0, 404), (1, 200)])
    again = state.minute_partials(_logs(spark, (0, 404), (1, 200)))
    state.append_sums(again, 1, f"{run_dir}/out")  # batch 1 once more, as after a failure
    got = {r.minute: (r.request_count, r.error_count, r.response_time_sum) for r in state.read_minute_rollup(spark, f"{run_dir}/out").collect()}
    assert got == {T0: (2, 1, 20), T0 + timedelta(minutes=1): (1, 0, 10), None: (1, 1, 10)}


def test_alert_ends_when_late_rows_lower_the_rate(spark, run_dir):
    read = lambda: [tuple(r) for r in state.read_alerts(spark, f"{run_dir}/out", min_requests=2).collect()]
    _run(spark, run_dir, state.start_error_rate_counts, [(0, 500), (0, 200), (3, 500), (3, 500)])
    late = T0 + timedelta(minutes=3)
    assert sorted(read()) == [(T0, 2, 1), (late, 2, 2)]
    _run(spark, run_dir, state.start_error_rate_counts, [(0, 200)] * 3)
    assert read() == [(late, 2, 2)]


def test_sliding_counts_go_on_after_a_restart(spark, run_dir):
    _run(spark, run_dir, state.start_sliding_family_counts, [(0, 200)], [(0, 200), (5, 200)])
    got = {r.window_start: r.request_count for r in state.read_sliding_family_counts(spark, f"{run_dir}/out").collect()}
    want = {T0 + timedelta(minutes=m): (2 if m <= 0 else 0) + (1 if m >= -4 else 0) for m in range(-9, 6)}
    assert got == want


def test_late_row_joins_two_sessions(spark, run_dir):
    spans = lambda: sorted(
        (r.session_start, r.session_end, r.requests) for r in state.read_sessions(spark, f"{run_dir}/out").collect()
    )
    _run(spark, run_dir, state.start_sessions, [(0, 200), (40, 200)])
    end = T0 + timedelta(minutes=40)
    assert spans() == [(T0, T0, 1), (end, end, 1)]
    _run(spark, run_dir, state.start_sessions, [(20, 200)])
    state.append_sums(state.session_partials(_logs(spark, (20, 200))), 1, f"{run_dir}/out")  # repeated batch
    assert spans() == [(T0, end, 3)]


@pytest.mark.parametrize("start", [state.start_minute_rollup, state.start_error_rate_counts, state.start_sessions])
def test_a_batch_writes_only_its_own_keys(spark, run_dir, start):
    _run(spark, run_dir, start, [(m, 200) for m in range(50)], [(7, 200)])
    assert spark.read.parquet(f"{run_dir}/out").count() == 51


def test_file_is_pending_until_loaded_or_removed(spark, run_dir):
    event_schema = "message_id string, event_name string, object_key string, size_bytes bigint, event_time timestamp_ntz"
    load_schema = "object_key string, loaded_at timestamp_ntz"
    created = lambda i, key, at=T0: (f"m{i}", "ObjectCreated:Put", key, 5, at)

    def step(events, loads):
        spark.createDataFrame(events, event_schema).write.mode("append").parquet(f"{run_dir}/events")
        spark.createDataFrame(loads, load_schema).write.mode("append").parquet(f"{run_dir}/loads")
        ev = spark.readStream.schema(event_schema).parquet(f"{run_dir}/events")
        ld = spark.readStream.schema(load_schema).parquet(f"{run_dir}/loads")
        state.start_pending_file_monitor(ev, ld, f"{run_dir}/out", f"{run_dir}/check").awaitTermination()
        return {r.object_key: r.first_seen for r in state.read_pending_files(spark, f"{run_dir}/out").collect()}

    later = T0 + timedelta(minutes=1)
    first = [created(1, "raw/a.json"), created(2, "raw/b.json"), created(3, "raw/c.json"), created(4, "other/d.json")]
    assert step(first, []) == {"raw/a.json": T0, "raw/b.json": T0, "raw/c.json": T0}
    removed = ("m5", "ObjectRemoved:Delete", "raw/b.json", None, later)
    assert step([removed, created(3, "raw/c.json")], [("raw/a.json", later)]) == {"raw/c.json": T0}
