"""Sessions of visitors whose texts are easy to confuse (made-up requests)."""

import datetime as dt

from accesslens.operators import sessions
from accesslens.schema import TABLE_SCHEMAS

T = dt.datetime(2026, 3, 8, 12)


def _logs(spark, requests):
    schema = TABLE_SCHEMAS["access_log"]
    rows = [{"ip_address": ip, "user_agent": ua, "event_timestamp": at, "endpoint": e, "status_code": 404, "loaded_at": T} for ip, ua, at, e in requests]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_visitors_with_similar_texts_keep_their_own_endpoints(spark):
    visitors = [("1", None), ("1", ""), ("1", "-"), ("1", "+"), ("1+", None), ("1+", ""), ("1:1", "x"), ("1", ":1x"), ("1", " x"), ("é", "é\0")]
    requests = []
    for n, (ip, ua) in enumerate(visitors):
        requests += [(f" {ip} ", ua, T + dt.timedelta(minutes=m), f"/{m}") for m in range(n)]
        requests += [(ip, ua, T, None), (ip, ua, T, None)]
    requests += [(None, "x", T, "/"), ("-", "x", T, "/"), ("", "x", T, "/"), ("1", "x", None, "/")]
    found = sessions.sessionize_clients(_logs(spark, requests)).collect()
    got = {(r.ip_address, r.user_agent): (r.requests, r.distinct_endpoints, r.error_count) for r in found}
    assert len(found) == len(visitors)
    assert got == {v: (n + 2, n, n + 2) for n, v in enumerate(visitors)}


def test_endpoints_are_counted_without_the_texts_of_their_visitor(spark):
    plan = sessions.sessionize_clients(_logs(spark, [("1", "x", T, "/")]))._jdf.queryExecution().optimizedPlan().toString()
    # one digest each for sessions, endpoints and the chunks between them, and none in a filter
    assert plan.count("sha2(") == 3
