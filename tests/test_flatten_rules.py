"""Record rules of the flatten step on small, hand-made landed lines.

All lines and load rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from accesslens.functions import records
from accesslens.schema import FILE_LOADS_SCHEMA, LOG_LINES_SCHEMA

T = dt.datetime(2026, 3, 8, 12, 0, 0)
GOOD = (
    '{"log_id":"a1","timestamp":"2026-03-08T10:00:00.123456+00:00","ip_address":"10.0.0.1",'
    '"method":"GET","endpoint":"/x","status_code":200,"response_time_ms":12,"user_agent":"ua"}'
)

# (line, expected reason or None for accepted)
LINES = [
    (GOOD, None),
    ("", "blank"),
    ("   \t", "blank"),
    ("not json", "unparsable"),
    ('{"log_id":"a2"', "unparsable"),  # truncated
    ('{"log_id":"a3","log_id":"a4"}', "unparsable"),  # repeated key
    ('{"log_id":"a5"} {"log_id":"a6"}', "unparsable"),  # two values
    ('{"log_id":"a5"}, {"log_id":"a6"}', "unparsable"),
    ('[{"log_id":"a7"},{"log_id":"a8"}]', None),  # one array value: all fields NULL
    ('  {"log_id":"a9","status_code":"404"}  ', None),
    ('{"log_id":"b1","status_code":"nope"}', "bad_value"),
    ('{"log_id":"b2","response_time_ms":"abc"}', "bad_value"),
    ('{"log_id":"b3","timestamp":1772928000}', "bad_value"),  # epoch number
    ('{"log_id":"b4","timestamp":"yesterday"}', "bad_value"),
    ('{"log_id":"b5","timestamp":"2026-03-08 10:00:00"}', None),
    ('{"log_id":"b6","timestamp":"2026-03-08T10:00:00Z"}', None),
    ('{"log_id":"b7","timestamp":"2026-03-08T10:00:00+02:00"}', None),
    ('{"log_id":"b8","status_code":12.5,"response_time_ms":"-7.5"}', None),
    ('{"log_id":"b9","status_code":true}', "bad_value"),
    ('{"LOG_ID":"c1","log_id":null,"timestamp":null}', None),
    ('{"log_id":42,"endpoint":{"a":[1,2]},"method":true}', None),
    ('{"log_id":"c2","user_agent":"caf\\u00e9 ü"}', None),
    ('"just a string"', None),
]


def _frames(spark):
    lines = spark.createDataFrame(
        [("raw/f.json", i + 1, line) for i, (line, _) in enumerate(LINES)], LOG_LINES_SCHEMA
    )
    loads = spark.createDataFrame([(1, "raw/f.json", T)], FILE_LOADS_SCHEMA)
    return lines, loads


def test_json_types_and_event_times_of_odd_values(spark):
    values = {
        "null": ("null", None), '"x"': ("string", None), "true": ("boolean", None), "{}": ("object", None),
        '{"STRING":[1]}': ("object", None), "[]": ("array", None), "7": ("number", None), "-1.5e300": ("number", None),
        '"2026-03-08T10:00:00.5+02:00"': ("string", dt.datetime(2026, 3, 8, 10, 0, 0, 500000)),
        '"2026-03-08 10:00:00Z"': ("string", dt.datetime(2026, 3, 8, 10)),
        '"2026-02-30T10:00:00"': ("string", None), '"2026-03-08T10:00:00.1234567"': ("string", None),
        '"2026-03-08"': ("string", None), '""': ("string", None),
    }
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "text string").withColumn("v", F.parse_json("text"))
    got = rows.select("text", records.json_type(F.col("v")), records.as_event_time(F.col("v"))).collect()
    assert {text: (kind, time) for text, kind, time in got} == values | {None: (None, None)}
