"""Clean rows with added fields; all records are made up for the tests."""

import os

from accesslens.functions.records import is_blank

RECORDS = [
    '{"log_id":"a","referrer":"/x","bytes_sent":12.5,"geo":{"country":"NL","asn":"64500"}}',
    '{"log_id":"b","referrer":7,"bytes_sent":"many","geo":"NL"}',
    '{"log_id":"c","Referrer":"/x","bytes_sent":null,"geo":{"country":null,"asn":{}}}',
    '{"log_id":"d","referrer":null,"bytes_sent":true,"geo":[{"country":"NL"}]}',
    '{"log_id":"e","status_code":"broken","referrer":"/x"}',
    "7",
]
NOTHING = (None, None, None, None)
#: log_id -> referrer, country, bytes, network number
WANT = {"a": ("/x", "NL", 13, 64500), "b": ("7", None, None, None), "c": NOTHING, "d": NOTHING, None: NOTHING}


def test_lines_of_any_white_space_are_blank(spark):
    lines = spark.createDataFrame([("",), (" \t\f\x0b\r",), (" x",)], "line string")
    assert [r[0] for r in lines.select(is_blank("line")).collect()] == [True, True, False]
