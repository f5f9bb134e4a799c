"""Repair rejected records and add them to the clean table.

A rejected line that consists of complete JSON objects is readable after all:
each object becomes a clean row, a repeated key keeps its last value, a numeric
timestamp counts as seconds since 1970, and a value that fails its cast becomes
NULL instead of spoiling its record.  Anything else, such as truncated text,
stays in quarantine.

Repaired rows go into the clean table with three more columns that tell their
source: ``load_id``, ``line_number`` and ``record_number``, the object's place in
its line.  Readers of the nine clean columns do not see them.  A replay leaves
out what the table already holds, so it can run again at any time, also after a
failure in the middle.  The clean table must be a plain folder of Parquet files:
readers of a folder that a stream writes see only the stream's own files.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from accesslens.functions.records import field, json_type, with_record
from accesslens.operators.flatten import with_verdict
from accesslens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

SOURCE_COLUMNS = ["load_id", "line_number", "record_number"]
REPAIRED_SCHEMA = StructType([*CLEAN_SCHEMA.fields, *(StructField(name, LongType()) for name in SOURCE_COLUMNS)])

_SPACE = re.compile(r"[ \t\r\n]*")
#: First and last microsecond of the years 1 to 9999.
_FIRST_MICROS, _LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


class _Number(str):
    """A JSON number as it was written."""


def _json_text(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return json.dumps(value)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def split_objects(line: str) -> list[str] | None:
    """The JSON objects that make up ``line``, without repeated keys; None if
    the line holds anything else."""
    repeated = False

    def last_wins(pairs):
        nonlocal repeated
        found = dict(pairs)
        repeated = repeated or len(found) < len(pairs)
        return found

    decoder = json.JSONDecoder(
        object_pairs_hook=last_wins, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant
    )
    objects, at = [], _SPACE.match(line).end()
    while at < len(line):
        repeated = False
        try:
            value, end = decoder.raw_decode(line, at)
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        objects.append(_json_text(value) if repeated else line[at:end])
        at = _SPACE.match(line, end).end()
    return objects or None


@F.pandas_udf(ArrayType(StringType()))
def json_objects(lines: pd.Series) -> pd.Series:
    return lines.map(split_objects)


def _epoch_time(value: Column) -> Column:
    """Seconds since 1970, cut to microseconds; NULL outside the years 1 to 9999."""
    micros = (F.try_variant_get(value, "$", "decimal(38,12)") * 1_000_000).try_cast("decimal(38,6)")
    whole = F.when(micros < 0, F.ceil(micros)).otherwise(F.floor(micros))
    fits = (whole >= _FIRST_MICROS) & (whole <= _LAST_MICROS)
    return F.timestamp_micros(F.when(fits, whole.cast("long"))).cast("timestamp_ntz")


def repaired_rows(quarantine: DataFrame) -> DataFrame:
    """One clean row per JSON object of every repairable record of
    ``quarantine`` (load_id, line_number, line, loaded_at)."""
    objects = quarantine.select("load_id", "line_number", "loaded_at", F.posexplode(json_objects("line")))
    records = with_record(objects.withColumnRenamed("col", "line"), "line")
    time = field("record", "timestamp")
    event_time = F.when(json_type(time) == "number", _epoch_time(time)).otherwise(F.col("event_timestamp"))
    rows = with_verdict(records).withColumn("event_timestamp", event_time)
    return rows.select(*CLEAN_COLUMNS, "load_id", "line_number", (F.col("pos") + 1).cast("long").alias("record_number"))


def still_rejected(quarantine: DataFrame) -> DataFrame:
    """The records of ``quarantine`` that cannot be repaired."""
    return quarantine.where(json_objects("line").isNull())


def read_repaired(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The repaired rows of the clean table."""
    return spark.read.schema(REPAIRED_SCHEMA).parquet(clean_dir).where("record_number is not null")


def replay_quarantine(quarantine: DataFrame, clean_dir: str) -> None:
    """Append the repaired rows of ``quarantine`` that the clean table lacks."""
    present = read_repaired(quarantine.sparkSession, clean_dir).select(*SOURCE_COLUMNS)
    missing = repaired_rows(quarantine).join(present, SOURCE_COLUMNS, "left_anti")
    missing.select(*REPAIRED_SCHEMA.names).write.mode("append").parquet(clean_dir)
