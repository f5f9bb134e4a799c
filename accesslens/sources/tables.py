"""Read the stored log tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.schema import TABLE_SCHEMAS
from accesslens.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is declarative; callers select only what they need.
    """
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines dealt out by their file.

    Jobs that join lines with their loads need this shuffle anyway; taking it
    first also spreads the parsing that stands before the join.
    """
    return log_lines(spark, tables_dir).repartition("object_key")


def file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_events")


def file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_loads")
