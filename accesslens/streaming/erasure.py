"""Erase one client from the raw table, the clean table and the quarantine.

Clean rows and rejected records come from raw records, and a record can mention
a client in a field that the clean table leaves out.  So the raw table is
copied without the records that mention the client, and the flatten hop fills a
new clean table and quarantine from the copy: what came from an erased record
cannot remain, and everything else is unchanged.  The cost is one pass over the
raw table without a shuffle.

The new tables have their own checkpoints.  Point later loads and runs of the
hop at them; what was flattened here is not flattened again.  The old tables are
left to their owner: the client is gone only once they are deleted.  Later loads
pass through :func:`without_client`, or a file that is loaded again brings the
client back.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.streaming import pipeline

LAYERS = ("raw", "clean", "quarantine")


def mentions(line: str, address: str) -> Column:
    """Whether ``line`` holds the IPv4 ``address`` with no digit beside it."""
    return F.col(line).rlike(f"(?<![0-9]){re.escape(address)}(?![0-9])")


def without_client(raw: DataFrame, address: str) -> DataFrame:
    """Raw records that do not mention the client."""
    return raw.where(~F.coalesce(mentions("line", address), F.lit(False)))


def _counts(spark: SparkSession, paths: pipeline.PipelinePaths, name: str) -> DataFrame:
    tables = zip(LAYERS, (paths.raw, paths.clean, paths.rejected))
    times = [spark.read.schema("loaded_at timestamp_ntz").parquet(p).select(F.lit(layer).alias("layer")) for layer, p in tables]
    return reduce(DataFrame.unionByName, times).groupBy("layer").agg(F.count(F.lit(1)).alias(name))


def erase_client(
    spark: SparkSession, address: str, old: pipeline.PipelinePaths, new: pipeline.PipelinePaths
) -> DataFrame:
    """Write the tables of ``old`` without the client to ``new``, and count
    the rows of each layer before, removed and after."""
    raw = pipeline.read_raw(spark, old.raw)
    without_client(raw, address).write.mode("errorifexists").parquet(new.raw)
    pipeline.flatten_available(spark, new)
    layers = spark.createDataFrame([(layer,) for layer in LAYERS], "layer string")
    before, after = _counts(spark, old, "rows_before"), _counts(spark, new, "rows_after")
    counts = layers.join(before, "layer", "left").join(after, "layer", "left").fillna(0)
    return counts.select("layer", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")
