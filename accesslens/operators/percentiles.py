"""Exact rank-based percentiles and mergeable latency summaries.

Exact percentiles first collapse rows to (group, value, count), a partial
aggregate whose size per group is bounded by the number of distinct values
rather than by the number of rows, then run a cumulative count in value
order inside each group.  A hot group therefore costs one sorted run of
its distinct values, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import floor_div


def exact_percentiles(
    rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], times: str | None = None
) -> DataFrame:
    """Value at 1-based rank ceil(p * n / 100) of each group's sorted
    non-NULL values, for every ``name -> p`` in ``percents``.

    A row's value counts as often as column ``times`` says, else once.  Groups without any non-NULL value are absent; callers left-join.
    """
    counts = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(whole)
    )
    picks = [
        F.min(
            F.when(F.col("_cum") >= floor_div(F.col("_n") * F.lit(p) + F.lit(99), 100), F.col(value))
        ).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(*keys).agg(*picks)
