"""Mix sources to target weights by repeating documents.

Every source gets a target number of words.  A source's repetition rate is
its target over its size; each document is emitted ``floor(rate)`` times and
once more with a probability equal to the rest, drawn from a hash of the
document.  Reruns therefore agree.

A heavy-tailed source can miss its target by chance.  Several seeds are
summed per source in one aggregate, and each source uses the seed whose total
comes nearest to its target.

Edge cases: documents without a source form one source of their own, last in
order; a missing or blank text has size 0 and is emitted like any other
document of its source; a source without words gets target 0 and rate 0; equal
rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.storage import stored

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MAX_REPEATS = 2
SEEDS = 16

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(
    sized: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    budget_percent: int = BUDGET_PERCENT,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source of ``sized`` (source, size): its size and target.

    Sources in code-point order take the weights in turn.  The budget is
    shared by weight, no target exceeds ``max_repeats`` times its source, and
    what is cut off is shared again.  With sources sorted by the level at
    which they fill up, the common level is the largest of the levels that
    remain after filling up the first 0, 1, 2, ... sources.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    ).withColumn("cap", F.lit(max_repeats) * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(
        F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(everything) * F.lit(budget_percent / 100)
    spent = F.sum("cap").over(filling) - F.col("cap")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    return (
        weighted.withColumn("own_level", (budget - spent) / weight_left)
        .withColumn("level", F.max("own_level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _draw(seed: Column, key: Column) -> Column:
    """A number in [0, 1) from a seed and a document's key."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))


def repetition_plan(sized: DataFrame, seeds: int = SEEDS, **shares) -> DataFrame:
    """Per source of ``sized`` (source, size, key): size, target, rate and seed."""
    targets = source_targets(sized, **shares).withColumn(
        "rate",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
    )
    rates = targets.withColumnRenamed("source", "rated")
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("rated")))
    part = F.col("rate") - F.floor("rate")
    sums = [
        F.sum(F.when(_draw(F.lit(s), F.col("key")) < part, F.col("size")).otherwise(0)).alias(f"extra_{s}")
        for s in range(seeds)
    ]
    totals = drawn.groupBy("source", "source_size", "target", "rate").agg(*sums)
    missed = [
        F.struct(
            F.abs(F.floor("rate") * F.col("source_size") + F.col(f"extra_{s}") - F.col("target")).alias("by"),
            F.lit(s).alias("seed"),
        )
        for s in range(seeds)
    ]
    return totals.select(
        "source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed")
    )


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (source, key, ...) with their source's plan and their ``copies``."""
    plan = plan.withColumnRenamed("source", "planned")
    extra = _draw(F.col("seed"), F.col("key")) < F.col("rate") - F.floor("rate")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn(
        "copies", (F.floor("rate") + extra.cast("long")).cast("int")
    )


def _sized(docs: DataFrame, *extra: Column) -> DataFrame:
    return docs.select(
        *extra,
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("key"),
    )


def mixture_counts(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document, without moving texts.

    Returns doc_id, size, source_size, target (of the source), copies.
    """
    sized = stored(_sized(docs, F.col("doc_id")), "sizes")
    return _planned(sized, repetition_plan(sized, **options)).select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, each as
    often as the mix takes it."""
    sized = stored(_sized(docs), "sizes")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source"), F.xxhash64("doc_id", "text").alias("key")
    )
    planned = _planned(rows, repetition_plan(sized, **options))
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
