"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes.  In a large-star step every node
links its larger neighbours to the smallest node it knows; in a small-star
step it does so with its smaller neighbours.  Both need only the smallest
neighbour of each node, which is an aggregate with a map-side part, so a node
with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.storage import stored


def _star(directed: DataFrame) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` to the smallest of ``u`` and its
    neighbours; ``directed`` holds the neighbours to look at."""
    least = directed.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("node"), F.least("least", "node").alias("least")
    )
    return directed.join(least, F.col("u") == F.col("node"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``u`` to the smaller ``v``."""
    linked = _star(edges)
    down = linked.select(F.col("v").alias("u"), F.col("least").alias("v"))
    return down.unionByName(linked.select("u", F.col("least").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) with a link to a
    smaller node; ``component`` is the smallest node it can reach.

    Nodes missing from the result are the smallest of their component.
    """
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        links = stored(_small_star(_large_star(links)), "links")


def smallest_reachable(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For a small graph in memory: the smallest of ``ids`` that the links
    between positions ``a`` and ``b`` reach from each position."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    a, b, label = rank[a], rank[b], np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (before == label).all():
            return ids[order][label[rank]]
