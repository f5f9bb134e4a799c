"""Near-duplicate vectors by lattice hashing.

Vectors are scaled to length 1 and equal ones merged.  Each of ``TABLES``
tables projects them at random to ``PARTS`` times eight dimensions and rounds
each part to the nearest point of the E8 lattice; the points together name the
vector's cell.  A vector is filed under its own cell, and looks there and into
the neighbouring cells that it is closest to.  Vectors that meet are linked if
their cosine, in double precision, reaches the threshold.

A cell with many vectors is compared in blocks of about ``BLOCK`` by ``BLOCK``,
so its size never decides the size of a task.  Pairs stay inside their block,
which returns each vector's number of links and a spanning forest.  A pair that
meets several times counts where it meets first.

Edge cases: vectors that are missing, empty, zero, or hold missing or non-finite
numbers are linked with nothing; vectors of different lengths never meet; equal
rows are one vector; rows without vec_id are returned, without links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.storage import stored
from accesslens.llm.words import mixed

COSINE = 0.9
TABLES = 10
PARTS = 2
#: Cells that a vector looks into, per part: its own and the next nearest ones.
PROBES = 2
#: Scale of the lattice.  A pair at the threshold is about 0.35 apart in each part.
SCALE = 2.2
BLOCK = 2000

#: The 240 shortest vectors of the lattice lead to its neighbouring cells.
_NEIGHBOURS = np.array(
    [
        [a if k == i else b if k == j else 0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for a, b in product((-1, 1), repeat=2)
    ]
    + [signs for signs in product((-0.5, 0.5), repeat=8) if sum(signs) % 2 == 0]
)


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x[odd] - near[odd]).argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point: even integer points, or the same moved by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


@lru_cache(maxsize=8)
def _projection(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    width = 8 * PARTS
    bases = [np.linalg.qr(rng.normal(size=(size, min(size, width))))[0] for _ in range(TABLES)]
    padded = np.stack([np.pad(b, ((0, 0), (0, width - b.shape[1]))) for b in bases])
    return padded * SCALE * (size / 64) ** 0.5, rng.uniform(0, 2, (TABLES, width))


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell keys (vectors, tables, probes) of unit vectors; the first probe is
    a vector's own cell."""
    base, shift = _projection(unit.shape[1])
    out = np.empty((len(unit), TABLES, PROBES**PARTS), np.uint64)
    for table in range(TABLES):
        placed = unit @ base[table] + shift[table]
        keys = np.full((len(unit), 1), unit.shape[1] * 1000 + table, np.uint64)
        for part in range(PARTS):
            x = placed[:, 8 * part : 8 * part + 8]
            own = lattice_point(x)
            towards = np.argsort((own - x) @ _NEIGHBOURS.T, axis=1, kind="stable")[:, : PROBES - 1]
            points = np.concatenate((own[:, None], own[:, None] + _NEIGHBOURS[towards]), axis=1)
            codes = np.zeros(points.shape[:2], np.uint64)
            for k in range(8):
                codes = mixed(codes * np.uint64(31) + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
            keys = mixed(keys[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + codes[:, None, :]).reshape(len(unit), -1)
        out[:, table] = keys
    return out


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each vector: those it looks into, its own one first."""
    for batch in batches:
        lengths = np.asarray(batch.column("vector").value_lengths())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            keys = cells(_unit(part.column("vector"))).view(np.int64).reshape(part.num_rows, -1)
            yield part.append_column("cells", pa.array(list(keys), pa.list_(pa.int64())))


def _met(homes: np.ndarray, looks: np.ndarray) -> np.ndarray:
    return (looks == homes[:, None]).any(axis=1)


def _new_pairs(filed: np.ndarray, looking: np.ndarray, table: int, first: np.ndarray) -> np.ndarray:
    """Which pairs meet here for the first time.  ``filed`` and ``looking`` are
    the cells of their two vectors; ``first`` tells which pairs count in this
    direction if they meet in both."""
    new = first | ~_met(looking[:, table, 0], filed[:, table])
    for earlier in range(table):
        at = np.flatnonzero(new)
        one, two = filed[at, earlier], looking[at, earlier]
        new[at] = ~(_met(one[:, 0], two) | _met(two[:, 0], one))
    return new


def _forest(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that links ``a``-``b`` reach from each position of ``ids``."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (before == label).all():
            return label


def _compare(rows: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Links between the filed and the looking vectors of one block."""
    filed = np.asarray(rows["filed"])
    if filed.all() or not filed.any():
        return None
    ids, weight, table = (np.asarray(rows[c]) for c in ("node", "copies", "table"))
    unit = _unit(rows["vector"].combine_chunks())
    left, right = np.flatnonzero(filed), np.flatnonzero(~filed)
    a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
    a, b = left[a], right[b]
    a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
    if not len(a):
        return None
    used, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    keys, (i, j) = cells(unit[used]), np.split(place, 2)
    links = np.zeros(len(used), np.int64)
    for at in range(0, len(a), 1 << 18):
        part = slice(at, at + (1 << 18))
        new = _new_pairs(keys[i[part]], keys[j[part]], int(table[0]), ids[a[part]] < ids[b[part]])
        np.add.at(links, i[part][new], weight[b[part]][new])
        np.add.at(links, j[part][new], weight[a[part]][new])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[used]), pa.array(links), pa.array(_forest(i, j, ids[used]))], ["node", "links", "least"]
    )


def _compare_blocks(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            block = np.asarray(batch.column("block"))
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[-1].column("block")[0].as_py() != block[start]:
                    if out := _compare(pa.Table.from_batches(held), cosine):
                        yield out
                    held = []
                held.append(batch.slice(start, end - start))
        if held and (out := _compare(pa.Table.from_batches(held), cosine)):
            yield out

    return compare


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return ~broken & F.exists(vector, lambda x: x != 0)


def _blocks(filed: DataFrame) -> DataFrame:
    """Filed and looking vectors of every cell, dealt into blocks."""
    probes = PROBES**PARTS
    entries = filed.select("node", "copies", "vector", F.posexplode("cells").alias("at", "cell")).select(
        "*", F.floor(F.col("at") / probes).cast("int").alias("table"), (F.col("at") % probes == 0).alias("own")
    )
    sizes = entries.groupBy("cell").agg(F.count_if("own").alias("home"), F.count("*").alias("all")).where("home > 0 and `all` > 1")
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    dealt = entries.join(sizes, "cell")
    own = F.pmod(F.xxhash64("node"), parts("home")).cast("int")
    looks = F.pmod(F.xxhash64("node"), parts("all")).cast("int")
    every = lambda n: F.sequence(F.lit(0), parts(n) - 1)
    row = ["node", "copies", "vector", "table"]
    return (
        dealt.where("own").select(*row, F.lit(True).alias("filed"), "cell", own.alias("i"), F.explode(every("all")).alias("j"))
        .union(dealt.select(*row, F.lit(False), "cell", F.explode(every("home")), looks))
        .select(*row, "filed", F.xxhash64("cell", "i", "j").alias("block"))
    )


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding): vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links
    reach) and kept (whether that is its own)."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).distinct()
    classes = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    filed = stored(
        classes.mapInArrow(_file, "vector array<double>, node long, copies long, cells array<long>"), "cells"
    )
    met = stored(
        _blocks(filed).repartition("block").sortWithinPartitions("block").mapInArrow(
            _compare_blocks(cosine), "node long, links long, least long"
        ),
        "links",
    )
    members = usable.join(classes, "vector").select("vec_id", "node", "copies")
    components = connected_components(
        met.select(F.col("node").alias("a"), F.col("least").alias("b"))
        .union(members.select("vec_id", "node"))
    ).select(F.col("node").alias("linked"), "component")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    counted = members.join(links, "node", "left").groupBy(F.col("vec_id").alias("counted")).agg(
        F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counted, F.col("vec_id") == F.col("counted"), "left")
        .join(components, F.col("vec_id") == F.col("linked"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )
