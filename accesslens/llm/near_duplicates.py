"""Near-duplicate documents by MinHash.

A document is its set of word shingles.  Its signature holds the minima of
``BANDS * ROWS`` universal hash functions over the set; documents that agree
in all rows of a band share a bucket.  Equal sets are merged first, so a group
of copies costs one member.  Links are found in two passes:

1. every set against one hub, the least member of its buckets, by signature and
   then on the full sets;
2. the buckets whose members are not all linked with one hub: their full sets
   are compared inside tasks, in blocks of bounded size, and only a spanning
   forest of the links leaves a task.

So no pairs are written, neither of a large group of copies nor of a family of
edited texts below the threshold.  The second pass loses no link, because the
members of a bucket that it leaves out are already linked through their hub.

At a similarity of 0.8, a pair shares no bucket with probability
``(1 - 0.8**ROWS)**BANDS``, about 3 in a million.

Edge cases: a missing or blank text has an empty set and is linked with
nothing; rows with one doc_id count as one document with several texts; a row
without doc_id takes no part and stays as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.batches import SMALL_SLICE_BYTES, text_slices, texts_of
from accesslens.llm.components import connected_components, smallest_reachable
from accesslens.llm.storage import stored
from accesslens.llm.words import mixed, shingles, word_hashes

BANDS, ROWS = 32, 5
SHINGLE_WORDS = 5
PERCENT = 80

#: Members and items of a bucket in one part; a block holds two parts.
BLOCK_MEMBERS, BLOCK_ITEMS = 1000, 2_000_000
#: Items, and rows of the result, that the comparison of a block handles at once.
COLUMNS, LINK_ROWS = 1024, 256

_SEEDS = np.random.default_rng(7)
_MULTIPLY = (_SEEDS.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_ADD = _SEEDS.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_BAND = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))

#: Signatures keep one byte per minimum.  A pair at the threshold agrees in
#: fewer places than this once in about 10**8 cases.
MIN_AGREEING = int(BANDS * ROWS * (PERCENT / 100) - 5.6 * (BANDS * ROWS * 0.8 * 0.2) ** 0.5)


def minima(items: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    best = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(best, (_MULTIPLY * low[at : at + 512] + _ADD).min(axis=1), out=best)
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = _BAND.copy()
    for row in signature.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _set_digest(items: np.ndarray) -> bytes:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SMALL_SLICE_BYTES):
                sets = [shingles(w, size) for w in word_hashes(texts_of(part))]
                signatures = [minima(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
                        pa.array([None if s is None else band_keys(s) for s in signatures], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature", "bands"],
                )

    return sketch


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SMALL_SLICE_BYTES):
                sets = [shingles(w, size) for w in word_hashes(texts_of(part))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_digest(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["digest", "items"],
                )

    return full


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sa", "sb")
            )
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(axis=1) >= MIN_AGREEING))


def _sets_of(wanted: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """node, digest and items (the full set) of the ``wanted`` digests."""
    texts = docs.join(classes.join(wanted, "digest").select("doc_id").distinct(), "doc_id").select("text")
    sets = texts.mapInArrow(_full_sets(size), "digest binary, items array<long>")
    return stored(
        sets.join(classes.select("digest", F.col("doc_id").alias("node")), "digest").dropDuplicates(["digest"]), "sets"
    )


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The links among candidate ``pairs`` (a, b) of set digests, as pairs of
    node ids."""
    side = lambda x: classes.select(F.col("digest").alias(x), F.col("signature").alias(f"s{x}"))
    near = stored(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_agreeing, "a binary, b binary"), "candidates"
    )
    side = lambda x: sets.select(F.col("digest").alias(x), F.col("node").alias(f"n{x}"), F.col("items").alias(f"i{x}"))
    shared = F.size(F.array_intersect("ia", "ib"))
    return (
        near.join(side("a"), "a").join(side("b"), "b")
        .where(100 * shared >= PERCENT * (F.size("ia") + F.size("ib") - shared))
        .select(F.col("na").alias("a"), F.col("nb").alias("b"))
    )


def _open_members(buckets: DataFrame, hub_links: DataFrame) -> DataFrame:
    """key and digest of the members of buckets that are not all linked with
    one hub; ``hub_links`` has at most one link (a, b) for each node a.

    Similar texts share many bands, so buckets often have the same members.  Of
    these, one is kept; two 64-bit sums over the members tell them apart.
    """
    labelled = buckets.join(hub_links, F.col("doc_id") == F.col("a"), "left").select(
        "key", "digest", F.coalesce("b", "doc_id").alias("linked")
    )
    total = lambda *hashed: F.sum(F.xxhash64(*hashed).cast("decimal(38,0)"))
    spans = labelled.groupBy("key").agg(
        F.min("linked").alias("least"),
        F.max("linked").alias("most"),
        total("digest").alias("one"),
        total(F.lit(1), "digest").alias("two"),
    )
    different = spans.where("least < most").groupBy("one", "two").agg(F.min("key").alias("key"))
    return labelled.join(different, "key").select("key", "digest")


def _in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """node, items and block: any two members of a bucket meet in a block.

    A bucket is dealt into parts by hash, and every two parts make a block.  The
    number of parts bounds both the members and the items of a block.
    """
    sized = members.join(sets.select("digest", F.size("items").alias("n")), "digest")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n") / BLOCK_ITEMS)).cast("int")
    own = F.pmod(F.xxhash64("digest", "key"), F.col("parts")).cast("int")
    dealt = members.join(sized.groupBy("key").agg(parts.alias("parts")), "key")
    return (
        dealt.select("key", "digest", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("digest", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
        .join(sets.select("digest", "node", "items"), "digest")
        .select("node", "items", "block")
    )


def _shared_items(row: np.ndarray, items: np.ndarray, rows: int) -> np.ndarray:
    """How many items each two of ``rows`` sets have in common."""
    order = np.argsort(items)
    row, items = row[order], items[order]
    starts = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1])))
    seen = np.diff(starts, append=len(items))
    row, seen = row[np.repeat(seen > 1, seen)], seen[seen > 1]
    ends = np.concatenate(([0], np.cumsum(seen)))
    shared = np.zeros((rows, rows), np.float32)
    for first in range(0, len(seen), COLUMNS):
        own = seen[first : first + COLUMNS]
        has = np.zeros((rows, COLUMNS), np.float32)
        has[row[ends[first] : ends[first + len(own)]], np.repeat(np.arange(len(own)), own)] = 1
        shared += has @ has.T
    return shared


def _links_in_block(nodes: np.ndarray, sets: pa.ListArray) -> pa.RecordBatch:
    """Links (a, b) that join all linked ``nodes``, at most one for each.

    A family of copies links every two of its members, so links are reduced to
    a forest for some rows at a time.
    """
    sizes = np.diff(np.asarray(sets.offsets)).astype(np.int64)
    places = np.arange(len(nodes), dtype=np.int32)
    shared = _shared_items(np.repeat(places, sizes), np.asarray(sets.flatten()), len(nodes))
    forests = []
    for first in range(0, len(nodes), LINK_ROWS):
        both = shared[first : first + LINK_ROWS].astype(np.int64)
        a, b = np.nonzero(100 * both >= PERCENT * (sizes[first : first + LINK_ROWS, None] + sizes - both))
        least = smallest_reachable(a + first, b, places)
        forests.append((np.flatnonzero(least < places), least[least < places]))
    least = smallest_reachable(*np.concatenate(forests, axis=1), nodes)
    joined = least < nodes
    return pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(least[joined])], ["a", "b"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def links() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        return _links_in_block(np.asarray(rows["node"]), rows["items"].chunk(0))

    for batch in batches:
        block = np.asarray(batch.column("block"))
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and held[0].column("block")[0].as_py() != block[start]:
                yield links()
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield links()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (whether that
    is its own)."""
    docs = docs.select("doc_id", "text")
    sketches = stored(
        docs.mapInArrow(
            _sketches(shingle_words),
            "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>",
        ),
        "sketches",
    )
    sets = sketches.where("digest is not null and doc_id is not null")
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    classes = sets.join(first, ["digest", "doc_id"], "left_semi")
    members = classes.select("doc_id", "digest", F.explode("bands").alias("key"))
    hubs = members.groupBy("key").agg(F.min("digest").alias("hub"), F.max("digest").alias("last")).where("hub < last")
    buckets = stored(members.join(hubs, "key").drop("last"), "buckets")

    to_hub = buckets.groupBy(F.col("digest").alias("a")).agg(F.min("hub").alias("b")).where("a <> b")
    copies = sets.select("digest", F.col("doc_id").alias("a")).join(
        first.withColumnRenamed("doc_id", "b"), "digest"
    ).select("a", "b")
    # Every set in a bucket is compared in one pass or the other, so the texts are read once for both.
    full_sets = _sets_of(buckets.select("digest").distinct(), classes, docs, shingle_words)
    hub_links = stored(_linked(to_hub, classes, full_sets), "hub-links")
    members = stored(_open_members(buckets, hub_links), "open")
    blocks = _in_blocks(members, full_sets)
    rest = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare_blocks, "a long, b long")
    components = connected_components(copies.where("a <> b").union(hub_links).union(rest))
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one
    with the smallest doc_id, and one row of it."""
    gone = near_duplicates(docs, shingle_words).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    left = docs.select(F.struct("*").alias("row"), "doc_id").join(gone, F.col("doc_id") == F.col("gone"), "left_anti")
    repeated = stored(
        docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("repeated")).count().where("count > 1"), "repeated"
    )
    marked = left.join(repeated, F.col("doc_id") == F.col("repeated"), "left")
    once = marked.where("repeated is not null").groupBy("repeated").agg(F.first("row").alias("row"))
    return marked.where("repeated is null").select("row.*").unionByName(once.select("row.*"))
