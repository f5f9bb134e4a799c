"""Remove passages that repeat anywhere in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that starts at two or
more places.  Sorting every suffix of a large corpus is out of reach, so only
suffixes that can have a partner are sorted:

1. Each start belongs to the least hashed gram of ``GRAM`` bytes in its string.
   Equal strings have equal least grams, so runs of starts with one gram
   ("pieces") only need comparing under the same gram.
2. Pieces whose gram occurs once drop out, and equal pieces count as one.
3. The text of what is left is range-partitioned by gram at sampled splitters.
   Each bucket sorts its suffixes by multikey quicksort, eight bytes at a time;
   suffixes that stay together for ``LENGTH`` bytes repeat.

A gram with more than ``MAX_KINDS`` different pieces would overload its bucket;
its strings are compared across buckets, by digest.

Edge cases: a missing text is empty; texts under ``LENGTH`` bytes keep
everything; equal texts repeat each other; matches never cross documents.  What
is left of a text may cut a character in two, so it is returned as bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.batches import text_slices
from accesslens.llm.storage import stored
from accesslens.llm.words import prefix_sums, run_hashes

LENGTH = 200
GRAM = 32
#: Starts that one occurrence of a gram can cover.
REACH = LENGTH - GRAM + 1
MAX_KINDS = 20_000
SORT_BYTES = 4 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window, from running minima of whole blocks."""
    blocks = np.full((-(-len(values) // width) + 1, width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def pieces_of(text: bytes) -> tuple[np.ndarray, ...]:
    """Gram, content hash, first start and number of starts of each piece, and
    whether its gram occurs again inside of it."""
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    at = np.arange(len(text) - GRAM + 1)
    grams = run_hashes(sums, at, at + GRAM)
    least = _sliding_least(grams, REACH)
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.concatenate((start, [len(least)])))
    same = lambda first: np.lib.stride_tricks.sliding_window_view(grams, REACH)[first] == least[start][:, None]
    earliest = start + same(start).argmax(axis=1)
    latest = start + count + REACH - 2 - same(start + count - 1)[:, ::-1].argmax(axis=1)
    return least[start], run_hashes(sums, start, start + count + LENGTH - 1), start, count, earliest < latest


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            keys, found = [], []
            for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                if len(raw := text.encode()) >= LENGTH:
                    found.append(pieces_of(raw))
                    keys += [key] * len(found[-1][0])
            if found:
                gram, content, start, count, again = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), pa.array(keys, pa.binary()),
                     pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(again)],
                    ["gram", "content", "key", "start", "n", "again"],
                )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        for part in text_slices(batch):
            rows = [
                {**piece, "key": key, "piece": raw[piece["start"] : piece["start"] + piece["n"] + LENGTH - 1]}
                for key, text, wanted in zip(*(part.column(c).to_pylist() for c in ("key", "text", "wanted")))
                for raw in [text.encode()]
                for piece in wanted
            ]
            yield pa.RecordBatch.from_pylist(rows, _PIECE)


_PIECE = pa.schema(
    [("gram", pa.int64()), ("key", pa.binary()), ("start", pa.int32()), ("n", pa.int32()), ("copies", pa.int64()),
     ("kinds", pa.int64()), ("piece", pa.binary())]
)
_PIECE_DDL = "gram long, key binary, start int, n int, copies long, kinds long, piece binary"
_RUN_DDL = "key binary, start int, end int"


def repeated_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` whose next ``LENGTH`` bytes follow another one too.

    Multikey quicksort on words of eight bytes: a group whose members agree on
    the next word goes deeper as it is, others are sorted and split, and a
    suffix alone in its group is done.
    """
    padded = np.concatenate((raw, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(raw), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(raw)]
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, LENGTH, 8):
        word = words[starts + depth]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        opening = np.flatnonzero(first)[np.cumsum(first) - 1]
        differs = np.zeros(len(starts), bool)
        differs[opening[word != word[opening]]] = True
        if len(moved := np.flatnonzero(differs[opening])):
            order = moved[np.lexsort((word[moved], group[moved]))]
            starts[moved], word[moved] = starts[order], word[order]
            first[1:] |= word[1:] != word[:-1]
        group = np.cumsum(first)
        together = np.bincount(group)[group] > 1
        starts, group = starts[together], group[together]
        if not len(starts):
            break
    return starts


def _runs(pieces: list[dict], repeated: np.ndarray, offsets: np.ndarray) -> Iterator[dict]:
    """Repeated starts as runs of bytes in their documents."""
    repeated = np.sort(repeated)
    if not len(repeated):
        return
    owner = np.searchsorted(offsets, repeated, "right") - 1
    breaks = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(owner) != 0)) + 1
    for first, last in zip([0, *breaks.tolist()], [*(breaks - 1).tolist(), len(repeated) - 1]):
        piece, base = pieces[owner[first]], offsets[owner[first]]
        if piece["copies"] == 1:
            at = piece["start"] - int(base)
            yield {"key": piece["key"], "start": at + int(repeated[first]), "end": at + int(repeated[last]) + LENGTH}


_RUN = pa.schema([("key", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pieces of a bucket, sorted by gram, some grams at a time."""

    def compared(pieces: list[dict]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *(len(p["piece"]) for p in pieces)])
        starts = np.concatenate([np.arange(o, o + p["n"]) for o, p in zip(offsets, pieces)])
        raw = np.frombuffer(b"".join(p["piece"] for p in pieces), np.uint8)
        return pa.RecordBatch.from_pylist(list(_runs(pieces, repeated_starts(raw, starts), offsets[:-1])), _RUN)

    held, size = [], 0
    for batch in batches:
        for piece in batch.to_pylist():
            if size > SORT_BYTES and piece["gram"] != held[-1]["gram"]:
                yield compared(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece["piece"])
    if held:
        yield compared(held)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of every piece by its digest."""
    schema = pa.schema([("digest", pa.binary()), *_RUN, ("copies", pa.int64())])
    for batch in batches:
        for piece in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                [
                    {"digest": hashlib.blake2b(piece["piece"][k : k + LENGTH], digest_size=16).digest(), "key": piece["key"],
                     "start": piece["start"] + k, "end": piece["start"] + k + LENGTH, "copies": piece["copies"]}
                    for k in range(piece["n"])
                ],
                schema,
            )


def repeated_runs(texts: DataFrame, max_kinds: int = MAX_KINDS) -> DataFrame:
    """Runs of repeated bytes (key, start, end) in ``texts`` (key, text), where
    equal texts have equal keys.  Runs may overlap."""
    pieces = texts.mapInArrow(_pieces, "gram long, content long, key binary, start int, n int, again boolean")
    places = pieces.groupBy("gram").agg((F.count("*") + F.max("again").cast("int")).alias("places"))
    shared = stored(pieces.join(places.where("places > 1").select("gram"), "gram"), "pieces")
    classes = stored(
        shared.groupBy("gram", "content").agg(
            F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("key", "start", "n")).alias("place")
        ),
        "classes",
    )
    grams = classes.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("again").alias("inside"))
    unsettled = classes.join(grams.where("kinds > 1 or inside"), "gram")
    wanted = unsettled.groupBy("place.key").agg(
        F.collect_list(F.struct("gram", "place.start", "place.n", "copies", "kinds")).alias("wanted")
    )
    cut = stored(texts.dropDuplicates(["key"]).join(wanted, "key").mapInArrow(_cut_out, _PIECE_DDL), "cut")
    buckets = cut.where(F.col("kinds") <= max_kinds).repartitionByRange("gram").sortWithinPartitions("gram")
    spread = cut.where(F.col("kinds") > max_kinds).mapInArrow(_digests, f"digest binary, {_RUN_DDL}, copies long")
    twice = spread.groupBy("digest").count().where("count > 1").select("digest")
    return (
        shared.join(classes.where("copies > 1").select("gram", "content"), ["gram", "content"])
        .select("key", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
        .union(buckets.mapInArrow(_sort_bucket, _RUN_DDL))
        .union(spread.join(twice, "digest").where("copies = 1").select("key", "start", "end"))
        .distinct()
    )


def merged(runs: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching runs as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            sizes, removed, kept = [], [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                raw, gone = text.encode(), merged(runs or [])
                edges = [0, *(e for run in gone for e in run), len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )


def remove_repeated_passages(docs: DataFrame, max_kinds: int = MAX_KINDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_bytes, removed (runs
    of bytes) and kept (the bytes that are left)."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    runs = repeated_runs(keyed.select("key", "text"), max_kinds).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return keyed.join(stored(runs, "runs"), "key", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
