"""Resample documents towards the word distribution of a target.

Runs of words are counted in hashed buckets, once over all documents and once
over the target's texts.  A bucket's gain is the log of how much likelier the
target is to draw it; a document weighs the mean gain of its runs.  Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement, each with a probability that grows with its weight.

Words are cut and hashed by built-ins that take a text at a time; a Python step
for every word would take most of the job's time.  A run's hash continues that
of the run without its last word.

Ranks come from the numbers of documents per score.  There are at most some
100,000 different scores, whatever the corpus holds, as gains and noise are
bounded logarithms in thousandths.

Edge cases: a missing text has no words, a weight of 0 and is not drawn; a row
without doc_id has no score and is not drawn; rows with one doc_id share their
noise and count one by one; an empty target weighs documents by rarity alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.batches import text_slices
from accesslens.llm.storage import stored

RUN_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
#: Words are ASCII digits and letters, and all characters beyond ASCII.  Lowers A-Z and blanks the rest.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 18


def _pieces(spaced: bytes) -> Iterator[list[bytes]]:
    """The words of a text in pieces, so that a long one needs little memory."""
    start = 0
    while start < len(spaced):
        end = spaced.find(b" ", start + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def run_hashes(text: bytes, run_words: int) -> list[np.ndarray]:
    """The hashes of a text's runs of 1, 2, ... words, each in order."""
    spaced = text.translate(_SPACED)
    hashes = [np.fromiter(map(crc32, chain.from_iterable(_pieces(spaced))), np.int64)]
    for size in range(1, run_words):
        last_words = map(b" ".__add__, islice(chain.from_iterable(_pieces(spaced)), size, None))
        hashes.append(np.fromiter(map(crc32, last_words, memoryview(hashes[-1])), np.int64))
    return hashes


def hashed_runs(texts: list[bytes], run_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, runs of words per text, and the bucket of every run, text by text."""
    found = [run_hashes(text, run_words) for text in texts]
    words = np.array([len(hashes[0]) for hashes in found], np.int64)
    runs = np.array([sum(map(len, hashes)) for hashes in found], np.int64)
    return words, runs, np.concatenate([h for hashes in found for h in hashes]) % buckets


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Runs of words per bucket over all texts of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                counts += np.bincount(hashed_runs(_texts(part), run_words, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of both smoothed distributions."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = (((t + 1) * of_corpus) / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def _noise(seed: int, doc_id: int) -> int:
    draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def scores(docs: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features (runs of words), weight and score for every
    row of ``docs`` (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids = part.column("doc_id").to_pylist()
                words, runs, bucket = hashed_runs(_texts(part), run_words, len(gains))
                owner = np.repeat(np.arange(len(ids)), runs)
                sums = np.bincount(owner, gains[bucket], minlength=len(ids)).astype(np.int64)
                weight = sums // np.maximum(runs, 1)
                drawn = [None if i is None else w + _noise(seed, i) for i, w in zip(ids, weight.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(runs), pa.array(weight), pa.array(drawn, pa.int64())],
                    ["doc_id", "n_words", "n_features", "weight", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def ranked(scored: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """``scored`` with the ``rank`` of the drawn documents: ``percent`` of those
    with at least ``min_words``, by score and then doc_id.

    A document's rank is the number of documents with higher scores plus its
    place among equal scores, so no task sorts more than one score's documents.
    """
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    per_score = scored.where(eligible).groupBy(F.col("score").alias("drawn_score")).agg(F.count("*").alias("n"))
    best_first = Window.orderBy(F.desc("drawn_score"))
    everything = Window.partitionBy()
    before = per_score.select(
        "drawn_score",
        (F.sum("n").over(best_first) - F.col("n")).alias("better"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("wanted"),
    ).where("better < wanted")
    reached = scored.join(F.broadcast(before), eligible & (F.col("score") == F.col("drawn_score")), "left")
    place = F.row_number().over(Window.partitionBy("drawn_score").orderBy("doc_id"))
    drawn = reached.where("drawn_score is not null").withColumn("rank", F.col("better") + place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = reached.where("drawn_score is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) and ranks of the drawn ones, which
    resemble the texts of ``target`` (text)."""
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    return ranked(stored(scores(docs, gains, run_words), "scores"))
