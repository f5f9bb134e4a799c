"""Quality rules and a target-likelihood filter for documents.

Counting rules catch short and repetitive texts.  A document that passes them
is scored by hashed one- and two-word sequences: the mean log-likelihood ratio
between a multinomial fitted to trusted documents and one fitted to the whole
corpus.  Every document with a ratio at or above the threshold is kept.

Every trusted document takes part in the fit and in the threshold.  They are
dealt into ``FOLDS`` parts, and each part is also scored by a fit without it.
These ratios are those of clean documents that nobody has labelled, so the
threshold is the ratio that all but ``LOST_PERCENT`` of them reach.  The number of hash buckets
grows with small trusted texts, as too many buckets leave most of them without
evidence.  From ``MAX_BUCKETS`` on it stays, and so do the counts that a task
sends: one row per bucket, whatever the corpus holds.

All work on documents is DataFrame expressions.

Edge cases: a missing or blank text has no words and fails the base rules.
With trusted documents in fewer than two parts only the base rules decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.storage import stored

SMOOTHING = 1.0
#: Words of prior evidence for a ratio of 0, so that short texts are not judged on a few words.
PRIOR_WORDS = 50
MAX_BUCKETS = 1 << 16
#: Parts of the trusted documents, each scored by a fit to the others.
FOLDS = 5
LOST_PERCENT = 1
#: The threshold is a multiple of 1 / RATIO_STEPS.
RATIO_STEPS = 10_000
#: Hash values of doc_id that the bitmap of trusted documents tells apart.
MARKS = 1 << 26

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: An even number of words, as windows are hashed by pairs.
WINDOW = 8

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _repeated_words(windows: Column, size: int = WINDOW) -> Column:
    """Words covered by windows whose hash occurs twice or more.

    Sorting (hash, start) puts equal windows side by side; the repeated
    starts, sorted again, each cover up to ``size`` words not yet covered.
    ``transform(array(x), ...)[0]`` binds ``x`` once for the inner lambdas.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(p, k)["h"] == x["h"], F.lit(False))
        return F.filter(p, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(s: Column) -> Column:
        gaps = F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    starts = F.transform(F.array(pairs), lambda p: F.array_sort(F.transform(repeated(p), lambda x: x["i"])))
    return F.transform(starts, covered)[0]


def with_word_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words``, their hashes ``codes`` and the hashes
    ``pairs`` of every word with the next one."""
    return (
        docs.withColumn("words", _words(F.col("text")))
        .withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("pairs", F.transform("codes", lambda h, i: F.xxhash64(h, F.get("codes", i + 1))))
    )


def _bucket(code: Column, buckets: int) -> Column:
    return code.bitwiseAND(F.lit(buckets - 1)).cast("int")


def bucket_count(trusted_bytes: int) -> int:
    """A power of two that grows as distinct word sequences do, slower than the text."""
    return min(MAX_BUCKETS, 1 << round(float(np.log2(max(1.0, 2 * trusted_bytes ** (2 / 3))))))


def with_fold(docs: DataFrame, trusted_ids: DataFrame, marks: int = MARKS) -> DataFrame:
    """``docs`` (doc_id and text) with the ``fold`` of every trusted document, missing for others.

    A bitmap of hashed ids is broadcast, whose size does not grow with their
    number.  The few other documents that share a hash are found beforehand
    from the ids alone, so no text is shuffled to look up its label.
    """
    ids = trusted_ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).where("doc_id is not null").distinct()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(marks))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = F.broadcast(ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col("doc_id").isNotNull() & (F.getbit(byte, (bit % 8).cast("int")) == 1)

    found = docs.select("doc_id").join(bitmap, part == F.col("part")).where(marked).select("doc_id")
    others = stored(found.join(ids, "doc_id", "left_anti").distinct().withColumnRenamed("doc_id", "other_id"), "other-ids")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    return (
        docs.join(bitmap, part == F.col("part"), "left")
        .join(others, F.col("doc_id") == F.col("other_id"), "left")
        .select("doc_id", "text", F.when(marked & F.col("other_id").isNull(), fold).alias("fold"))
    )


def bucket_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each hash bucket, trusted documents to all.

    ``docs`` has text and fold.  Row k comes from the trusted documents outside
    fold k, the last row from all of them; without any, a row is 0.  At most
    ``FOLDS + 1`` counts per bucket reach the driver.
    """
    size = docs.where("fold is not null").agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = bucket_count(size or 0)
    start = F.coalesce("fold", F.lit(FOLDS)) * buckets
    grams = with_word_hashes(docs.select("text", start.alias("start"))).select(
        "start", F.explode(F.transform(F.concat("codes", "pairs"), lambda code: _bucket(code, buckets))).alias("bucket")
    )
    found = grams.groupBy((F.col("start") + F.col("bucket")).alias("place")).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros((FOLDS + 1) * buckets)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    folds = counts.reshape(FOLDS + 1, buckets)
    every = folds.sum(axis=0)
    folds[FOLDS] = 0
    fitted = folds.sum(axis=0) - folds

    def likelihood(counts: np.ndarray) -> np.ndarray:
        return np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(axis=-1, keepdims=True))

    known = fitted.any(axis=1, keepdims=True)
    return np.where(known, likelihood(fitted) - likelihood(every), 0).astype(np.float32)


def clean_threshold(trusted: DataFrame, ratios: np.ndarray) -> float | None:
    """The ratio that all but ``LOST_PERCENT`` of the trusted documents reach
    that pass the base rules, each scored without its own fold.

    Ratios are counted by steps, so no task and not the driver holds one per document.
    Failed documents count under a missing step: a filter would compute the scores once more for every use.
    """
    known = [k for k in range(FOLDS) if ratios[k].any()]
    scored = _scored(trusted.where(F.col("fold").isin(known)), ratios[:FOLDS], F.col("row.fold"))
    step = F.when(~F.col("base_failed"), F.floor(F.col("ratio") * RATIO_STEPS)).alias("step")
    steps = scored.select(step).groupBy("step").count().toArrow().drop_null().sort_by("step")
    if not steps.num_rows:
        return None
    reached = np.cumsum(steps["count"].to_numpy())
    return steps["step"][int(np.searchsorted(reached, reached[-1] * LOST_PERCENT / 100))].as_py() / RATIO_STEPS


def _with_evidence(docs: DataFrame, ratios: np.ndarray, fit: Column | None = None) -> DataFrame:
    """``docs`` with ``evidence``, the sum of the ratios of a text's one- and two-word sequences.

    ``ratios`` has one row per fit, and ``fit`` is the row for a document (the first if missing).

    As the value of a subquery the ratios are one compact array in every task.
    They are used once, so Catalyst puts the subquery in the place of the
    column, and no row carries a copy.
    """
    table = pa.table({"ratios": pa.array([ratios.ravel()], pa.list_(pa.float32()))})

    buckets = ratios.shape[1]

    def place(code: Column) -> Column:
        return _bucket(code, buckets) if fit is None else fit * buckets + _bucket(code, buckets)

    def total(r: Column) -> Column:
        added = lambda so_far, code: so_far + F.get(r, place(code))
        return F.aggregate("pairs", F.aggregate("codes", F.lit(0.0), added), added)

    held = docs.withColumn("ratios", docs.sparkSession.createDataFrame(table).scalar())
    return held.withColumn("evidence", F.transform(F.array("ratios"), total)[0]).drop("ratios")


def assess(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Counts, ratio and verdict for every row of ``docs``.

    ``trusted_ids`` has the doc_id of each trusted document.  Returns ``row``
    (the input row as one struct), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ratio and kept.
    """
    texts = with_fold(docs.select("doc_id", "text"), trusted_ids)
    ratios = bucket_ratios(texts)
    threshold = clean_threshold(texts.where("fold is not null").select("text", "fold"), ratios)
    passed = F.lit(True) if threshold is None else F.col("ratio") >= threshold
    return _scored(docs, ratios[FOLDS:]).withColumn("kept", ~F.col("base_failed") & passed)


def _scored(docs: DataFrame, ratios: np.ndarray, fit: Column | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row`` with its counts and ratio."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        with_word_hashes(docs.select(F.struct("*").alias("row"), "text"))
        .withColumn("lines", F.transform(lines, lambda x: F.xxhash64(x)))
        .select(
            "row",
            "codes",
            "pairs",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    window = lambda pair, i: F.xxhash64(pair, *[F.get("pairs", i + k) for k in range(2, WINDOW, 2)])
    starts = F.slice("pairs", F.lit(1), F.greatest(F.size("pairs") - (WINDOW - 1), F.lit(0)))
    scored = _with_evidence(counted.withColumn("windows", F.transform(starts, window)), ratios, fit)
    repeats = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))
    ).otherwise(F.lit(0).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        scored.withColumn("n_repeat_words", repeats)
        .withColumn("base_failed", failed)
        .withColumn("ratio", F.col("evidence") / (2 * F.col("n_words") + 2 * PRIOR_WORDS))
        .drop("codes", "pairs", "windows", "evidence")
    )


def keep_good(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    The row number keeps the filter above the scores.  Catalyst would otherwise
    copy their whole computation into the filter, once for every use.
    """
    assessed = assess(docs, trusted_ids).withColumn("number", F.monotonically_increasing_id())
    return assessed.where("kept and number >= 0").select("row.*")
