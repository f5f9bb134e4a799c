"""Token counts from a cache of content digests.

A count depends only on a text and a tokenizer, so it is stored under the
digests of both.  Texts whose digest is not yet in the cache are reduced to
one copy each, encoded and appended; all documents then look their count up.

Edge cases: a missing text counts as empty; equal texts share one entry; an
append that is repeated after a failure leaves equal entries, which are merged
on reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.batches import text_slices, texts_of
from accesslens.session import scratch_path

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str):
    if kind == "model":
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in encoder.encode(texts, num_threads=1)]
    import tokenizers

    encoder = tokenizers.Tokenizer.from_str(model.decode())
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: [len(x.ids) for x in encoder.encode_batch(texts, add_special_tokens=False)]


def _counts(model: bytes, kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, kind)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array(counter(texts_of(part)), pa.int64())], ["digest", "n_tokens"]
                )

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every row of ``docs`` (doc_id, text).

    ``tokenizer_path`` names a sentencepiece ``.model`` or a tokenizers
    ``.json`` file, read where the job starts.  ``cache_path`` is a folder
    that runs share; without one the cache serves this run only.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    cache_path = cache_path or scratch_path(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cache() -> DataFrame:
        entries = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return entries.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    misses = keyed.select("digest", "text").join(cache(), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(_counts(model, tokenizer_path.rpartition(".")[2]), "digest binary, n_tokens long").select(
        F.lit(version).alias("tokenizer"), "digest", "n_tokens"
    ).write.mode("append").parquet(cache_path)
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(cache(), "digest").select("doc_id", "n_bytes", "n_tokens")
