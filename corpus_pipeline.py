"""Prepare a training corpus: one pass of filters and rewrites over documents.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns a table; every table is written and read again before the next
step, so a failure never reaches further back than one stage.  All stages but
the last return the columns of ``documents``:

1. quality rules: rejected documents go
2. near duplicates: one document of each group stays
3. personal data: replaced by its kind in the texts
4. mixing: documents repeat so that sources reach their target weights
5. tokens: token ids and decoded text of every document
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import bpe, mixing, near_duplicates, personal_data, quality
from accesslens.llm.jobs import WORD_TOKENIZER, tokenizer_file, trusted_documents
from accesslens.llm.storage import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, trusted_documents(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
