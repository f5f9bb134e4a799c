"""The corpus operators applied to stored tables, one job each.

Every job is a function of ``(spark, tables_dir)`` over whole tables.  Jobs
that need a tokenizer read its file from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    bpe,
    embeddings,
    fill_in_middle,
    language,
    main_text,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    pieces,
    quality,
    resampling,
    token_counts,
)
from accesslens.llm.storage import read_corpus

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return read_corpus(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies for every document, by shingles of two words."""
    return near_duplicates.near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle_words=2)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = main_text.extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_corpus(spark, tables_dir, "documents"))
    kinds = F.transform("rule_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list("rule_spans"), 256).alias("base_sha256"), _span_list("spans").alias("spans")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from learning."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(language.fold(F.col("doc_id")) == 0, F.lit(False))
    models = language.learn_languages(docs.where(language.fold(F.col("doc_id")) != 0))
    return language.identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mixture_counts(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, likelihood ratio and verdict for every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.assess(docs, trusted_documents(spark, tables_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def _digests(coded: DataFrame, *more: str) -> DataFrame:
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    return _digests(bpe.encode_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER)))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with a SentencePiece model and an end id."""
    return _digests(pieces.encode_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file(PIECE_TOKENIZER)), "agreed")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text."""
    return fill_in_middle.fill_in_middle(read_corpus(spark, tables_dir, "documents")).drop("output")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents and ranks of a tenth, drawn to resemble the
    benchmark's texts."""
    return resampling.resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of near copies for every embedding."""
    return embeddings.near_duplicate_vectors(read_corpus(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    left = passages.remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read_corpus(spark, tables_dir, "documents"), tokenizer_file(PIECE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
