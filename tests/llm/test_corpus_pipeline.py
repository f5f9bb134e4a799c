"""All stages of the corpus pipeline on small made-up documents, odd ones included."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, trusted_id string"
WORDS = (
    "river stone garden winter letter market bridge teacher morning window silver forest island paper music "
    "doctor summer village engine painter harbor captain kitchen mountain"
).split()
ADDRESS = "someone@mail.example"  # made up for the test


def _write(spark, folder, docs, trusted):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(k, 1) for k in trusted], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")


def _prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def test_decisions_of_every_stage_take_effect(spark, run_dir):
    texts = [f"{_prose(k)} write to {ADDRESS} today" for k in range(40)]
    docs = [(k, t, "web" if k % 3 else "books", "en", "x") for k, t in enumerate(texts)]
    docs += [(100 + k, texts[0], "web", "en", None) for k in range(5)]  # copies of document 0
    docs += [(200, "too short", "web", "en", None), (201, "", "web", "en", None), (202, None, None, None, None)]
    _write(spark, run_dir, docs, range(40))
    out = corpus_pipeline.run(spark, run_dir)
    rows = out.select("doc_id", "decoded").collect()
    ids = {r.doc_id for r in rows}
    assert not ids & {200, 201, 202}, "rejected by the quality rules"
    assert len(ids & {0, *range(100, 105)}) <= 1, "one document of a group of copies"
    assert len(ids) > 20
    assert not any(ADDRESS in r.decoded for r in rows)
    sources = {d[0]: d[2] for d in docs}
    assert {sources[i] for i in ids} == {"web", "books"}
    assert len(rows) > len(ids), "mixing repeats documents"


def test_stages_keep_the_columns_of_documents(spark, run_dir):
    _write(spark, run_dir, [], [])
    docs = corpus_pipeline.read_corpus(spark, run_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, run_dir)
        assert left.columns == docs.columns and left.count() == 0
    assert corpus_pipeline.run(spark, run_dir).count() == 0
