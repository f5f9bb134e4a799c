"""Document operators against brute force on small made-up rows, odd ones included."""

import hashlib
import os
import sys
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accesslens.llm import bpe, language, mixing, near_duplicates, passages, personal_data, quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, kept string, target string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    base, shared = _words(rng, 120), _words(rng, 60)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, base, " ".join(near), base.upper(), _words(rng, 90) + "\n" + shared, shared + " " + _words(rng, 70),
        None, "", " \n\t", "one", "é" * 300, "ab " * 400, _words(rng, 5000), "same line here\n" * 40,
    ]
    out = [(k, t, "xx", None if k % 5 == 0 else f"s{k % 3}", "a", "b") for k, t in enumerate(texts)]
    return [*out, out[4], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_pairwise_comparison(docs, rows):
    sets = [(r[0], _shingles(r[1], 2)) for r in rows if r[0] is not None]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, 2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == component
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_a_full_block_of_near_copies_takes_little_memory():
    # Made-up sets: two full parts of a bucket, where every member is linked with every other.
    members, size = 2 * near_duplicates.BLOCK_MEMBERS, 200
    items = np.tile(np.arange(size), (members, 1))
    items[:, 0] = size + np.arange(members)
    sets = pa.ListArray.from_arrays(pa.array(np.arange(0, items.size + 1, size), pa.int32()), pa.array(items.ravel()))
    tracemalloc.start()
    found = near_duplicates._links_in_block(np.arange(members)[::-1] + 5, sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["a"].to_pylist()) == list(range(6, members + 5)) and set(found["b"].to_pylist()) == {5}
    assert peak < 80 * 2**20


def test_the_encoder_forgets_words_before_they_take_much_memory():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = bpe.ChunkEncoder(file.read())
    most = 0
    for at in range(0, 500_000, 20_000):
        text = " ".join(f"w{k}" for k in range(at, at + 20_000))  # made up: every word is new
        assert encoder.run([text])[1].to_pylist() == encoder._decode(encoder._encode([text]))
        most = max(most, sys.getsizeof(encoder.pieces) + sum(map(sys.getsizeof, encoder.pieces)))
    assert most < 32 * 2**20


def test_new_words_are_encoded_as_lines_and_frequent_ones_once(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_PIECES", 2000)
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = bpe.ChunkEncoder(file.read())
    encode, encoded = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts, *size: encoded.extend(texts) or encode(texts, *size))
    for at in range(0, 10_000, 1000):
        text = " ".join(f"frequent w{k}" for k in range(at, at + 1000))  # made up: every second word is new
        assert encoder.run([text])[0].to_pylist() == encode([text])
    assert len(encoded) < 1000
    assert sum(text.split().count("frequent") for text in encoded if bpe.MARK in text) == 1


def test_words_with_odd_characters_equal_the_library():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = bpe.ChunkEncoder(file.read())
    # Made up: the mark itself, special strings, combining and control characters, white space that is no space.
    odd = ["\x01", "a\x01b", "\x01 \x01", "<|endoftext|>", "x<|startoftext|>y", "\u0301e e\u0301", "İΑΣ ΑΣ.", "\t", "\u00a0 \u2003", "\x00\x02", "''s don't", "12%%%"]
    for texts in ([t] for t in [*odd, " plain ".join(odd)]):
        ids, decoded = encoder.run(texts)
        assert ids.to_pylist() == encoder._encode(texts)
        assert decoded.to_pylist() == encoder._decode(ids.to_pylist())


@pytest.mark.parametrize("members", [1000, 7])
def test_a_family_of_edited_texts_is_compared_without_pairs(spark, monkeypatch, members):
    # Made-up texts: edits of one text, mostly too far from each other to be linked, beside a chain of links.
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    rng = Random(8)
    base = _words(rng, 150).split()
    texts = []
    for k in range(60):
        edited = [w if rng.random() > (0.03, 0.08, 0.12)[k % 3] else f"new{rng.random()}" for w in base]
        texts.append(" ".join(edited))
    for step in range(12):
        texts.append(" ".join([f"later{k}" if k < 7 * step else w for k, w in enumerate(base)]))
    rows = [(100 - k, t) for k, t in enumerate(texts)]
    sets = {i: _shingles(t, 2) for i, t in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = min(component[a], component[b])
    assert 5 < len(set(component.values())) < 60
    written = []
    stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == component
    assert max(df.count() for df in written) <= near_duplicates.BANDS * len(rows)


def test_near_duplicates_read_each_text_once_for_its_full_set(docs, monkeypatch):
    written = []
    stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: written.append((name, stored(df, name))) or written[-1][1])
    near_duplicates.near_duplicates(docs.union(docs), 2).count()
    sets = [df for name, df in written if name == "sets"]
    assert len(sets) == 1 and 0 < sets[0].count() == sets[0].select("digest").distinct().count()


def test_buckets_with_the_same_members_are_compared_once(spark):
    # Made-up buckets: 1 and 2 are equal, 3 has one member less, 4 is linked with one hub.
    members = {1: "abc", 2: "cba", 3: "ab", 4: "de"}
    nodes = {x: n for n, x in enumerate("abcde")}
    buckets = [(key, x.encode(), nodes[x]) for key, found in members.items() for x in found]
    hub_links = spark.createDataFrame([(nodes["e"], nodes["d"])], "a long, b long")
    left = near_duplicates._open_members(spark.createDataFrame(buckets, "key long, digest binary, doc_id long"), hub_links)
    assert sorted((r.key, bytes(r.digest)) for r in left.collect()) == [(1, b"a"), (1, b"b"), (1, b"c"), (3, b"a"), (3, b"b")]


def test_dropping_near_duplicates_keeps_columns_and_one_row_each(docs):
    left = near_duplicates.drop_near_duplicates(docs, 2)
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[0] == 1 and not {1, 2, 3} & set(ids) and set(ids.values()) == {1}


@pytest.mark.parametrize("max_kinds", [20_000, 1])
def test_repeated_passages_match_every_substring(docs, rows, max_kinds):
    raw = [(r[1] or "").encode() for r in rows]
    seen = Counter(b[k : k + 200] for b in raw for k in range(len(b) - 199))

    def left(b):
        gone = set()
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        return bytes(x for k, x in enumerate(b) if k not in gone)

    found = passages.remove_repeated_passages(docs, max_kinds).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter((r[0], left(b)) for r, b in zip(rows, raw))


def test_quality_counts_match_plain_loops(docs, rows):
    found = quality.assess(docs, docs.where("doc_id = 12").select("doc_id")).collect()
    counts = {(r.row.doc_id, r.row.text): (r.n_words, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found}
    for row in rows:
        words = (row[1] or "").encode().split()
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (row[1] or "").split("\n") if x.strip(" \t")]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert counts[row[0], row[1]] == (len(words), len(lines) - len(set(lines)), len(covered), failed)
    kept = quality.keep_good(docs, docs.where("false").select("doc_id"))
    assert kept.columns == docs.columns and kept.count() == sum(not r.base_failed for r in found)


@pytest.mark.parametrize("size", [150, 1500])
def test_quality_keeps_clean_documents_that_nobody_labelled(spark, size):
    rng = Random(5)
    words = {x: [_words(rng, 2).replace(" ", x) for _ in range(1500)] for x in "xyz"}
    weights = [1 / (k + 5) for k in range(1500)]

    def text(good):  # made-up prose and made-up junk share a third of their words
        return " ".join(rng.choices(words["x"] + words["y" if good else "z"], [*(w / 2 for w in weights), *weights], k=200))

    docs = spark.createDataFrame([(k, text(k % 5 > 0)) for k in range(size)], "doc_id long, text string")
    found = quality.assess(docs, docs.where("doc_id % 5 in (1, 2)").select("doc_id")).select("row.doc_id", "kept").collect()
    kept = Counter(r.doc_id % 5 for r in found if r.kept)
    assert kept[3] + kept[4] >= 0.85 * size * 2 / 5 and kept[0] <= 0.05 * size / 5


@pytest.mark.parametrize("marks", [quality.MARKS, 64])
def test_quality_learns_from_every_trusted_document(spark, marks):
    # made-up texts, with a missing id and repeated labels of another type
    rows = [(k if k else None, f"word{k}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = docs.where("doc_id < 200").select(F.col("doc_id").cast("int"))
    folds = {r.text: r.fold for r in quality.with_fold(docs, ids.union(ids), marks).collect()}
    assert {x for x in folds if folds[x] is not None} == {f"word{k}" for k in range(1, 200)}
    assert len(folds) == 300 and set(folds.values()) == {None, *range(quality.FOLDS)}


def test_quality_threshold_counts_every_trusted_document(spark):
    # made-up texts that pass the base rules; the last ones share no word with the others
    texts = [" ".join(f"{'a' if k < 990 else 'b'}{(k * 7 + j * j) % 97}" for j in range(30)) for k in range(1000)]
    trusted = spark.createDataFrame([(x, k % quality.FOLDS) for k, x in enumerate(texts)], "text string, fold int")
    ratios = quality.bucket_ratios(trusted)
    scored = quality._scored(trusted, ratios[: quality.FOLDS], F.col("row.fold")).select("base_failed", "ratio")
    found = sorted(r.ratio for r in scored.collect() if not r.base_failed)
    threshold = quality.clean_threshold(trusted, ratios)
    assert len(found) > 900 and 0 <= found[-(-len(found) // 100) - 1] - threshold < 1 / quality.RATIO_STEPS


def test_quality_accepts_any_extra_column(docs):
    named = docs.withColumnsRenamed({"lang": "trusted_id", "source": "held_out", "kept": "row", "target": "ratio"})
    kept = quality.keep_good(named, docs.select("doc_id"))
    assert kept.columns == named.columns and kept.count() == quality.keep_good(docs, docs.select("doc_id")).count()


def test_mixture_fills_targets_up_to_twice_the_source(spark):
    rng = Random(2)
    rows = [(k, _words(rng, rng.randint(1, 60)), "xx", f"s{k % 4}", "a", "b") for k in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None)], SCHEMA)
    counts = mixing.mixture_counts(docs)
    sources = counts.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    total = sum(r.source_size for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(1.5 * total)
    for r in sources:
        assert r.target <= 2 * r.source_size + 1e-6 and abs(r.taken - r.target) <= 0.02 * r.source_size
    assert sorted(counts.collect()) == sorted(mixing.mixture_counts(docs).collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == counts.agg(F.sum("copies")).first()[0]


def test_tokens_equal_the_libraries(docs, rows, run_dir):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = tokenizers.Tokenizer.from_file(f"{folder}/{name}")
        expected = Counter()
        for row in rows:
            ids = library.encode(row[1] or "", add_special_tokens=False).ids
            expected[row[0], tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
        found = bpe.encode_documents(docs, f"{folder}/{name}").collect()
        assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == expected
    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    expected = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows)
    for _ in range(2):  # the second run finds every count in the cache
        found = token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model", f"{run_dir}/cache").collect()
        assert Counter(map(tuple, found)) == expected
    stored = docs.sparkSession.read.parquet(f"{run_dir}/cache")
    assert stored.count() == len({hashlib.sha256((r[1] or "").encode()).digest() for r in rows})


def test_language_of_held_out_texts(spark):
    rng = Random(1)
    letters = {"aa": "abcdeéi", "bb": "abxyzüo"}
    rows = [(k, " ".join("".join(rng.choices(letters[x], k=5)) for _ in range(30)), x) for k in range(300) for x in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame([*rows, (300, None, "aa"), (301, "12 !?", "bb")], "doc_id long, text string, lang string")
    models = language.learn_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, models).collect()}
    assert all(found[k] == x for k, _, x in rows) and found[300] == found[301] == "und"
    assert language.learn_languages(docs.where("false")) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_a_large_script_leaves_rare_languages_their_models(spark):
    rng = Random(3)
    # Made-up texts: over a million distinct n-grams, each seen twice, beside a language with one short text.
    large = ["".join(map(chr, rng.choices(range(0x4E00, 0x9F00), k=110_000))) for _ in range(10)]
    rows = [*((t, "large") for t in large * 2), ("quick brown foxes jump over lazy dogs", "rare")]
    models = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert models.languages == ["large", "rare"] and models.identify("brown dogs jump")[0] == "rare"


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers.
    text = "é write a.b@mail.example.com or 10.0.0.300 1.2.3.4, +1 (555) 010-9999 and 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words only")], "doc_id long, text string")
    tagger = personal_data.train_tagger(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    rules = [(s.kind, text[s.start : s.end]) for s in found[1].rule_spans]
    assert rules == [("email", "a.b@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert set(found[1].rule_spans) <= set(found[1].spans) and not found[2].spans and not found[3].spans
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, tagger).collect()}
    assert masked[2] is None and masked[3] == "plain words only"
    assert "<EMAIL>" in masked[1] and "4111" not in masked[1]


def test_addresses_are_masked_with_their_whole_name():
    # Made-up addresses.
    for name in ("müller@firma.example", "jean-françois.b@mail.example"):
        text = f"to {name}, soon"
        assert personal_data.masked(text, personal_data.rule_spans(text)) == "to <EMAIL>, soon"


def test_a_long_text_of_numbers_needs_little_memory():
    tagger = personal_data.Tagger(1 + 2 * len(personal_data.KINDS))
    texts = ["12 345 6789 " * 8_000, *["room 12"] * 300]
    tracemalloc.start()
    spans = personal_data.tagged_spans(tagger, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(spans) == len(texts) and peak < 400e6


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    ids = none.select("doc_id")
    for result in (near_duplicates.near_duplicates(none), passages.remove_repeated_passages(none), quality.assess(none, ids), mixing.mixture_counts(none)):
        assert result.count() == 0
