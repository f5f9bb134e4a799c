"""SentencePiece tokens, fill-in-the-middle texts and resampling against plain
Python on small made-up rows, odd ones included."""

import hashlib
import math
import os
import re
import sys
from collections import Counter
from zlib import crc32

import pytest

from accesslens.llm import fill_in_middle, jobs, pieces, resampling

SCHEMA = "doc_id long, text string, rank string, n_words string"
PROSE = "The quick brown fox jumps over the lazy dog, then 12 more; Straße, naïve café!\n"
TEXTS = [
    PROSE * 3, PROSE * 3, None, "", " \n\t ", "x" * 3000, " " * 70, "中文字符没有空格" * 200, "a <P> b", "one <S", "<s></s><unk> <0x0A> ▁▁a",
    "\0 \U0001f600 é", "word " * 30_000, "it is 1 test of the word " * 4, "Ä", "ab", PROSE.upper() * 2,
]


@pytest.fixture(scope="module")
def rows():
    rows = [(k, t, "a", None) for k, t in enumerate(TEXTS)]
    return [*rows, rows[0], (None, PROSE, None, "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_agenda_finds_the_librarys_tokens(docs, rows):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter()
    for row in rows:
        ids = library.encode(row[1] or "", add_eos=True)
        expected[row[0], tuple(ids), library.decode(ids), True] += 1
    found = pieces.encode_documents(docs, path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded, r.agreed) for r in found) == expected


def test_both_ways_to_merge_agree():
    import sentencepiece

    agenda = pieces.Agenda(sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"))
    words = [w for t in TEXTS for w in (t or "").split() if len(w) <= pieces.LONG_WORD]
    parts, counts = agenda.merge_together(words)
    assert parts.tolist() == [p for w in words for p in agenda.merge(w)] and len(counts) == len(words)


def test_disagreement_takes_the_librarys_tokens():
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    encoder.agenda.joined[:] = 5  # every merge now gives a wrong piece
    ids, decoded, agreed = encoder.run([PROSE])
    assert not agreed and decoded == [PROSE] and ids.to_pylist() == encoder.library.encode([PROSE], add_eos=True)


def _arranged(doc_id, text):
    """The fill-in-the-middle text by slicing a list of tokens."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    h = [int(_sha(f"1:{doc_id}")[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or doc_id is None or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_slices_and_restores_texts(spark):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(120)] + [(3, "twice"), (3, "twice"), (None, "no id")]
    arranged = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = Counter()
    for doc_id, text in rows:
        n, form, prefix, middle, output = _arranged(doc_id, text)
        expected[doc_id, n, form, prefix, middle, output, _sha(output), _sha(text or "")] += 1
    assert Counter(map(tuple, arranged.collect())) == expected
    assert {key[2] for key in expected} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_in_middle.restore_documents(arranged).collect())) == Counter((i, t or "") for i, t in rows)


def _runs(text, size):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [b" ".join(words[k : k + s]) for s in range(1, size + 1) for k in range(len(words) - s + 1)]


@pytest.mark.parametrize("size", [1, 3])
def test_resampling_matches_plain_counts(spark, size):
    rows = [(k, f"{TEXTS[k % len(TEXTS)]} {'alpha beta gamma ' * (k % 9)}" if k % 11 else TEXTS[k % len(TEXTS)]) for k in range(150)]
    rows += [(None, PROSE * 4)]
    target = ["alpha beta", None, "gamma of the alpha"]
    bucket = lambda runs: Counter(crc32(r) % 500 for r in runs)
    s, t = (sum((bucket(_runs(x, size)[1]) for x in texts), Counter()) for texts in ([r[1] for r in rows], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 500) / ((s[b] + 1) * (total_t + 500)))) for b in range(500)}
    expected = {}
    for doc_id, text in rows:
        n_words, runs = _runs(text, size)
        weight = sum(gain[crc32(r) % 500] for r in runs) // max(len(runs), 1)
        h = int(_sha(f"2024:{doc_id}")[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [n_words, len(runs), weight, score, None]
    order = sorted((-e[3], i) for i, e in expected.items() if i is not None and e[0] >= 20)
    for rank, (_, doc_id) in enumerate(order[: len(order) * 10 // 100], 1):
        expected[doc_id][4] = rank
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), size, 500).collect()
    assert len(found) == len(rows) and {r[0]: list(r[1:]) for r in found} == expected


def test_hashing_takes_no_python_step_per_word():
    calls = Counter()
    before = sys.getprofile()
    for n_words in (10, 10_000):
        sys.setprofile(lambda frame, event, arg: calls.update({n_words: event == "call"}))
        try:
            words, runs, buckets = resampling.hashed_runs([b"word " * n_words], 2, 500)
        finally:
            sys.setprofile(before)
        assert words.tolist() == [n_words] and len(buckets) == 2 * n_words - 1
    assert calls[10_000] == calls[10]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = (PROSE * 50).encode()
    whole = resampling.hashed_runs([text, b"", text], 3, 500)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 7)
    for found, expected in zip(resampling.hashed_runs([text, b"", text], 3, 500), whole):
        assert found.tolist() == expected.tolist()
    assert sorted(whole[2].tolist()) == sorted(2 * [crc32(r) % 500 for r in _runs(PROSE * 50, 3)[1]])


def test_ties_go_to_the_smaller_id(spark):
    scored = spark.createDataFrame([(k, 30, 30, 0, 7 if k % 2 else 5) for k in range(40)], "doc_id long, n_words long, n_features long, weight long, score long")
    ranks = {r["doc_id"]: r["rank"] for r in resampling.ranked(scored, percent=60).collect()}
    order = [*range(1, 40, 2), *range(0, 40, 2)]
    assert ranks == {k: n if n <= 24 else None for n, k in enumerate(order, 1)}


def test_empty_tables(docs, run_dir):
    none = docs.where("false")
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    for result in (pieces.encode_documents(none, path), fill_in_middle.fill_in_middle(none), resampling.resample(none, none)):
        assert result.count() == 0
    assert resampling.resample(docs, none).count() == docs.count()


def test_job_columns(spark, docs, run_dir):
    docs.write.parquet(f"{run_dir}/documents.parquet")
    docs.select("text").limit(3).write.parquet(f"{run_dir}/benchmark.parquet")
    found = {r.doc_id: r for r in jobs.piece_round_trip(spark, run_dir).collect()}
    assert found[2].n_tokens == 1 and found[2].ids_sha256 == _sha("2") and found[15].decoded_sha256 == _sha("ab")
    forms = {r.doc_id: r for r in jobs.rearranged_documents(spark, run_dir).collect()}
    assert forms[13].output_sha256 == _sha(_arranged(13, TEXTS[13])[4]) and forms[13].restored_sha256 == _sha(TEXTS[13])
    assert jobs.documents_like_benchmark(spark, run_dir).columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
