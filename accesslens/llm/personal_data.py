"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Written rules find the standard notations.  A character tagger, trained where
the job starts, adds spans in looser notations, such as phone numbers without a
country code.  It learns from labelled spans: rule matches in a bounded sample
of excerpts, and the same numbers written in other ways.

Every span holds a digit or an ``@``, so the tagger reads windows around these
characters, wherever they stand in a text.  Windows overlap; their scores are
averaged, and one best tag path is taken over each whole stretch.  An added span
must keep its kind's limits (digits, checksum, parts) and touch no rule match.

Edge cases: a missing text is empty and has no spans; masking keeps it missing.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.batches import SMALL_SLICE_BYTES, text_slices, texts_of
from accesslens.llm.tagger import Tagger, char_codes

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")

SAMPLE = 1500
EXCERPT = 80
TRAINING_STEPS = 220
WINDOW = 64
STEP = 32
MARGIN = 24
#: Long stretches are decoded in parts of so many characters, with an overlap on both sides.
PART, OVERLAP = 2048, 128


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _within_limits(kind: str, text: str) -> bool:
    if kind == "email":
        return re.fullmatch(r"[^\s@]+@[^\s@.]+(\.[^\s@.]+)+", text) is not None
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", p) and int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in parts)
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Searched from the ``@``, so that long words cost no repeated scans."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield Span("email", start, done)


def rule_spans(text: str) -> list[Span]:
    """Matches of the written rules, by kind, then by start."""
    if not _ANCHOR.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += (Span(kind, *m.span()) for m in pattern.finditer(text) if _within_limits(kind, m[0]))
    return found


def _rewritten(kind: str, text: str, rng: random.Random) -> str:
    """The same number or address in another notation."""
    digits = _digits(text)
    if kind == "phone":
        area, rest = digits[-10:-7], digits[-7:]
        return rng.choice(
            [f"({area}) {rest[:3]}-{rest[3:]}", f"{area}-{rest[:3]}-{rest[3:]}", f"{area} {rest[:3]} {rest[3:]}", f"{area}.{rest[:3]}.{rest[3:]}", text]
        )
    if kind == "card":
        return rng.choice([text, *(sep.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sep in "/._")])
    if kind == "email":
        local, _, host = text.partition("@")
        return rng.choice([text, f"{local}é@{host}", f"{local}'s@{host}", f"{local}@{host}".upper()])
    return text


def _made_up(kind: str, rng: random.Random) -> str:
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == "email":
        word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        return f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), number(2)])}@{word()}.{rng.choice(['com', 'org', 'net', 'de'])}"
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "phone":
        return f"+{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}"
    stem = number(15)
    return next(stem + d for d in "0123456789" if passes_luhn(stem + d))


def _plain_number(rng: random.Random) -> str:
    """Digits that are no personal data: counts, dates, amounts, codes."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    return rng.choice(
        [
            number(rng.randint(1, 8)),
            f"{rng.randint(1900, 2099)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            f"{number(2)}.{number(2)}",
            "".join(rng.choices("0123456789abcdef", k=32)),
            number(rng.randint(20, 30)),
            f"{number(4)}-{number(4)}",
        ]
    )


def labelled_rows(excerpts: list[str], rows: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags to train on."""
    rng = random.Random(17)
    words = [w for e in excerpts for w in e.split() if not _ANCHOR.search(w)] or ["some", "words", "stand", "here"]
    codes, tags = np.full((rows, EXCERPT), 32), np.zeros((rows, EXCERPT), np.int64)
    known = [(e, rule_spans(e)) for e in excerpts]
    for row in range(rows):
        if row % 3 == 0 and known:
            text, spans = known[row // 3 % len(known)]
        else:
            text, spans = "", []
            while len(text) < EXCERPT:
                text += " ".join(rng.choices(words, k=rng.randint(1, 5))) + " "
                if rng.random() < 0.4:
                    text += _plain_number(rng) + rng.choice([" ", ". "])
                    continue
                kind = rng.choice(KINDS)
                value = _rewritten(kind, _made_up(kind, rng), rng)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value + rng.choice([" ", ". ", ", "])
        text = text[:EXCERPT]
        codes[row, : len(text)] = char_codes(text)
        for kind, start, end in spans:
            tag = 1 + 2 * KINDS.index(kind)
            tags[row, start:end] = tag + 1
            tags[row, start : start + 1] = tag
    return codes, tags


def train_tagger(docs: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Train on excerpts of at most ``sample`` documents, chosen by hash."""
    at = F.regexp_instr(F.col("text"), F.lit("[0-9@]"))
    found = docs.select("text", at.alias("at")).where("at > 0")
    excerpt = F.substring(F.col("text"), F.greatest(F.col("at") - 40, F.lit(1)), F.lit(EXCERPT))
    rows = found.select(excerpt.alias("excerpt")).orderBy(F.xxhash64("excerpt"), "excerpt").limit(sample).collect()
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.train(*labelled_rows([r["excerpt"] for r in rows]), steps=TRAINING_STEPS)
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text near a digit or ``@``."""
    out: list[tuple[int, int]] = []
    for match in _ANCHOR.finditer(text):
        start, end = max(0, match.start() - MARGIN), min(len(text), match.end() + MARGIN)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _stretch_scores(tagger: Tagger, codes: list[np.ndarray]) -> list[np.ndarray]:
    """Tag scores of each stretch, averaged over overlapping windows."""
    places = [(k, s) for k, c in enumerate(codes) for s in range(0, max(1, len(c) - STEP), STEP)]
    sums = [np.zeros((len(c) + WINDOW, tagger.tags), np.float32) for c in codes]
    seen = [np.zeros((len(c) + WINDOW, 1), np.float32) for c in codes]
    for at in range(0, len(places), 1024):
        part = places[at : at + 1024]
        rows = np.full((len(part), WINDOW), 32)
        for row, (k, s) in zip(rows, part):
            own = codes[k][s : s + WINDOW]
            row[: len(own)] = own
        for (k, s), scores in zip(part, tagger.scores(rows)):
            sums[k][s : s + WINDOW] += scores
            seen[k][s : s + WINDOW] += 1
    return [(a / np.maximum(n, 1))[: len(c)] for a, n, c in zip(sums, seen, codes)]


def _paths(tagger: Tagger, scores: list[np.ndarray]) -> list[np.ndarray]:
    """Best tag paths, for parts of similar length at a time.

    A long stretch is decoded in parts, each with some of its neighbours'
    characters, so memory does not grow with the longest stretch.
    """
    parts = [(k, s) for k, rows in enumerate(scores) for s in range(0, len(rows), PART)]
    span = lambda k, s: (max(0, s - OVERLAP), min(len(scores[k]), s + PART + OVERLAP))
    order = sorted(parts, key=lambda part: span(*part)[1] - span(*part)[0])
    out = [np.zeros(len(rows), np.int64) for rows in scores]
    for at in range(0, len(order), 256):
        group = order[at : at + 256]
        low, high = span(*group[-1])
        padded = np.zeros((len(group), high - low, tagger.tags), np.float32)
        padded[:, :, 1:] = -1e4
        for row, (k, s) in zip(padded, group):
            start, end = span(k, s)
            row[: end - start] = scores[k][start:end]
        for (k, s), path in zip(group, tagger.best_path(padded)):
            own = out[k][s : s + PART]
            own[:] = path[s - span(k, s)[0] :][: len(own)]
    return out


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text and that keep their limits."""
    places = [(k, start, end) for k, text in enumerate(texts) for start, end in _stretches(text)]
    codes = [char_codes(texts[k][start:end]) for k, start, end in places]
    out: list[list[Span]] = [[] for _ in texts]
    for (k, offset, _), path in zip(places, _paths(tagger, _stretch_scores(tagger, codes))):
        for first in np.flatnonzero(path % 2 == 1).tolist():
            rest = path[first + 1 :] != path[first] + 1
            end = first + 1 + (int(rest.argmax()) if rest.any() else len(rest))
            span = Span(KINDS[path[first] // 2], offset + first, offset + end)
            if _within_limits(span.kind, texts[k][span.start : span.end]):
                out[k].append(span)
    return out


def all_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Rule matches, and those with the tagger's added, for each text."""
    out = []
    for rules, seen in zip(map(rule_spans, texts), tagged_spans(tagger, texts)):
        by_start = sorted(rules, key=lambda r: r.start)
        starts, reach = [r.start for r in by_start], [-1, *accumulate((r.end for r in by_start), max)]
        added = [s for s in seen if reach[bisect_left(starts, s.end)] <= s.start]
        out.append((rules, sorted(rules + added, key=lambda s: (KINDS.index(s.kind), s.start))))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """doc_id, rule_spans and spans (arrays of kind, start and end in code
    points) for every row of ``docs`` (doc_id, text)."""
    tagger = tagger or train_tagger(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SMALL_SLICE_BYTES):
                found = all_spans(tagger, texts_of(part))
                columns = [pa.array([[s._asdict() for s in f[k]] for f in found], _SPANS) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "rule_spans", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, rule_spans {spans}, spans {spans}")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with ``<KIND>`` for each span; of overlapping spans, the one
    that starts first names the whole.  An address takes along the letters
    beyond ASCII, and what they belong to, in front of it."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        while kind == "email" and start > done and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind."""
    tagger = tagger or train_tagger(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SMALL_SLICE_BYTES):
                found = all_spans(tagger, texts_of(part))
                texts = [t and masked(t, f[1]) for t, f in zip(part.column("text").to_pylist(), found)]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
