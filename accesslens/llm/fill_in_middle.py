"""Fill-in-the-middle training texts from a piece table.

A document is cut at two places into prefix, middle and suffix, and written in
an order that lets a left-to-right model learn to fill the gap.  Nothing is
copied on the way: a document is a list of descriptors (buffer, start, end)
over its text and a buffer of sentinels.  Cutting splits a descriptor, an
arrangement permutes the list, and the inverse permutation restores the text.
Digests run over the descriptors.

Cuts fall between tokens (a run of ASCII letters, or any other character) and
depend only on the seed and doc_id, so reruns agree.

Edge cases: a missing text counts as empty; an empty text, a text that holds a
sentinel and a row without doc_id stay plain; rows with one doc_id draw the same
numbers; prefix, middle and suffix may be empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslens.llm.batches import text_slices

SENTINELS = (b"<P>", b"<S>", b"<M>")
PREFIX, MIDDLE, SUFFIX, P, S, M = range(6)
#: Order of the descriptors in each form.
ARRANGEMENTS = {"psm": (P, PREFIX, S, SUFFIX, M, MIDDLE), "spm": (S, SUFFIX, P, PREFIX, M, MIDDLE)}
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


class PieceTable:
    """A text as descriptors over buffers that never change."""

    def __init__(self, buffers: tuple[bytes, ...], pieces: list[tuple[int, int, int]]):
        self.buffers, self.pieces = buffers, pieces

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((text, b"".join(SENTINELS)), [(0, 0, len(text))])

    def cut(self, *places: int) -> PieceTable:
        """Split the first descriptor at offsets from its start."""
        buffer, start, end = self.pieces[0]
        edges = [start, *(start + place for place in places), end]
        return PieceTable(self.buffers, [*((buffer, a, b) for a, b in zip(edges, edges[1:])), *self.pieces[1:]])

    def with_sentinels(self) -> PieceTable:
        width = len(SENTINELS[0])
        return PieceTable(self.buffers, [*self.pieces, *((1, k * width, (k + 1) * width) for k in range(len(SENTINELS)))])

    def permuted(self, order: Iterable[int]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[k] for k in order])

    def __iter__(self) -> Iterator[memoryview]:
        views = [memoryview(b) for b in self.buffers]
        return (views[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self:
            digest.update(view)
        return digest.hexdigest()


def restored(output: bytes, form: str) -> PieceTable:
    """The document from which ``output`` was made."""
    if form == "plain":
        return PieceTable.of(output)
    order, places = ARRANGEMENTS[form], []
    for part in order[::2]:
        at = output.index(SENTINELS[part - P], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[part - P])]
    return PieceTable.of(output).cut(*places[1:]).permuted(np.argsort(order)[:P])


class _Tokens:
    """Token borders of several texts, found in one pass over their bytes."""

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lower = joined | 32
        letter = (lower >= ord("a")) & (lower <= ord("z"))
        self.whole = (joined & 0xC0) != 0x80  # first byte of a character
        self.borders = np.flatnonzero(self.whole & ~(letter & np.concatenate(([False], letter[:-1]))))
        sizes = np.array([len(t) for t in texts])
        self.end = np.cumsum(sizes + 1) - 1
        self.start = self.end - sizes
        self.first = np.searchsorted(self.borders, self.start)
        self.count = np.searchsorted(self.borders, self.end) - self.first

    def place(self, text: int, tokens: int) -> int:
        """Where the first ``tokens`` of a text end, in bytes from its start."""
        return int(self.borders[self.first[text] + tokens] - self.start[text])

    def chars(self, text: int, start: int, end: int) -> int:
        at = self.start[text]
        return int(np.count_nonzero(self.whole[at + start : at + end]))


def _draws(seed: int, doc_id: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def _arrange(texts: list[bytes], ids: list[int | None], seed: int) -> Iterator[tuple]:
    tokens = _Tokens(texts)
    for k, (text, doc_id) in enumerate(zip(texts, ids)):
        count, form = int(tokens.count[k]), "plain"
        if text and doc_id is not None and not any(s in text for s in SENTINELS):
            one, two, rearrange, suffix_first = _draws(seed, doc_id)
            if rearrange % 100 < REARRANGED_PERCENT:
                form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
        if form == "plain":
            table, sizes = PieceTable.of(text), (None, None)
        else:
            low, high = (tokens.place(k, n) for n in sorted((one % (count + 1), two % (count + 1))))
            table = PieceTable.of(text).cut(low, high).with_sentinels().permuted(ARRANGEMENTS[form])
            sizes = tokens.chars(k, 0, low), tokens.chars(k, low, high)
        output = table.text()
        yield doc_id, count, form, *sizes, output, table.sha256(), restored(output, form).sha256()


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
        ("output", pa.string()), ("output_sha256", pa.string()), ("restored_sha256", pa.string()),
    ]
)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its number of tokens ``n``,
    its ``form`` (plain, psm or spm), the characters of prefix and middle, the
    ``output`` text, and digests of the output and of the text restored from
    it."""

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                rows = zip(*_arrange(texts, part.column("doc_id").to_pylist(), seed))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(rows, RESULT)], schema=RESULT)

    return docs.select("doc_id", "text").mapInArrow(
        arrange,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, restored_sha256 string",
    )


def restore_documents(arranged: DataFrame) -> DataFrame:
    """doc_id and the original text for every row of ``arranged`` (doc_id,
    form, output)."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                outputs = part.column("output").cast(pa.binary()).to_pylist()
                texts = [restored(o, f).text() for o, f in zip(outputs, part.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return arranged.select("doc_id", "form", "output").mapInArrow(restore, "doc_id long, text string")
