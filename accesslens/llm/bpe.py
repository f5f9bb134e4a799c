"""BPE encoding and decoding that encodes repeated content once.

Texts are cut into chunks where a rolling hash of the last bytes hits a
pattern, always in front of white space.  Equal passages therefore fall into
equal chunks wherever they stand, and a task encodes each chunk once.  If the
tokenizer drops white space, a new chunk is put together from its words, which
are encoded once each too: many new words as one line, with a mark behind each
whose token shows where the word ends.

Chunk joins are checked: the words on both sides are encoded together and must
give the tokens of both chunks.  A text with a join that disagrees is encoded
whole, so the result always equals the tokenizer's own.

Memory is bounded: a task forgets its chunks after ``MAX_CHUNKS``, and after
``MAX_PIECES`` the words that no later text has used again.

Edge cases: a missing or blank text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslens.llm.batches import SMALL_SLICE_BYTES, text_slices, texts_of

MAX_CHUNKS = 20_000
MAX_PIECES = 250_000
#: Texts that the tokenizer encodes at once.
GROUP = 4096
#: New words that are encoded as one line, and what stands behind each.
LINE_WORDS = 256
MARK = "\x01"
#: One white space in so many ends a chunk, on average.
CHUNK_WORDS = 128
_BREAKS = (32, 10)
_NONE = np.zeros(0, np.int64)


def chunk_ends(joined: np.ndarray) -> np.ndarray:
    """Positions of the white space that starts a new chunk."""
    at = np.flatnonzero((joined == _BREAKS[0]) | (joined == _BREAKS[1]))
    at = at[at >= 8]
    rolling = np.zeros(len(at), np.uint32)
    for back in range(1, 9):
        rolling = rolling * np.uint32(16777619) + joined[at - back]
    rolling ^= rolling >> np.uint32(15)
    return at[rolling % np.uint32(CHUNK_WORDS) == 0]


class _Store:
    """Values of varying length in one growing array."""

    def __init__(self, dtype):
        self.values, self.used = np.empty(1 << 16, dtype), 0

    def add(self, items: np.ndarray) -> None:
        if self.used + len(items) > len(self.values):
            self.values = np.concatenate((self.values[: self.used], np.empty(2 * (self.used + len(items)), self.values.dtype)))
        self.values[self.used : self.used + len(items)] = items
        self.used += len(items)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[s : s + n]``, one after another."""
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class ChunkEncoder:
    """Encodes and decodes texts with one tokenizer and its reused chunks."""

    def __init__(self, definition: str):
        import tokenizers

        # A task has one core, and each further thread keeps memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        a, b, gap, both = self._encode(["a", "b", " \n", "a \nb"])
        self.by_word = not gap and both == a + b and self._decode([both])[0] == " ".join(self._decode([a, b]))
        if self.by_word:  # each token's text, with the space that follows it
            tokens = [f"{t} ".encode() for t in self._decode([[i] for i in range(self.tokenizer.get_vocab_size())])]
            self.token_texts = np.frombuffer(b"".join(tokens), np.uint8)
            self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.mark = self._encode([MARK])[0]
        self._start_over()

    def _encode(self, texts: list[str], size: int = GROUP) -> list[list[int]]:
        """In groups, as the library's result for a text takes far more memory than its ids."""
        groups = (texts[at : at + size] for at in range(0, len(texts), size))
        return [x.ids for group in groups for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and where each piece's end."""
        if self.by_word and len(self.mark) == 1:
            lines = [f" {MARK} ".join([*pieces[at : at + LINE_WORDS], ""]) for at in range(0, len(pieces), LINE_WORDS)]
            ids = np.fromiter(chain.from_iterable(self._encode(lines, GROUP // LINE_WORDS)), np.int32)
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(pieces):  # else a piece holds the mark itself
                return np.delete(ids, marks), marks - np.arange(len(marks))
        ids = self._encode(pieces)
        return np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum([len(x) for x in ids])

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _start_over(self) -> None:
        self.pieces: dict[str, int] = {}
        self.chunks: dict[bytes, np.ndarray] = {}
        self.ids, self.id_ends = _Store(np.int32), _Store(np.int64)
        self.id_ends.add(np.zeros(1, np.int64))
        self.reused = _Store(bool)

    def _forget_pieces(self) -> None:
        """Keep the pieces that were used again, or none if these are too many."""
        kept = np.flatnonzero(self.reused.values[: self.reused.used])
        pieces, starts, ends = list(self.pieces), self.id_ends.values[kept], self.id_ends.values[kept + 1]
        ids = _gather(self.ids.values, starts, ends - starts)
        self._start_over()
        if 0 < len(kept) <= MAX_PIECES // 2:
            self._remember([pieces[k] for k in kept.tolist()], ids, np.cumsum(ends - starts))

    def _remember(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces))))
        self.id_ends.add(self.ids.used + ends)
        self.ids.add(ids)
        self.reused.add(np.zeros(len(pieces), bool))

    def _split(self, chunk: bytes) -> list[str]:
        text = chunk.decode()
        return [w for w in text.replace("\n", " ").split(" ") if w] if self.by_word else [text]

    def _look_up(self, chunks: list[bytes]) -> None:
        """Remember the pieces of new chunks."""
        parts = [self._split(c) for c in chunks]
        flat = list(chain.from_iterable(parts))
        found = np.fromiter(map(self.pieces.get, flat, repeat(-1)), np.int64, len(flat))
        if len(new := np.flatnonzero(found < 0)):
            words = [flat[i] for i in new.tolist()]
            distinct = list(set(words))
            self._remember(distinct, *self._encode_pieces(distinct))
            found[new] = [self.pieces[w] for w in words]
        self.chunks.update(zip(chunks, np.split(found.astype(np.int32), np.cumsum([len(x) for x in parts])[:-1])))

    def _ids_of(self, piece: int) -> list[int]:
        return self.ids.values[self.id_ends.values[piece] : self.id_ends.values[piece + 1]].tolist()

    def _chunks(self, texts: list[bytes]) -> list[list[bytes]]:
        joined = np.frombuffer(b"\n".join(texts), np.uint8)
        cuts, at, out = chunk_ends(joined), 0, []
        for text in texts:
            lo, hi = np.searchsorted(cuts, (at + 1, at + len(text)))
            own = [0, *(cuts[lo:hi] - at).tolist(), len(text)]
            out.append([text[a:b] for a, b in zip(own, own[1:])] if text else [])
            at += len(text) + 1
        return out

    def _broken(self, chunks: list[list[bytes]]) -> set[int]:
        """Texts with a chunk join whose tokens differ from the joined ones."""
        owner, sides, apart = [], [], []
        for k, parts in enumerate(chunks):
            for left, right in zip(parts, parts[1:]):
                cut = max(left.rfind(b" "), left.rfind(b"\n"), 0)
                ends = [p for p in (right.find(b" ", 1), right.find(b"\n", 1)) if p > 0]
                one, two = left[cut:].decode(), right[: min(ends, default=len(right))].decode()
                owner.append(k)
                sides.append(one + two)
                known = [self.pieces.get(x.strip(" \n"), -1) for x in (one, two)] if self.by_word else [-1]
                apart.append(self._ids_of(known[0]) + self._ids_of(known[1]) if min(known) >= 0 else self._encode([one])[0] + self._encode([two])[0])
        return {k for k, a, ab in zip(owner, apart, self._encode(sides)) if a != ab}

    def run(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids and decoded text of every text."""
        if len(self.pieces) > MAX_PIECES:
            self._forget_pieces()
        elif len(self.chunks) > MAX_CHUNKS:
            self.chunks.clear()
        known = len(self.pieces)
        chunks = self._chunks([t.encode() for t in texts])
        if new := [c for c in dict.fromkeys(chain.from_iterable(chunks)) if c not in self.chunks]:
            self._look_up(new)
        broken = self._broken(chunks)
        rows = [np.concatenate([_NONE, *(self.chunks[c] for c in parts)]) for parts in chunks]
        pieces = np.concatenate(rows)
        self.reused.values[pieces[pieces < known]] = True
        lengths = self.id_ends.values[pieces + 1] - self.id_ends.values[pieces]
        flat = _gather(self.ids.values, self.id_ends.values[pieces], lengths)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, rows)])]
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        if broken:
            whole = dict(zip(sorted(broken), self._encode([texts[k] for k in sorted(broken)])))
            ids = pa.array([whole.get(k, x) for k, x in enumerate(ids.to_pylist())], pa.list_(pa.int32()))
        if broken or not self.by_word:
            return ids, pa.array(self._decode(ids.to_pylist()), pa.string())
        return ids, self._token_text(flat, ends)

    def _token_text(self, ids: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """The texts of tokens, parted by spaces, for each row of ids."""
        lengths = self.token_ends[ids + 1] - self.token_ends[ids]
        text = _gather(self.token_texts, self.token_ends[ids], lengths)
        offsets = np.concatenate(([0], np.cumsum(lengths)))[ends]
        filled = offsets[1:] > offsets[:-1]
        text = np.delete(text, offsets[1:][filled] - 1)  # the space after a row's last token
        offsets = offsets - np.concatenate(([0], np.cumsum(filled)))
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and decoded for every row of ``docs`` (doc_id, text), with
    the tokenizers ``.json`` file at ``tokenizer_path``.

    No special tokens are added; their strings in a text are handled as the
    tokenizer does by default.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in text_slices(batch, size=SMALL_SLICE_BYTES):
                ids, decoded = encoder.run(texts_of(part))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
