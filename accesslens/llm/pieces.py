"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A word starts as single characters.  An agenda holds the adjacent pairs whose
joined piece is in the vocabulary, the highest score first and the leftmost of
equal ones; each merge puts its new neighbours on the agenda, until none is
left.  Characters outside the vocabulary become bytes.

No piece of such a vocabulary reaches over the start of a word, so every word
has an agenda of its own and its tokens are remembered (in a vocabulary with
longer pieces, a text is one word).  The new words of an Arrow batch are worked
off together and checked against the sentencepiece library in one call.  If
the two disagree, e.g. over user-defined symbols, the batch takes the library's
ids and ``agreed`` is false.

Edge cases: a missing or empty text has only the end id and decodes to an empty
text; equal rows give equal results; a long text without white space is one
word, merged in ``n log n`` steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslens.llm.batches import text_slices, texts_of

SPACE = "▁"
#: Remembered words and tokens; a worker forgets all of them beyond either.
MAX_WORDS, MAX_TOKENS = 800_000, 4_000_000
#: Longer words get a heap of their own.
LONG_WORD = 64
_CODE_POINTS = 0x110000
_NONE = 1 << 32


class Agenda:
    """Merges the characters of words in the order of the vocabulary's scores.

    Parts are numbers: a piece has its token id, a character without a token
    the size of the vocabulary plus its code point.
    """

    def __init__(self, library):
        self.size = library.get_piece_size()
        named = {library.id_to_piece(i): i for i in range(self.size) if not (library.is_control(i) or library.is_unknown(i))}
        self.bytes = np.array([named.get(f"<0x{b:02X}>", library.unk_id()) for b in range(256)])
        self.ids = {piece: i for piece, i in named.items() if not library.is_byte(i)}
        ranks = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {piece: ranks[library.get_score(i)] for piece, i in self.ids.items()}
        self.first = np.arange(_CODE_POINTS) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        part = lambda x: int(self.first[ord(x)]) if len(x) == 1 else self.ids.get(x)
        pairs = [
            (a * (self.size + _CODE_POINTS) + b, self.rank[piece], i)
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if (a := part(piece[:k])) is not None and (b := part(piece[k:])) is not None
        ]
        self.pairs, self.ranks, self.joined = np.array(sorted(pairs) or [(-1, 0, 0)], np.int64).T

    def merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of many short words and their number by word: each round
        takes the first pair of every word's agenda."""
        part = self.first[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [(word[:0], part[:0])]
        while n := len(part):
            pair = part * (self.size + _CODE_POINTS) + np.append(part[1:], 0)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            fits = (self.pairs[at] == pair) & (word == np.append(word[1:], -1))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(np.where(fits, self.ranks[at], _NONE) * n + np.arange(n), starts)
            merging = best < _NONE * n
            left = best[merging] % n
            part[left] = self.joined[at[left]]
            stays = np.repeat(merging, np.diff(starts, append=n))
            done.append((word[~stays], part[~stays]))
            stays[left + 1] = False
            part, word = part[stays], word[stays]
        word, part = (np.concatenate(x) for x in zip(*done))
        return part[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def merge(self, word: str) -> list[int]:
        """The parts of one word of any length.

        ``ends[k]`` is the end of the part that starts at character ``k``, or
        -1 once a part on its left has taken it in; ``before[k]`` is the start
        of the part that ends at ``k``.
        """
        rank, size = self.rank.get, len(word)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(first, k, k + 2) for k in range(size - 1) if (first := rank(word[k : k + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, end = heappop(agenda)
            right = ends[left]
            if not 0 < right < end or ends[right] != end:
                continue  # one of the two has changed since
            ends[left], ends[right], before[end] = end, -1, left
            if end < size and (next_rank := rank(word[left : ends[end]])) is not None:
                heappush(agenda, (next_rank, left, ends[end]))
            if left and (next_rank := rank(word[before[left] : end])) is not None:
                heappush(agenda, (next_rank, before[left], end))
        return [int(self.first[ord(word[k])]) if end == k + 1 else self.ids[word[k:end]] for k, end in enumerate(ends) if end > 0]

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words and their number by word; a character without a
        token becomes its bytes."""
        parts, counts = self.merge_together([w for w in words if len(w) <= LONG_WORD])
        if len(counts) < len(words):
            short = iter(np.split(parts, np.cumsum(counts)[:-1]))
            each = [next(short) if len(w) <= LONG_WORD else np.array(self.merge(w)) for w in words]
            parts, counts = np.concatenate(each), np.array([len(x) for x in each])
        if len(parts) and parts.max() >= self.size:
            bare = parts >= self.size
            raw = [chr(c).encode() for c in (parts[bare] - self.size).tolist()]
            sizes = np.ones(len(parts), np.int64)
            sizes[bare] = [len(r) for r in raw]
            counts = np.add.reduceat(sizes, np.cumsum(counts) - counts)
            parts, bare = np.repeat(parts, sizes), np.repeat(bare, sizes)
            parts[bare] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return parts, counts


class PieceEncoder:
    """Encodes and decodes texts with one model and its remembered words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = self.library.eos_id()
        self.agenda = Agenda(self.library)
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.agenda.ids)
        self.split = re.compile(rf"{SPACE}*[^{SPACE}]+(?:{SPACE}+\Z)?|{SPACE}+" if apart else "(?s).+").findall
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> bool:
        """Remember the tokens of new words; whether the library, given texts
        made of them, finds the same."""
        last = [w for w in words if w.endswith(SPACE)]  # these end their text
        words = [w for w in words if not w.endswith(SPACE)]
        texts = ["".join(words[k : k + 100]) for k in range(0, len(words), 100)] + last
        words += last
        ids, counts = self.agenda.tokens(words)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.ends = np.concatenate((self.ends, len(self.ids) + np.cumsum(counts)))
        self.ids = np.concatenate((self.ids, ids))
        found = self.library.encode([t.replace(SPACE, " ").removeprefix(" ") for t in texts], num_threads=1)
        return np.array_equal(ids, np.fromiter(chain.from_iterable(found), np.int64))

    def _tokens(self, word: np.ndarray, sizes: list[int]) -> pa.ListArray:
        """The tokens of remembered words and an end id for every text, which
        has ``sizes`` words."""
        start, count = self.ends[word], self.ends[word + 1] - self.ends[word]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(start - total[:-1], count) + np.arange(total[-1])]
        ends = total[np.cumsum(sizes)]
        ids = np.insert(ids, ends, self.end)
        return pa.ListArray.from_arrays(pa.array([0, *ends + np.arange(1, len(ends) + 1)], pa.int32()), pa.array(ids, pa.int32()))

    def run(self, texts: list[str]) -> tuple[pa.Array, list[str], bool]:
        """Token ids and decoded text of every text, and whether the library
        agreed with the agenda."""
        if len(self.words) > MAX_WORDS or len(self.ids) > MAX_TOKENS:
            self._forget()
        rows = [self.split(text) for text in self.library.normalize(texts)]
        words = [*chain.from_iterable(rows)]
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        agreed = True
        if len(new := np.flatnonzero(known < 0)):
            spelled = [words[k] for k in new.tolist()]
            agreed = self._learn([*dict.fromkeys(spelled)])
            known[new] = [self.words[w] for w in spelled]
        if agreed:
            ids = self._tokens(known, [len(row) for row in rows])
        else:
            ids = pa.array(self.library.encode(texts, add_eos=True, num_threads=1), pa.list_(pa.int32()))
            self._forget()
        return ids, self.library.decode(ids.to_pylist(), num_threads=1), agreed


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, decoded and agreed for every row of ``docs`` (doc_id,
    text), with the sentencepiece ``.model`` file at ``model_path``, read where
    the job starts."""
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in text_slices(batch):
                ids, decoded, agreed = encoder.run(texts_of(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(decoded, pa.string()), pa.array([agreed] * len(ids))],
                    ["doc_id", "ids", "decoded", "agreed"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string, agreed boolean")
