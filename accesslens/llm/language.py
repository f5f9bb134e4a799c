"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model of ``ORDER`` characters is learned per
language, from the counts of all labelled documents.  Texts are lowered and
everything but letters becomes a single space.  An n-gram's characters, 16 bits
each, are its key; every order is a sorted array of keys with one column of
probabilities per language, so a text is scored by binary search.

A text gets the language with the lowest cross-entropy per character.  It is
marked as rejected when that value lies far above what the language's own
n-grams lead to expect at the text's length.

Every n-gram of every language counts, however rare.  The models are held in
memory, by the driver and by each Python worker, and grow with the distinct
n-grams.

Edge cases: texts that are missing or have no letter are ``und`` with score 0;
so is everything when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.batches import text_slices, texts_of

ORDER = 4
UNKNOWN = "und"
#: Neighbouring characters are not independent; so many count as one.
RUN = 4
MAX_DEVIATIONS = 6

_BITS = np.uint64(16)
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code unit of every code point: its lower-case letter, else a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return np.where(table > 0xFFFF, 0xE000 + table % 0x1900, table).astype(np.uint16)


def char_grams(text: str) -> np.ndarray:
    """Keys of the n-grams that end at each character; none without letters."""
    units = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    space = units == _SPACE
    units = units[~(space & np.concatenate(([True], space[:-1])))].astype(np.uint64)
    if not len(units):
        return units
    units = np.concatenate((np.full(ORDER - 1, _SPACE, np.uint64), units))
    keys = np.zeros(len(units) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        keys = (keys << _BITS) | units[k : len(units) - ORDER + 1 + k]
    return keys


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """Character models of several languages over shared key arrays."""

    def __init__(self, languages: list[str], grams: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.keys, self.chances, self.contexts, self.rests = {}, {}, {}, {}
        counts = {ORDER: grams}
        for n in range(ORDER - 1, 0, -1):  # how many characters an n-gram is seen after
            tail = np.uint64((1 << 16 * n) - 1)
            counts[n] = {x: np.unique(k & tail, return_counts=True) for x, (k, _) in counts[n + 1].items()}
        self.floor = 1 / (1 + len(np.unique(np.concatenate([k for k, _ in counts[1].values()]))))
        for n in range(1, ORDER + 1):
            self._add_order(n, counts[n])
        self._expect(grams)

    def _add_order(self, n: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.unique(np.concatenate([k for k, _ in counts.values()]))
        contexts = np.unique(keys >> _BITS)
        own, rests = np.zeros((len(keys), len(counts))), np.ones((len(contexts), len(counts)))
        for column, (gram, count) in enumerate(counts[x] for x in self.languages):
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, group = np.unique(gram >> _BITS, return_inverse=True)
            total = np.bincount(group, count)
            own[np.searchsorted(keys, gram), column] = (count - discount) / total[group]
            rests[np.searchsorted(contexts, context), column] = discount * np.bincount(group) / total
        self.keys[n], self.contexts[n], self.rests[n] = keys, contexts, rests
        self.chances[n] = own + rests[np.searchsorted(contexts, keys >> _BITS)] * self._chance(n - 1, keys)

    def _chance(self, n: int, grams: np.ndarray) -> np.ndarray:
        """Probability of the last character of each n-gram, per language."""
        if not n:
            return np.full((len(grams), len(self.languages)), self.floor)
        grams = grams & np.uint64((1 << 16 * n) - 1) if n < 4 else grams
        at, found = _find(self.keys[n], grams)
        out = self.chances[n][at]
        if not found.all():
            lost = grams[~found]
            place, known = _find(self.contexts[n], lost >> _BITS)
            out[~found] = np.where(known[:, None], self.rests[n][place], 1) * self._chance(n - 1, lost)
        return out

    def _expect(self, grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        """Mean and variance of each language's own surprise per character."""
        self.logs = -np.log(self.chances[ORDER])
        self.mean, self.variance = np.zeros(len(self.languages)), np.zeros(len(self.languages))
        for column, (keys, count) in enumerate(grams[x] for x in self.languages):
            surprise = self.logs[np.searchsorted(self.keys[ORDER], keys), column]
            self.mean[column] = np.average(surprise, weights=count)
            self.variance[column] = np.average((surprise - self.mean[column]) ** 2, weights=count)

    def entropy(self, grams: np.ndarray) -> np.ndarray:
        at, found = _find(self.keys[ORDER], grams)
        total = self.logs[at[found]].sum(axis=0)
        if not found.all():
            total = total - np.log(self._chance(ORDER, grams[~found])).sum(axis=0)
        return total / len(grams)

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Language, score (its share of the likelihood) and rejection."""
        grams = char_grams(text)
        if not len(grams):
            return UNKNOWN, 0.0, True
        entropy = self.entropy(grams)
        best = int(entropy.argmin())
        independent = max(1, len(grams) / RUN)
        score = 1 / np.exp(np.maximum(-700, (entropy[best] - entropy) * independent)).sum()
        limit = self.mean[best] + MAX_DEVIATIONS * (self.variance[best] / independent) ** 0.5
        return self.languages[best], float(score), bool(entropy[best] > limit)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for part in text_slices(batch):
            texts: dict[str, list[np.ndarray]] = {}
            for language, text in zip(part.column("lang").to_pylist(), texts_of(part)):
                texts.setdefault(language, []).append(char_grams(text))
            for language, grams in texts.items():
                found.setdefault(language, []).append(np.unique(np.concatenate(grams), return_counts=True))
        for language, parts in found.items():
            keys, group = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(group, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
            )


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models of all languages in ``labelled`` (text, lang); None if empty."""
    texts = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    if not table.num_rows:
        return None
    lang = table["lang"].combine_chunks().dictionary_encode()
    keys, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    grams = {}
    for code, name in enumerate(lang.dictionary.to_pylist()):
        own = np.flatnonzero(lang.indices.to_numpy() == code)
        own = own[np.argsort(keys[own])]
        grams[name] = keys[own], n[own]
    return LanguageModels(sorted(grams), grams)


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch):
                found = [known.identify(t) if known else (UNKNOWN, 0.0, True) for t in texts_of(part)]
                columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable part number for a document; part 0 is held out."""
    return F.crc32(doc_id.cast("string")) % folds
