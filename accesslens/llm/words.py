"""Hashes of words and word shingles, for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lowered.  A
word's hash is a polynomial in its bytes modulo 2**64: differences of prefix
sums over the joined texts give the hashes of all words without a loop.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Powers kept at least, as an exponent of 2: enough for a small slice of texts.
MIN_POWERS = 19
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = pow(int(_ODD), -1, 1 << 64)
    up, down = np.full(size, _ODD), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which :func:`run_hashes` takes the hash of any run of bytes."""
    up, _ = _powers(1 << max(MIN_POWERS, len(raw).bit_length()))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[: len(raw)], dtype=np.uint64)))


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _powers(1 << max(MIN_POWERS, (len(sums) - 1).bit_length()))
    return mixed((sums[end] - sums[start]) * down[start])


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words, in order."""
    raw = [t.encode() for t in texts]
    joined = np.frombuffer(b"\n".join(raw).lower() + b"\n", np.uint8)
    inside = np.concatenate(([False], _IS_WORD[joined]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = run_hashes(prefix_sums(joined), start, end)
    ends = np.cumsum([len(r) + 1 for r in raw])
    return np.split(hashes, np.searchsorted(start, ends[:-1]))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words; a shorter text is
    one shingle, and a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mixed(out * _ODD + words[k : len(words) - size + 1 + k])
    return np.unique(out)
