"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BLOCK = 1 << 16
_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    return np.multiply.accumulate(np.array([1] + [base] * (n - 1), np.uint64))


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _PLACES[0]
    x = (x ^ (x >> np.uint64(27))) * _PLACES[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text; words are parted by ASCII white space.

    A word's hash is the difference of two running sums of its bytes times the powers of a
    base, so no word is touched on its own. Long texts go in blocks that end between words.
    """
    done = []
    while len(text) > BLOCK:
        cut = max(text.rfind(c, 1, BLOCK) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut < 0:
            break
        done.append(_hashes(text[:cut]))
        text = text[cut:]
    return np.concatenate([*done, _hashes(text)])


def _hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    up, down = (_UP, _DOWN) if len(data) <= BLOCK else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    word = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, n: int = 3) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``n`` words, A-Z in lower case.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    n_words = min(n, len(words))
    windows = len(words) - n_words + 1
    total = np.full(windows, n_words, np.uint64)
    for k in range(n_words):
        total = mixed(total + words[k : k + windows] * _PLACES[2])
    return np.unique(total)


def minwise(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each odd multiplier, the shingle set's smallest value under that hash (32 bits)."""
    mins = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        mins = np.minimum(mins, (shingles[None, i : i + 1024] * multipliers[:, None]).min(axis=1))
    return (mixed(mins) >> np.uint64(32)).astype(np.uint32)
