"""Counts of a whole text from which its quality is judged."""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple

import numpy as np

SYMBOLS = "#*$%&|<>"


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


SPACE, SYMBOL, UPPER = _bytes(" \t\n\v\f\r"), _bytes(SYMBOLS), _bytes(string.ascii_uppercase)
LETTER, MARK = _bytes(string.ascii_letters), _bytes(string.punctuation)


class TextStatistics(NamedTuple):
    """Words are runs of anything but ASCII white space."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters of SYMBOLS
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words in three-word windows that stand in the text more than once
    n_short_words: int  # words of up to three bytes
    n_upper: int  # A-Z
    n_letters: int  # A-Z and a-z
    n_marks: int  # ASCII punctuation


def text_statistics(text: str | None) -> TextStatistics:
    """The counts of a text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return TextStatistics(
        len(words),
        len(text) - int(seen[SPACE].sum()),
        int(seen[SYMBOL].sum()),
        len(lines) - len(set(lines)),
        _repeated(words),
        sum(len(w) <= 3 for w in words),
        int(seen[UPPER].sum()),
        int(seen[LETTER].sum()),
        int(seen[MARK].sum()),
    )


def _repeated(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


#: Counts of ordinary prose, a word at a time: added to every text so that the shares of very
#: short ones don't stray far by chance.
ORDINARY_WORD = TextStatistics(1, 5, 0, 0, 0, 0.3, 0.1, 4.7, 0.15)


def transformed(counts: np.ndarray, ordinary_words: int = 30) -> np.ndarray:
    """Rows of TextStatistics as features whose spread is alike in short and long texts.

    Shares become angles (the arcsine of the root), which evens out their variance.
    """
    counts = np.asarray(counts, float).reshape(-1, len(ORDINARY_WORD)) + ordinary_words * np.array(ORDINARY_WORD)
    n = TextStatistics(*counts.T)

    def angle(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.clip(part / whole, 0, 1)))

    return np.column_stack([
        np.log(n.word_chars / n.n_words),
        angle(n.n_symbols, n.word_chars),
        angle(n.n_upper, n.n_letters),
        angle(n.n_marks, n.word_chars),
        angle(n.n_short_words, n.n_words),
        angle(n.n_repeat_words, n.n_words),
    ])


#: By how much each feature of a good text may differ from others' without a meaning.
TOLERANCE = np.array([0.05, 0.05, 0.05, 0.05, 0.1, 0.25])
