"""Work on texts that repeats word by word, done once for each recent word.

Most of a corpus is words seen before. Byte-pair tokenizers never join the characters on both
sides of a blank, nor a letter with the punctuation after it, so what they make of a text is
the sum of what they make of such stretches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Any

LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters, then nothing or something that starts with an ASCII non-letter.
PLAIN_WORD = re.compile(rf"([{LATIN}]+)([\x00-@\[-`{{-\x7f].*)?", re.DOTALL)
#: Punctuation that ends a line, and the word that starts the next.
NEXT_LINE = re.compile(rf"([!-/:-@\[-`{{-~]*\n)([{LATIN}]+)(?=[\x00-@\[-`{{-\x7f]|\Z)")
#: A blank after other white space: the two may share a token.
WIDE_GAP = re.compile(r"\s ")


class WordCache(dict):
    """``cache[word]`` gives ``compute(word)``, remembering recent words.

    Two generations bound the memory: when the young one is full it becomes the old one, and
    words that are still in use move back as they are met.
    """

    def __init__(self, compute: Callable[[str], Any], size: int = 400_000):
        super().__init__()
        self.compute = compute
        self.size = size
        self.old: dict[str, Any] = {}

    def __missing__(self, word: str) -> Any:
        found = self.old.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= 64:
            self[word] = found
        return found

    def trim(self) -> None:
        """Call between texts: start a new generation when the young one is full."""
        if len(self) > self.size:
            self.old = dict(self)
            self.clear()


class WordByWord:
    """The sum of a value over the stretches of a text.

    Subclasses say what the value of any stretch is (``stretch``), give a quicker way for a
    word of Latin letters (``letters``), and add values up (``add``).
    """

    def __init__(self) -> None:
        self.words = WordCache(self._word)
        self.tails = WordCache(self._tail, 50_000)

    def stretch(self, text: str) -> Any:
        raise NotImplementedError

    def letters(self, word: str, after_blank: bool) -> Any:
        raise NotImplementedError

    def add(self, values: Iterable[Any]) -> Any:
        return sum(values)

    def _word(self, word: str) -> Any:
        """The value of a blank and the word after it."""
        if word.isascii() and word.isalpha():
            return self.letters(word, True)
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.stretch(" " + word)
        return self.words[plain[1]] + self.tails[plain[2]] if plain[2] else self.letters(word, True)

    def _tail(self, tail: str) -> Any:
        """The value of what follows the letters of a word."""
        parts, start = [], 0
        while line := NEXT_LINE.match(tail, start):
            if len(line[0]) == len(tail):
                return self.add([self.stretch(line[1]), self.letters(line[2], False)])
            parts.append(self.tails[line[0]])
            start = line.end()
        if not start:
            return self.stretch(tail)
        return self.add([*parts, self.tails[tail[start:]]] if start < len(tail) else parts)

    def total(self, text: str) -> Any:
        if WIDE_GAP.search(text):
            return self.stretch(text)
        first, *rest = text.split(" ")
        total = self.add([self.stretch(first), *map(self.words.__getitem__, rest)])
        self.words.trim()
        self.tails.trim()
        return total
