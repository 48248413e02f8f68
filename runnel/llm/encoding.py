"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

Ids are remembered word by word, so only new words reach the library. Whether that is exact
for a tokenizer is tested on a few probes when its file is loaded; others encode each text as
a whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

from runnel.llm.caching import LATIN, WordByWord

PROBES = ("One two, three's 42 café!! Über\nNext line.", " lead and trail ", "<|endoftext|> a <|endoftext|>", "x")


class TextEncoder(WordByWord):
    """Encodes texts to little-endian ids of ``dtype`` (two bytes each if the vocabulary allows)."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        letters = [chr(c) for c in range(0x41, 0x100) if re.fullmatch(f"[{LATIN}]", chr(c))]
        self.symbols = str.maketrans({c: self._symbols(c) for c in letters})
        self.blank = self._symbols(" a").removesuffix("a")
        self.by_word = all(self.total(p) == self.stretch(p) for p in PROBES)

    def _symbols(self, text: str) -> str:
        """The text as the tokenizer's merge model sees it."""
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return "".join(s for s, _ in t.pre_tokenizer.pre_tokenize_str(text)) if t.pre_tokenizer else text

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def stretch(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids) if text else b""

    def letters(self, word: str, after_blank: bool) -> bytes:
        symbols = self.blank * after_blank + word.translate(self.symbols)
        return self._pack([t.id for t in self.tokenizer.model.tokenize(symbols)])

    def add(self, values: list[bytes]) -> bytes:
        return b"".join(values)

    def encode(self, text: str) -> bytes:
        return self.total(text) if self.by_word else self.stretch(text)


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
