"""Counting byte-pair tokens without producing them.

A word starts as one symbol per byte. A heap holds its adjacent pairs by merge rank and a
linked list joins the symbols that are left; each pair popped merges two symbols into one, so
the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import functools
import json
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.caching import WordByWord
from runnel.session import ensure_workers_import

#: Unicode white space, and the split of byte-level vocabularies into words.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every possible merge, lowest rank first, is done."""
    n = left = len(symbols)
    rank_of = ranks.get
    # One number holds rank and place, so that equal ranks merge from the left.
    heap = [r * n + i for i, r in enumerate(map(rank_of, zip(symbols, symbols[1:], strict=False))) if r is not None]
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        rank, i = divmod(heappop(heap), n)
        j = after[i]
        if j >= n or rank_of((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged meanwhile
        symbols[i] = merged = symbols[i] + symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        after[j] = n
        left -= 1
        if k < n:
            before[k] = i
            if (rank := rank_of((merged, symbols[k]))) is not None:
                heappush(heap, rank * n + i)
        if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
            heappush(heap, rank * n + h)
    return left


class TokenCounter(WordByWord):
    """Counts tokens by a byte-level BPE file (``.json``) of the tokenizers library."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def _piece(self, piece: str) -> int:
        return count_after_merges(list(piece.encode().decode("latin-1").translate(self.symbols)), self.ranks)

    def letters(self, word: str, after_blank: bool) -> int:
        return self._piece(" " + word if after_blank else word)

    def stretch(self, text: str) -> int:
        """Special strings count as one token each, and split what is around them."""
        plain = self.special.split(text)
        return len(plain) - 1 + sum(self._piece(p) for part in plain for p in WORDS.findall(part))


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once in each Python worker."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    One output row for each input row, repeated rows and null ids included. A null text counts
    as empty: no bytes, no tokens. ``over_limit`` is true above ``limit`` tokens.
    """
    ensure_workers_import(docs.sparkSession)

    @F.pandas_udf("bigint")
    def n_tokens(texts: pd.Series) -> pd.Series:
        counter = token_counter(vocabulary)
        return pd.Series([counter.total(t or "") for t in texts], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
