"""Toxicity by class-conditional Kneser-Ney models of characters.

Two models give the probability of each character after the three before it: one learned from
toxic texts, one from ordinary ones. Both discount their counts. The ordinary model leaves the
rest to a shared one of all documents, and the toxic model, which has fewer texts, to the
ordinary one, so a spelling that neither label has seen weighs nothing. A text's score comes
from the mean log ratio of the two, from the ratios of its most telling words, which a long text
would otherwise drown, and from its length, calibrated on documents that the counts have not
seen. Words are compared without the marks and digits that decorate them.

The shared model counts in how many different words of the corpus a spelling occurs. Those
tables grow with the corpus and stay distributed; only what the labelled documents spell is
looked up in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.training import fold, training_documents
from runnel.session import ensure_workers_import, shared_root

ORDER = 4
GAP = " " * (ORDER - 1)
DISCOUNT = 0.75
#: Grams or words that a task holds before it passes them on.
HELD = 1 << 20
#: The last three units of a gram.
ENDING = np.uint64((1 << 16 * (ORDER - 1)) - 1)
#: The three blanks before a word's first unit.
OPENING = np.uint64(0x0020_0020_0020)
#: Digits and punctuation: ASCII, Latin-1, general, CJK and full-width.
MARKS = re.compile("[!-@\\[-`{-~\u00a1-\u00bf\u2010-\u205e\u3000-\u303f\uff01-\uff20]+")
#: How many of a text's most telling words count on their own.
TELLING = 3


def words(text: str | None) -> list[str]:
    """A text's words in lower case, without digits and punctuation."""
    return MARKS.sub(" ", (text or "").lower()).split()


def grams(text: str | None, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """The grams within a text's words, block by block: four UTF-16 units in one number each.

    The words have blanks around them, so a word has a gram for each of its units and one for its end.
    """
    units = np.frombuffer(GAP.join(["", *words(text), ""]).encode("utf-16-le"), "<u2")
    for start in range(0, len(units) - ORDER + 1, block):
        s = units[start : start + block + ORDER - 1].astype(np.uint64)
        n = len(s) - ORDER + 1
        within = (s[ORDER - 2 : -1] != 32) | (s[ORDER - 1 :] != 32)
        yield sum(s[k : k + n] << np.uint64(16 * (ORDER - 1 - k)) for k in range(ORDER))[within]


def in_portions(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays joined to ones of about HELD numbers."""
    waiting, held = [], 0
    for part in parts:
        waiting.append(part)
        held += len(part)
        if held > HELD:
            yield np.concatenate(waiting)
            waiting, held = [], 0
    if waiting:
        yield np.concatenate(waiting)


def gram_counts(rows: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: how often each gram stands in the texts of either ``label``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                for met in in_portions(g for text in texts for g in grams(text)):
                    gram, n = np.unique(met, return_counts=True)
                    yield pd.DataFrame({"gram": gram.view(np.int64), "label": label, "n": n})

    found = rows.select("text", "label").mapInPandas(count, "gram bigint, label int, n bigint")
    by_label = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(c) for k, c in ((1, "toxic"), (0, "ordinary"))]
    return found.groupBy("gram").agg(*by_label)


def word_spellings(docs: DataFrame) -> DataFrame:
    """``ending, n_words``: in how many different words the last three units of a gram stand.

    Unlike the characters that can stand before them, words never run out as a corpus grows.
    """

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[str] = set()
        for batch in batches:
            for text in batch["text"]:
                met.update(words(text))
                if len(met) > HELD:
                    yield pd.DataFrame({"text": list(met)})
                    met.clear()
        yield pd.DataFrame({"text": list(met)}, dtype=object)

    def endings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for met in grams(" ".join(batch["text"])):
                ending, n = np.unique(met & ENDING, return_counts=True)
                yield pd.DataFrame({"ending": ending.view(np.int64), "n": n})

    spelled = docs.select("text").mapInPandas(distinct_words, "text string").distinct().mapInPandas(endings, "ending bigint, n bigint")
    return spelled.groupBy("ending").agg(F.sum("n").alias("n_words"))


def with_shared(counts: DataFrame, spellings: DataFrame) -> DataFrame:
    """``counts`` with ``shared``: how likely a gram's last unit follows the two before it in a word."""
    spellings = spellings.withColumn("pair", F.shiftrightunsigned("ending", 16)).checkpoint()
    pairs = spellings.groupBy("pair").agg(F.sum("n_words").alias("n_pair"))
    ending = F.col("gram").bitwiseAND(F.lit(int(ENDING)))
    found = counts.withColumn("ending", ending).join(spellings, "ending").join(pairs, "pair")
    return found.select("gram", "toxic", "ordinary", (F.col("n_words") / F.col("n_pair")).alias("shared"))


def backed_off(counts: np.ndarray, context: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney probabilities of each gram's last unit, and the share each context hands down.

    Counts lose DISCOUNT each; a context hands what it lost to the ``lower`` probabilities,
    which also stand for contexts without counts. ``context`` numbers the grams' contexts.
    """
    total, kinds = np.bincount(context, counts), np.bincount(context, counts > 0)
    handed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context] + handed[context] * lower, handed


@dataclass
class ToxicityModel:
    """Log ratios of toxic over ordinary probability by gram, and by context for other grams."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(TELLING + 3))

    def log_ratios(self, g: np.ndarray) -> np.ndarray:
        """The log ratio of each gram; one without counts has what its context hands down."""
        order = np.argsort(g)  # neighbours are found faster
        g = g[order]
        at = np.minimum(np.searchsorted(self.grams, g), len(self.grams) - 1)
        known = self.grams[at] == g
        found = np.where(known, self.ratios[at], 0.0)
        context = g[~known] >> np.uint64(16)
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        found[~known] = np.where(self.contexts[at] == context, self.context_ratios[at], 0.0)
        ratios = np.empty_like(found)
        ratios[order] = found
        return ratios

    def inputs(self, text: str | None) -> list[float]:
        """The mean log ratio of a text's characters, the logarithm of their number, and the
        log ratios of the most telling words, greatest first and 0 at least."""
        total, n, highest, word = 0.0, 0, np.zeros(TELLING), 0.0
        for g in grams(text):
            ratios = self.log_ratios(g)
            total += float(ratios.sum())
            n += len(g)
            # The last word of a block may go on in the next one.
            sums = np.add.reduceat(np.append(word, ratios), np.append(0, np.flatnonzero(g >> np.uint64(16) == OPENING) + 1))
            word = float(sums[-1])
            highest = np.sort(np.append(highest, sums[:-1]))[-TELLING:]
        highest = np.sort(np.append(highest, word))[-TELLING:]
        return [total / max(n, 1), float(np.log1p(n)), *highest[::-1].tolist()]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, [*self.inputs(text), 1.0]), -500, 500))))


def calibrated(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of the columns of x, and an offset, of the logistic curve of y, a little drawn to a flat one."""
    middle, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    design = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    weights, pull = np.zeros(design.shape[1]), np.diag([1e-2] * x.shape[1] + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + pull
        step = np.linalg.solve(hessian, design.T @ (y - p) - pull @ weights)
        weights = weights + step * min(1.0, 5 / max(float(np.abs(step).max()), 1e-9))
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ middle)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> ToxicityModel | None:
    """Learn from ``labels.toxic`` with at most ``most`` labelled documents.

    The shared counts cover every document of ``docs``. One part in four of the labelled
    documents only calibrates. None unless both labels have documents in either part.
    """
    ensure_workers_import(docs.sparkSession)
    shared_root(docs.sparkSession)
    rows = training_documents(docs, labels, "toxic", most)
    counts = gram_counts(rows.where(fold(F.col("doc_id")) > 1))
    # Bounded by the labelled documents.
    known = with_shared(counts, word_spellings(docs)).toPandas()
    if not known["toxic"].any() or not known["ordinary"].any():
        return None
    known["gram"] = known["gram"].to_numpy().view(np.uint64)
    known = known.sort_values("gram")
    gram = known["gram"].to_numpy()
    contexts, context = np.unique(gram >> np.uint64(16), return_inverse=True)
    ordinary, _ = backed_off(known["ordinary"].to_numpy(), context, known["shared"].to_numpy())
    toxic, handed = backed_off(known["toxic"].to_numpy(), context, ordinary)
    model = ToxicityModel(gram, np.log(toxic / ordinary), contexts, np.log(handed))
    inputs = F.pandas_udf(lambda texts: pd.Series([model.inputs(t) for t in texts], dtype=object), "array<double>")
    seen = rows.where(fold(F.col("doc_id")) == 1).select(inputs("text").alias("inputs"), "label").toPandas()
    if seen["label"].nunique() < 2:
        return None
    model.weights = calibrated(np.stack(seen["inputs"]), seen["label"].to_numpy())
    return model


def toxicity_score(model: ToxicityModel | None, text: str = "text") -> Column:
    """The score of a text column: 0 to 1, higher for toxic texts; null texts count as empty.

    Without a model every text gets 0.
    """
    return F.pandas_udf(lambda texts: pd.Series([model.score(t) if model else 0.0 for t in texts], dtype=float), "double")(text)


def scored_toxicity(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, repeated rows included.

    Documents with ``held_out`` were not learned from. ``predicted`` is 1 from a score of 0.5.
    """
    model = fit_toxicity(docs, labels, most)
    scored = docs.select("doc_id", toxicity_score(model).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
