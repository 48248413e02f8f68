"""Quality of texts by regularised quadratic discriminant analysis.

Texts of either label are taken as normally distributed around their own mean, with their own
covariance. The score compares how likely the two make a text's statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.text_statistics import TOLERANCE, text_statistics, transformed
from runnel.llm.training import fold, training_documents
from runnel.session import ensure_workers_import

KEEP = 0.3


@dataclass(frozen=True)
class Discriminant:
    """For labels 0 and 1: means, inverse Cholesky factors of the covariances, log priors.

    Factors are computed once; a score takes two small matrix products.
    """

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrink: float = 0.05) -> Discriminant | None:
        """Covariances are drawn towards their diagonal by ``shrink`` and never fall below the
        features' tolerance. None unless there are rows of both labels."""
        if not {0, 1} <= {*y.tolist()}:
            return None
        means, whiten, offsets = [], [], []
        for label in (0, 1):
            rows = x[y == label]
            spread = np.cov(rows.T, bias=True)
            spread = (1 - shrink) * spread + shrink * np.diag(np.diag(spread)) + np.diag((TOLERANCE / 2) ** 2)
            factor = np.linalg.cholesky(spread)
            means.append(rows.mean(axis=0))
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log(len(rows) / len(x)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        density = [o - 0.5 * np.square((x - m) @ w.T).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def features(texts: pd.Series) -> np.ndarray:
    return transformed(np.array([text_statistics(t) for t in texts]))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> Discriminant | None:
    """Learn from ``labels.quality`` with at most ``most`` labelled documents."""
    ensure_workers_import(docs.sparkSession)
    measure = F.pandas_udf(lambda texts: pd.Series([*features(texts)], dtype=object), "array<double>")
    rows = training_documents(docs, labels, "quality", most).select(measure("text").alias("x"), "label").toPandas()
    return Discriminant.fit(np.array(rows["x"].tolist()), rows["label"].to_numpy())


def quality_score(model: Discriminant | None, text: str = "text") -> Column:
    """The score of a text column: 0 to 1, higher for better texts; null texts count as empty.

    Without a model every text gets 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(texts)) if model and len(texts) else [0.5] * len(texts), dtype=float)

    return score(text)


def scored_quality(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, repeated rows included.

    Documents with ``held_out`` were not learned from. ``predicted`` is 1 from a score of 0.3.
    """
    model = fit_quality(docs, labels, most)
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
