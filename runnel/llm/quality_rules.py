"""Quality rules that learn what is ordinary for each language and source.

A text's statistics form a vector. For every group of documents, the minimum covariance
determinant estimate describes the vectors of its most alike three quarters, so that junk
doesn't widen the picture of what is ordinary. Documents far from it, by Mahalanobis distance,
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.text_statistics import TOLERANCE, TextStatistics, text_statistics, transformed
from runnel.operators.joins import checked_broadcast
from runnel.session import ensure_workers_import, shared_root

P = len(TOLERANCE)
#: The 99th percentile of the chi-squared distribution with as many degrees of freedom as features.
CUTOFF = 16.81


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts of TextStatistics and the feature vector ``x``."""
    fields = ", ".join(f"{name} bigint" for name in TextStatistics._fields)

    @F.pandas_udf(f"{fields}, x array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, len(TextStatistics._fields))
        return pd.DataFrame(counts, columns=TextStatistics._fields).assign(x=[*transformed(counts)])

    return docs.select("doc_id", "lang", "source", measure("text").alias("m")).select("doc_id", "lang", "source", "m.*")


def distance(x: Column, center: Column, whiten: Column) -> Column:
    """Squared Mahalanobis distance; ``whiten`` is the inverse Cholesky factor, row by row."""
    off = [x[i] - center[i] for i in range(P)]
    rows = [sum((whiten[i * P + j] * off[j] for j in range(1, i + 1)), whiten[i * P] * off[0]) for i in range(P)]
    return sum((r * r for r in rows[1:]), rows[0] * rows[0])


def shapes(moments: DataFrame) -> DataFrame:
    """``key, n, center, whiten`` from ``key, n, mean, square`` (the mean of x times x)."""

    def shape(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, n, mean, square in batch.itertuples(index=False):
                spread = np.reshape(square, (P, P)) - np.outer(mean, mean) + np.diag(TOLERANCE**2)
                rows.append((key, n, mean, np.linalg.inv(np.linalg.cholesky(spread)).ravel()))
            yield pd.DataFrame(rows, columns=["key", "n", "center", "whiten"])

    return moments.mapInPandas(shape, "key bigint, n bigint, center array<double>, whiten array<double>")


def ordinary_shapes(rows: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum covariance determinant estimates ``key, n, center, whiten`` of ``key, x``.

    It starts from medians and quartiles. Each step keeps the ``core`` share of a group that is
    closest to the estimate and takes the mean and covariance of those rows as the next one,
    which never has a larger determinant. All rows count, as sums made before any shuffle.
    """
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 10_000) for i in range(P)]
    start = rows.groupBy("key").agg(F.count("*").alias("n"), F.array(*quartiles).alias("q"))
    mean = F.transform("q", lambda q: q[1])
    square = [
        F.col("q")[i][1] * F.col("q")[j][1] + (F.pow((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349, 2) if i == j else 0)
        for i in range(P) for j in range(P)
    ]
    found = shapes(start.select("key", "n", mean.alias("mean"), F.array(*square).alias("square"))).checkpoint()
    products = F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(P) for j in range(P)])
    for _ in range(steps):
        near = rows.join(checked_broadcast(found), "key").select("key", "n", "x", distance(F.col("x"), F.col("center"), F.col("whiten")).alias("d"))
        limits = near.groupBy("key").agg(F.percentile_approx("d", core, 10_000).alias("limit")).checkpoint()
        close = near.join(checked_broadcast(limits), "key").where("d <= limit").groupBy("key")
        moments = close.agg(F.first("n").alias("n"), F.array(*[F.avg(F.col("x")[i]) for i in range(P)]).alias("mean"), products.alias("square"))
        found = shapes(moments).checkpoint()
    return found


def judged(docs: DataFrame, least_group: int = 200) -> DataFrame:
    """One row for each document with its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows. Other documents are kept if they are ordinary for their language and source. Where
    that group has fewer than ``least_group`` documents, those of the language count, or else
    all; with fewer in the whole table, all that pass the base rules are kept. Nulls are a
    language or source of their own, and a null text counts as empty.
    """
    ensure_workers_import(docs.sparkSession)
    shared_root(docs.sparkSession)
    lang, source = ([F.col(c).isNull(), F.col(c)] for c in ("lang", "source"))
    keys = [F.xxhash64(F.lit(2), *lang, *source), F.xxhash64(F.lit(1), *lang), F.xxhash64(F.lit(0))]
    rows = measured(docs.select("doc_id", "text", "lang", "source")).withColumn("keys", F.array(*keys)).checkpoint()
    found = ordinary_shapes(rows.select(F.explode("keys").alias("key"), "x")).where(F.col("n") >= least_group)
    for level in range(3):
        shape = found.select(F.col("key").alias(f"k{level}"), F.struct("center", "whiten").alias(f"s{level}"))
        rows = rows.join(checked_broadcast(shape), F.col("keys")[level] == F.col(f"k{level}"), "left").drop(f"k{level}")
    shape = F.coalesce("s0", "s1", "s2")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = distance(F.col("x"), shape["center"], shape["whiten"])
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), far.alias("distance"),
        (~failed & (F.coalesce(far, F.lit(0.0)) <= CUTOFF)).alias("kept"),
    )
