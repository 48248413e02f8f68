"""Vector search and whitening against plain versions in memory."""

from __future__ import annotations

import math

import numpy as np
import pytest

from runnel.llm.vector_search import nearest, nearest_embeddings
from runnel.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, vector string"
ODD = [None, [], [1.0, None, 0.0], [float("nan"), 0.0, 1.0], [0.0, float("-inf"), 1.0], [1.0, 2.0]]


def table(spark, vectors, odd=()):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, None) for i, v in enumerate(odd)], SCHEMA)


def invented(n: int, width: int) -> np.ndarray:
    """Vectors in clusters, with a large group of copies and one of near copies."""
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(7, width))
    vectors = centres[dice.integers(0, 7, n)] + 0.3 * dice.normal(size=(n, width))
    vectors[: n // 4] = vectors[0]
    vectors[n // 4 : n // 2] = vectors[0] + 0.002 * dice.normal(size=(n // 4, width))
    return vectors.astype(np.float32)


def plain_nearest(vectors: np.ndarray, every: int, k: int) -> list[tuple]:
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    out = []
    for q in range(0, len(whole), every):
        scores = whole @ whole[q]
        others = sorted((i for i in range(len(whole)) if i != q), key=lambda i: (-scores[i], i))[:k]
        out += [(q, rank, i, int(scores[i])) for rank, i in enumerate(others, 1)]
    return out


@pytest.mark.parametrize(("n", "width"), [(900, 12), (4, 3), (1, 3)])
def test_search_finds_what_a_full_comparison_finds(spark, n, width):
    vectors = invented(n, width)
    found = nearest_embeddings(table(spark, vectors, ODD[:5]), every=3 if n > 4 else 2)
    assert sorted(map(tuple, found.collect())) == plain_nearest(vectors, 3 if n > 4 else 2, 5)


def test_search_over_many_parts_and_shares(spark):
    vectors = invented(300, 4)
    whole = spark.createDataFrame([(i, [math.floor(float(x) * 256) for x in v]) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    found = nearest(whole, whole.where("vec_id % 2 = 0"), k=3, part=40, share=50)
    assert sorted(map(tuple, found.collect())) == plain_nearest(vectors, 2, 3)


def test_search_with_repeated_ids_and_other_lengths(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (1, [9, 9]), (2, [2, 1]), (2, [2, 1]), (3, [0, 5]), (None, [9, 9]), (4, [7]), (4, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = sorted(map(tuple, nearest(vectors, vectors.where("vec_id = 1")).collect()))
    assert found == [(1, 1, 2, 2), (1, 2, 3, 0)]
    assert nearest(vectors.limit(0), vectors).collect() == []
    assert nearest(vectors, vectors.limit(0)).collect() == []


def plain_whitening(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    x = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    deviations = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum(), deviations


def test_whitened_values_equal_a_plain_version(spark):
    vectors = invented(500, 10)
    rows = whitened_embeddings(table(spark, vectors, ODD[2:5])).collect()
    expected, explained, deviations = plain_whitening(vectors)
    assert len(rows) == 500 * 8 and {r["n"] for r in rows} == {500}
    found = np.zeros((500, 8))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == deviations[r["vec_id"]]
        assert math.isclose(r["explained"], explained[r["component"] - 1], rel_tol=1e-9)
        assert 0 <= r["identity_error"] < 1e-9
    signs = np.sign((found * expected[:, :8]).sum(axis=0))
    assert np.allclose(found * signs, expected[:, :8], atol=1e-7)


def test_whitening_of_few_and_odd_vectors(spark):
    assert whitened_embeddings(table(spark, [])).collect() == []
    assert whitened_embeddings(table(spark, [], ODD[:5])).collect() == []
    alone = whitened_embeddings(table(spark, [[1, 2, 3]])).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in alone] == [
        (c, 1, 0, 0.0, 0.0, 0.0) for c in (1, 2, 3)
    ]
    repeated = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (None, [4, 0]), (2, [4, 0]), (3, [5])], "vec_id bigint, vector array<bigint>")
    rows = sorted(whiten(repeated).where("component = 1").collect(), key=lambda r: r["vec_id"] or 0)
    assert [r["vec_id"] for r in rows] == [None, 1, 1, 2] and {round(abs(r["whitened"]), 9) for r in rows} == {1.0}
