"""Exact search for the vectors of greatest inner product, over a vector-approximation file.

Each dimension is cut into 256 cells of equal width, so that a vector has an approximation of one
byte per dimension. A scan of the approximations gives, for each query, the most that a vector's
inner product can be. The exact vectors are then read in the order of these bounds, until the kth
best score is above the bound of all that is left.

Vectors and queries are dealt to a grid: each task searches one part of the vectors for one share
of the queries and passes on no more than k of them per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.llm.vectors import whole_numbers
from runnel.session import ensure_workers_import

CELLS = 256
FOUND = "query_id bigint, vec_id bigint, score bigint"


class Grid:
    """The cells of every dimension: where the first one begins, and how wide they are."""

    def __init__(self, least: list[int], greatest: list[int]) -> None:
        self.least = np.array(least, np.int64)
        self.width = (np.array(greatest, np.int64) - self.least) // CELLS + 1

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.least) // self.width).astype(np.uint8)

    def bounds(self, cells: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """For each query, the most that its inner product with each vector can be."""
        corners = self.least + cells * self.width.astype(np.float64)
        within = np.maximum(queries, 0) @ (self.width - 1.0)
        rounding = np.abs(queries) @ np.abs(corners).max(axis=0, initial=0) * 1e-12
        return queries.astype(np.float64) @ corners.T + (within + rounding)[:, None]


def best(query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of the ``k`` best vectors; those with the bound minus infinity don't count."""
    there = int(np.isfinite(bounds).sum())
    read = min(there, 4 * k)
    while True:
        order = np.argpartition(-bounds, read) if read < len(bounds) else np.argsort(-bounds)
        nearest = order[:read]
        scores = vectors[nearest] @ query
        top = np.lexsort((ids[nearest], -scores))[:k]
        if read == there or bounds[order[read]] < scores[top[-1]]:
            return nearest[top], scores[top]
        read = min(there, 4 * read)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _one_per_id(table: pa.Table) -> pa.Table:
    """Of rows with the same id, the one that comes first in the order of their vectors."""
    ids = table["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    rows = sorted(range(len(ids)), key=lambda i: (ids[i], table["vector"][i].as_py()))
    return table.take([i for n, i in enumerate(rows) if n == 0 or ids[i] != ids[rows[n - 1]]])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, part: int = 8_192, share: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors of greatest inner product.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Equal scores are ranked by
    the smaller id. A query is not compared with vectors of its own id; with fewer than ``k`` others
    it gets them all. Rows without an id take no part; of several rows with one id, the one whose
    vector is the least does. Only vectors of the commonest length (the greatest of them, if two
    are as common) are compared. Scores are 64-bit numbers. ``part`` and ``share`` are the
    numbers of vectors and of queries that a task holds at once.
    """
    ensure_workers_import(vectors.sparkSession)
    sizes = vectors.where("vec_id is not null").groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if not common or not common["size"]:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    kept = (F.col("vec_id").isNotNull()) & (F.size("vector") == common["size"])
    vectors, queries = vectors.where(kept), queries.where(kept)
    ends = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).orderBy("pos").collect()
    grid = Grid([e[1] for e in ends], [e[2] for e in ends])
    parts, shares = math.ceil(common["n"] / part), max(1, math.ceil(queries.count() / share))

    def approximated(batches):
        for batch in batches:
            cells = grid.approximate(_matrix(pa.chunked_array([batch["vector"]]), len(batch))) if len(batch) else []
            yield batch.append_column("cells", pa.array([c.tobytes() for c in cells], pa.binary()))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(held):
            asked, held = _one_per_id(asked), _one_per_id(held)
            ids, exact = held["vec_id"].to_numpy(), _matrix(held["vector"], len(held))
            cells = np.frombuffer(b"".join(held["cells"].to_pylist()), np.uint8).reshape(exact.shape)
            names, wanted = asked["vec_id"].to_numpy(), _matrix(asked["vector"], len(asked))
            for start in range(0, len(names), 256):
                bounds = grid.bounds(cells, wanted[start : start + 256])
                for name, query, bound in zip(names[start:], wanted[start:], bounds, strict=False):
                    bound[ids == name] = -np.inf
                    if np.isfinite(bound).any():
                        places, scores = best(query, bound, ids, exact, k)
                        rows.append((np.full(len(places), name), ids[places], scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    def each(count: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    number = F.xxhash64("vec_id")
    file = vectors.mapInArrow(approximated, "vec_id bigint, vector array<bigint>, cells binary")
    held = file.select("*", F.pmod(number, F.lit(parts)).alias("part"), each(shares).alias("share"))
    asked = queries.select("vec_id", "vector", each(parts).alias("part"), F.pmod(number, F.lit(shares)).alias("share"))
    found = asked.groupBy("part", "share").cogroup(held.groupBy("part", "share")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of every embedding whose id ``every`` divides, in steps of 1/256."""
    vectors = whole_numbers(embeddings, 256)
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
