"""Whitening of embeddings with Spark's distributed block matrices.

Rows are numbered and centred and become a BlockMatrix. Its transpose times itself is the scatter
matrix, which is as small as a vector is long, so its eigenvectors are found on the driver. A second
product, with the whitening matrix, projects all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.vectors import whole_numbers
from runnel.operators.scan import row_number_by
from runnel.session import shared_root

#: Cells of a block: 8 MB of doubles.
BLOCK = 1 << 20
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix of many rows times itself.

    All blocks of rows meet in the same block of the result. Cutting the middle dimension into as
    many splits as there are blocks keeps them in tasks of their own, which only Spark's JVM method
    offers; the products are then added up before they are shuffled.
    """
    splits = math.ceil(matrix.numRows() / matrix.rowsPerBlock)
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Rows of ``row`` (from 0 without gaps) and ``values`` as blocks of all columns."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(max(1, BLOCK // width), width)


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``row, values`` of a block matrix."""
    frame = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return frame.select(F.col("index").alias("row"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's place along the strongest ``components`` directions, all scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. There is a row per vector
    and component, numbered from 1 by falling variance. ``n`` is the number of vectors;
    ``deviation`` the sum over dimensions of (n * value - sum of all values) squared, exact, null if
    it is beyond 64 bits; ``explained`` the component's share of the variance; ``identity_error`` how far the
    covariance of the whitened values is from the identity at most. Repeated ids are vectors of
    their own, and so are those without an id. Only vectors of the commonest length (the greatest of
    them, if two are as common) take part. Directions without variance have ``whitened`` and
    ``explained`` 0 and don't count for ``identity_error``. Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    common = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if not common or not common["size"]:
        return spark.createDataFrame([], WHITENED)
    width, n = common["size"], common["n"]
    numbered = row_number_by(vectors.where(F.size("vector") == width), [], ["vec_id"], "row")
    rows = numbered.withColumn("row", F.col("row") - 1).checkpoint()
    sums = [r[1] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]

    centred = F.zip_with("vector", F.lit([s / n for s in sums]), lambda x, mean: x - mean)
    matrix = _block_matrix(rows.select("row", centred.alias("values")), n, width)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    strongest = np.argsort(-values, kind="stable")[:components]
    real = values[strongest] > values.max() * width * np.finfo(float).eps
    scales = np.where(real, 1 / np.sqrt(np.where(real, values[strongest], 1)), 0)
    whitening = directions[:, strongest] * scales
    block = ((0, 0), Matrices.dense(width, len(strongest), whitening.flatten(order="F")))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block]), width, len(strongest)))
    error = float(np.abs(_scatter(projected) / n - np.diag(real.astype(float))).max())
    explained = np.where(real, values[strongest], 0) / (values.sum() if real.any() else 1)

    deviation = F.aggregate(
        F.zip_with("vector", F.lit(sums), lambda x, s: (x * n - s).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"),
    )
    known = rows.select("row", "vec_id", deviation.try_cast("bigint").alias("deviation"))
    each = _rows(projected).select("row", F.posexplode("values").alias("place", "whitened"))
    return known.join(each, "row").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist())[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """Embeddings whitened to their eight strongest components, in steps of 1/1024."""
    return whiten(whole_numbers(embeddings, 1024, 100_000))
