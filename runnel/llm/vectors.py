"""Embedding vectors as whole numbers, without those that hold nulls or are not finite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_numbers(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id, vector``: each component c of ``embedding`` as floor(scale * c) + shift.

    Vectors that are null or hold a null, an infinite or a not-a-number component are left out.
    """

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    values = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", values.alias("values")).where(F.forall("values", finite))
    return usable.select("vec_id", F.transform("values", lambda c: F.floor(c * scale) + F.lit(shift).cast("bigint")).alias("vector"))
