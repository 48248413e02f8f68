"""Exact percentiles per key, without sorting the values of a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are narrowed down by their leading bits, in ranges of 2**42, then of 2**21 and then of one value.
RANGES = (42, 21, 0)


def exact_percentile(df: DataFrame, by: Sequence[str], value: str, percent: int, name: str = "percentile") -> DataFrame:
    """``by`` and ``name``: a key's smallest value that at least ``percent`` % of its values don't exceed.

    ``value`` is a whole number; nulls are left out. Equal values are counted first, before the
    shuffle. The counts are then summed in ranges of values, and only the range that holds the
    wanted one is divided further. So the rows of one key are counted by many tasks, and a
    task orders no more than about two million ranges of a key, however many rows it has.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("bigint").alias("value")).agg(F.count("*").alias("n"))
    rank = F.expr(f"(sum(n) * {int(percent)} + 99) div 100")
    found = counts.groupBy(*by).agg(F.greatest(rank, F.lit(1)).alias("rank"), F.lit(0).alias("range"))
    width = 63
    upto = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for bits in RANGES:
        known = found.select(*[F.col(k).alias(f"known_{k}") for k in by], "rank", F.col("range").alias("known_range"))
        same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in by]
        if width < 63:
            same.append(F.shiftright("value", width) == F.col("known_range"))
        within = counts.join(known, reduce(lambda a, b: a & b, same))
        sizes = within.groupBy(*by, F.shiftright("value", bits).alias("range")).agg(F.sum("n").alias("n"), F.first("rank").alias("rank"))
        placed = sizes.withColumn("upto", F.sum("n").over(upto)).where("upto >= rank and upto - n < rank")
        found = placed.select(*by, "range", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        width = bits
    return found.select(*by, F.col("range").alias(name))
