"""Generated inputs: counter streams and seeded order tables.

Both are computed from row numbers with hash functions, so they are distributed (each
task generates its own slice), reproducible for a given seed, and need no driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_stream(spark: SparkSession, instances: int = 1, rows_per_batch: int = 10, partitions: int | None = None) -> DataFrame:
    """A stream where each of ``instances`` parallel sources emits 1, 2, 3, ... in turn.

    Every value therefore appears ``instances`` times, tagged with its ``instance``. Uses the
    ``rate-micro-batch`` source, which produces a fixed number of rows per micro-batch
    independent of wall-clock time.
    """
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .option("numPartitions", str(partitions or max(1, instances)))
        .load()
    )
    return rate.select(
        (F.col("value") + 1).alias("value"),
        F.explode(F.sequence(F.lit(0), F.lit(instances - 1))).alias("instance"),
    )


def _uniform(seed: int, salt: str, col: str = "id") -> F.Column:
    """A reproducible value in [0, 1) from the row number."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(col))
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000


def generate_orders(
    spark: SparkSession,
    rows: int,
    users: int = 3,
    max_money: int = 100,
    start_ms: int = 0,
    step_ms: int = 1_000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """A seeded table of orders: UUID-style id, user 0..users-1, money 0..max_money, create time.

    Order ``i`` is created at ``start_ms + i * step_ms``. Each partition of ``spark.range``
    generates its own rows.
    """
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    md5 = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")))
    order_id = F.concat_ws(
        "-", F.substring(md5, 1, 8), F.substring(md5, 9, 4), F.substring(md5, 13, 4), F.substring(md5, 17, 4), F.substring(md5, 21, 12)
    )
    return ids.select(
        order_id.alias("order_id"),
        F.floor(_uniform(seed, "user") * users).cast("bigint").alias("user_id"),
        F.floor(_uniform(seed, "money") * (max_money + 1)).cast("bigint").alias("money"),
        (F.lit(start_ms) + F.col("id") * step_ms).cast("bigint").alias("create_ms"),
    )
