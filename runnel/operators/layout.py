"""Data layout: hash and range partitioning, local sorts, rebalancing and skew profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_partitioned(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Exactly ``n`` partitions; all rows with equal keys share one partition."""
    return df.repartition(n, *keys)


def range_sorted(df: DataFrame, n: int, key: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Up to ``n`` partitions holding disjoint, ascending ranges of ``key``, each sorted locally.

    Range bounds come from a sample of the key, so partitions are balanced by rows, not by
    key values. Rows are sorted only within partitions, never globally.
    """
    return df.repartitionByRange(n, key).sortWithinPartitions(key, *sort_by)


def write_per_partition(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one file per partition, replacing earlier output in ``path``.

    The file writer keeps the incoming partitioning and order, so a range-sorted frame
    stays range-sorted, one ordered file per range.
    """
    df.write.mode("overwrite").format(fmt).save(path)


def rebalanced(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin), e.g. after a selective filter."""
    return df.repartition(n)


def partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows and distinct keys per partition when ``df`` is hash-partitioned by ``key`` into ``n``.

    Shows the skew a hash layout would give, without laying the rows out: they are counted per
    key, combined before the shuffle, and a key's partition follows from its hash.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    partition = F.pmod(F.hash(key), F.lit(n)).alias("partition_id")
    return per_key.groupBy(partition).agg(F.sum("rows").alias("readings"), F.count(key).alias("signals"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Row count of every non-empty partition of ``df`` as it stands."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
