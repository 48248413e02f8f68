"""A keyed table in a shared folder, written by micro-batches: a later row replaces an earlier one of its key.

Each micro-batch writes the rows it changes to a folder of its own. All executors write at the same
time, nothing that is already there is written again, and a batch replayed after a failure
overwrites what it wrote. Reading keeps, for every key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import path_exists


class KeyedTable:
    """The table under ``path``; texts in ``keys`` are compared exactly."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> None:
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows``, which hold each key once."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def written(self, batch_id: int) -> DataFrame:
        """The rows that one batch inserted or replaced."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The table's rows now; none before the first batch."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        columns = [c for c in rows.columns if c != "batch"]
        latest = [F.max_by(c, "batch").alias(c) for c in columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*latest).select(*columns)
