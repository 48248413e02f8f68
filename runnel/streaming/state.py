"""State of a streaming job kept as tables, one version per micro-batch.

A job that runs in ``foreachBatch`` reads the version that the batch before left and writes its
own. A batch replayed after a failure reads the same version again and overwrites what it wrote, so
nothing is counted twice, and a restarted job goes on from the last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.session import path_exists


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows that several outputs need and read them back.

    A cached frame keeps one partition for each shuffle partition, and each output of it as many
    tasks and files; stored rows have as few as their size needs.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class VersionedTable:
    """A table under ``path`` whose version ``n`` is what micro-batch ``n`` left."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; no rows for the first one."""
        if batch_id and path_exists(self.spark, f"{self.path}/v={batch_id - 1}"):
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={batch_id - 1}")
        return self.spark.createDataFrame([], self.schema)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")

    def latest(self) -> DataFrame:
        """The last version there is; no rows before the first batch."""
        batch_id = 0
        while path_exists(self.spark, f"{self.path}/v={batch_id}"):
            batch_id += 1
        return self.before(batch_id)
