"""Consuming a message log as a stream into an exactly-once table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import scratch_path
from runnel.sources import log as log_source
from runnel.streaming.runner import run_until_exhausted


def consume_log(
    spark: SparkSession,
    topic_path: str,
    work_dir: str | None = None,
    brokers: str | None = None,
    committed_only: bool = False,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Read every record of a topic from the earliest position into a Parquet table.

    The read position is kept in the query's checkpoint (not in a consumer group) and is
    committed together with the output batch, so a restart on the same ``work_dir``
    continues without loss or repeats. Values are text and are not parsed.
    """
    work_dir = work_dir or scratch_path(spark, "log_consumer")
    stream = log_source.read_stream(spark, topic_path, brokers=brokers, committed_only=committed_only)
    records = stream.select(
        F.col("partition").alias("log_partition"),
        F.col("offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value"),
    )
    out = f"{work_dir}/out"
    writer = records.writeStream.format("parquet").option("path", out).outputMode("append")
    run_until_exhausted(writer, f"{work_dir}/checkpoint", stop_after_batches)
    return spark.read.parquet(out)
