"""Streaming jobs that replay the project's feeds through Structured Streaming.

Each job reads a feed with the replay source (``runnel.sources.replay``) in ``seq`` order,
runs the stream until the feed is exhausted, and returns what its sink holds at the end.
Checkpoints, sink folders and database files live under the session's shared root, so a
job restarted on the same ``work_dir`` resumes from its saved position and state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.replay import prepare_replay, replay_stream
from runnel.session import scratch_path
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.tables import table_path


def replay_to_parquet(
    spark: SparkSession,
    source_table: str,
    transform,
    work_dir: str,
    rows_per_batch: int | None = None,
    stop_after_batches: int | None = None,
    columns: Sequence[str] | None = None,
) -> str:
    """Replay ``columns`` (default: all) of ``source_table``, apply ``transform`` and append to an exactly-once Parquet sink.

    Returns the sink folder. The file sink records committed batches in its metadata log,
    so a replayed batch is never visible twice to readers of the folder.
    """
    options = prepare_replay(spark, source_table, "seq", rows_per_batch, f"{work_dir}/replay", columns)
    stream = transform(replay_stream(spark, options, columns))
    out = f"{work_dir}/out"
    writer = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    run_until_exhausted(writer, f"{work_dir}/checkpoint", stop_after_batches)
    return out


def stream_replay_bounded(
    spark: SparkSession, folder: str, rows_per_batch: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """``order_feed`` replayed as a stream in seq order, ``rows_per_batch`` rows a batch, to its end."""
    work_dir = work_dir or scratch_path(spark, "order_replay")
    out = replay_to_parquet(spark, table_path(folder, "order_feed"), lambda s: s, work_dir, rows_per_batch)
    return spark.read.parquet(out).select("seq", "arrival_ts", "order_id", "user_id", "money", "create_ms")


STREAM_REPLAY_BOUNDED_SQL = "SELECT seq, arrival_ts, order_id, user_id, money, create_ms FROM order_feed"


def resumable_offset_source(
    spark: SparkSession,
    folder: str,
    rows_per_batch: int | None = None,
    work_dir: str | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Orders read through a source whose position is saved with every committed batch.

    Run it again with the same ``work_dir`` after a stop or failure: it continues from the
    saved position, so the committed output holds every order exactly once.
    """
    work_dir = work_dir or scratch_path(spark, "order_resume")
    out = replay_to_parquet(
        spark,
        table_path(folder, "order_feed"),
        lambda s: s,
        work_dir,
        rows_per_batch,
        stop_after_batches,
        ["seq", "order_id", "user_id", "money"],
    )
    return spark.read.parquet(out).select("seq", "order_id", "user_id", "money")


RESUMABLE_OFFSET_SOURCE_SQL = "SELECT seq, order_id, user_id, money FROM order_feed"


def batch_seq_ranges(spark: SparkSession, folder: str, table: str, rows_per_batch: int, work_dir: str) -> DataFrame:
    """Per micro-batch id, the smallest and largest ``seq`` and row count the replay delivered."""
    options = prepare_replay(spark, table_path(folder, table), "seq", rows_per_batch, f"{work_dir}/replay")
    stream = replay_stream(spark, options, ["seq"])
    out = f"{work_dir}/ranges"

    @adaptively
    def record(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"), F.count(F.lit(1)).alias("rows"))
        summary.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    run_until_exhausted(stream.writeStream.foreachBatch(record), f"{work_dir}/checkpoint")
    return spark.read.parquet(out)
