"""Per-record keyed state on streams: running totals, maxima and count windows.

Spark's streaming aggregation emits one row per key and micro-batch. A job that must emit
after every record (the running total after each reading, a count window firing on every
fifth reading) combines two things: a running aggregate over the rows of the micro-batch, and what
the rows before it have left for each key. That state is a few numbers per key, kept as a table
with one version per micro-batch, so results do not depend on where the stream is cut, and a
replayed batch overwrites what it wrote.

All keys of a micro-batch are worked on together, so a job's time grows with its rows, not with
the number of keys. Rows of one key within a micro-batch go to one task, so the micro-batch size
bounds the largest group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.scan import prefix_aggregate
from runnel.sources.replay import MOST_ROWS
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.streaming.state import VersionedTable


def keyed_fold(
    stream: DataFrame,
    step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    output_schema: str,
    state_schema: str,
    work_dir: str,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Apply ``step(rows, state) -> (output, new_state)`` to every micro-batch and return all output.

    Running again with the same ``work_dir`` goes on from the saved position and state.
    """
    spark = stream.sparkSession
    state, out = VersionedTable(spark, f"{work_dir}/state", state_schema), f"{work_dir}/out"

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        output, new_state = step(batch, state.before(batch_id))
        output.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        state.save(new_state, batch_id)
        batch.unpersist()

    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    if state.latest().isEmpty():  # no rows yet
        return spark.createDataFrame([], output_schema)
    return spark.read.schema(output_schema).parquet(out).drop("batch")


def running_sum_stream(stream: DataFrame, key: str, seq: str, value: str, out: str, work_dir: str, **options) -> DataFrame:
    """After each row, the total of ``value`` over the key's rows so far."""
    amount = F.col(value).cast("bigint")

    def step(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        met = prefix_aggregate(rows, [key], [seq], {out: ("sum", amount)}, bounded_rows=MOST_ROWS).join(state, key, "left")
        totals = state.union(rows.select(key, amount)).groupBy(key).agg(F.sum("total").alias("total"))
        return met.select(seq, key, value, (F.col(out) + F.coalesce("total", F.lit(0))).alias(out)), totals

    return keyed_fold(stream, step, f"{seq} long, {key} string, {value} int, {out} long", f"{key} string, total long", work_dir, **options)


def running_max_stream(
    stream: DataFrame, key: str, seq: str, value: str, work_dir: str, out: str = "running_max", initial: int | None = 0, **options
) -> DataFrame:
    """After each row, the greatest ``value`` of the key so far (state starting at ``initial``)."""

    def step(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        met = prefix_aggregate(rows, [key], [seq], {out: ("max", F.col(value))}, bounded_rows=MOST_ROWS).join(state, key, "left")
        best = state.union(rows.select(key, value)).groupBy(key).agg(F.max("best").alias("best"))
        return met.select(seq, key, value, F.greatest(out, "best", F.lit(initial).cast("int")).alias(out)), best

    return keyed_fold(stream, step, f"{seq} long, {key} string, {value} int, {out} int", f"{key} string, best int", work_dir, **options)


def count_window_stream(
    stream: DataFrame, key: str, seq: str, value: str, size: int, slide: int | None, work_dir: str, **options
) -> DataFrame:
    """Count windows per key: every ``slide`` rows (``size`` when tumbling) emit the sum of the
    last ``size`` rows or fewer; a tumbling window emits only when complete.

    The state keeps the key's last ``size - 1`` rows with their positions. They come before the rows of
    the micro-batch, so one sorting by key numbers and sums both.
    """
    tumbling = slide is None
    slide = size if tumbling else slide
    of_key = Window.partitionBy(key)
    in_order = of_key.orderBy(seq, "n")

    def step(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        fresh = rows.select(key, F.col(value).cast("bigint"), F.lit(None).cast("bigint").alias("n"), seq)
        both = state.withColumn("fresh", F.lit(False)).union(fresh.withColumn("fresh", F.lit(True)))
        earlier = F.coalesce(F.first("n").over(in_order) - 1, F.lit(0))  # rows before the first one kept
        numbered = both.select(
            key, "value", (F.row_number().over(in_order) + earlier).alias("n"), seq, "fresh",
            F.sum("value").over(in_order.rowsBetween(1 - size, 0)).alias("total"),
        )
        fired = numbered.where(F.col("fresh") & (F.col("n") % slide == 0))
        last = F.max("n").over(of_key)
        kept = numbered.withColumn("last", last).where(F.col("n") > F.col("last") - max(size - 1, 1)).select(key, "value", "n", seq)
        if tumbling:
            return fired.select(key, F.floor(F.col("n") / size).alias("window_no"), "total", F.col(seq).alias("last_seq")), kept
        return fired.select(key, F.col(seq).alias("at_seq"), "total"), kept

    schema = (
        f"{key} string, window_no long, total long, last_seq long" if tumbling else f"{key} string, at_seq long, total long"
    )
    return keyed_fold(stream, step, schema, f"{key} string, value long, n long, {seq} long", work_dir, **options)
