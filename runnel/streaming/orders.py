"""Streaming SQL over orders: per user and 5-second event-time window, delivered as an
add-only changelog.

Orders are replayed in ``seq`` order; ``create_ms`` is the event time. Each micro-batch:

1. gives every order the watermark it met: the greatest ``create_ms`` of all earlier orders
   (carried from earlier batches, plus a prefix scan inside the batch) minus 2 s; an order
   whose window had already fired (watermark >= window end - 1) is dropped;
2. runs the window statistics as SQL over the batch's kept orders and folds them into the
   partial results of still-open windows;
3. emits, flagged ``is_add = true``, every window the watermark has now closed. A closed
   window can receive no more orders, so each emitted row is final and never retracted.

When the input ends, the windows still open are emitted the same way. Partial results and
emitted rows are written per batch id, so a replayed batch overwrites its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import millis_to_ts, window_start_ms
from runnel.operators.scan import prefix_aggregate
from runnel.session import path_exists, scratch_path
from runnel.sources.replay import MOST_ROWS, prepare_replay, replay_stream
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.streaming.state import stored
from runnel.tables import table_path

WINDOW_MS = 5_000
DELAY_MS = 2_000
PARTIAL_SCHEMA = "user_id bigint, window_start_ms bigint, total_count bigint, max_money bigint, min_money bigint"

WINDOW_PARTIALS_QUERY = """
SELECT user_id, window_start_ms, count(*) AS total_count, max(money) AS max_money, min(money) AS min_money
FROM {orders}
GROUP BY user_id, window_start_ms
"""


def _emit(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit(True).alias("is_add"),
        "user_id",
        millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "total_count",
        "max_money",
        "min_money",
    )


def order_window_changelog(
    spark: SparkSession,
    folder: str,
    rows_per_batch: int | None = None,
    work_dir: str | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Run the stream and return its whole changelog (``is_add`` plus the window statistics)."""
    work_dir = work_dir or scratch_path(spark, "order_window_stream")

    def load_state(batch_id: int):
        path = f"{work_dir}/open/v={batch_id}"
        if batch_id >= 0 and path_exists(spark, path):
            state = spark.read.parquet(path)
            seen = spark.read.parquet(f"{work_dir}/seen/v={batch_id}").first()["seen"]
            return state, seen
        return spark.createDataFrame([], PARTIAL_SCHEMA), None

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state, seen_before = load_state(batch_id - 1)
        scanned = prefix_aggregate(
            batch.select("seq", "user_id", "money", "create_ms"), [], ["seq"],
            {"__seen": ("max", F.col("create_ms"))}, inclusive=False, bounded_rows=rows_per_batch or MOST_ROWS,
        )
        wm = F.greatest(F.col("__seen"), F.lit(seen_before).cast("bigint")) - DELAY_MS
        start = window_start_ms("create_ms", WINDOW_MS)
        kept = scanned.where(wm.isNull() | (wm < start + (WINDOW_MS - 1))).select(
            "user_id", "money", start.alias("window_start_ms")
        )
        partial = kept.sparkSession.sql(WINDOW_PARTIALS_QUERY, orders=kept)
        merged = state.unionByName(partial).groupBy("user_id", "window_start_ms").agg(
            F.sum("total_count").alias("total_count"), F.max("max_money").alias("max_money"),
            F.min("min_money").alias("min_money"),
        )
        merged = stored(merged, f"{work_dir}/merged/v={batch_id}")
        batch_max = batch.agg(F.max("create_ms")).first()[0]
        known = [v for v in (seen_before, batch_max) if v is not None]
        seen_now = max(known) if known else None
        closed = F.lit(seen_now).cast("bigint") - DELAY_MS >= F.col("window_start_ms") + (WINDOW_MS - 1)
        _emit(merged.where(closed)).write.mode("overwrite").parquet(f"{work_dir}/changes/batch={batch_id}")
        merged.where(~closed | F.lit(seen_now).isNull()).write.mode("overwrite").parquet(f"{work_dir}/open/v={batch_id}")
        spark.createDataFrame([(seen_now,)], "seen bigint").write.mode("overwrite").parquet(f"{work_dir}/seen/v={batch_id}")
        batch.unpersist()

    columns = ["seq", "user_id", "money", "create_ms"]
    options = prepare_replay(spark, table_path(folder, "order_feed"), "seq", rows_per_batch, f"{work_dir}/replay", columns)
    stream = replay_stream(spark, options, columns)
    query = run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    if stop_after_batches is None:
        last = query.lastProgress["batchId"] if query.lastProgress else -1
        state, _ = load_state(_last_state_version(spark, work_dir, last))
        _emit(state).write.mode("overwrite").parquet(f"{work_dir}/changes/batch=end")
    return spark.read.parquet(f"{work_dir}/changes").drop("batch")


def _last_state_version(spark: SparkSession, work_dir: str, hint: int) -> int:
    version = hint
    while version >= 0 and not path_exists(spark, f"{work_dir}/open/v={version}"):
        version -= 1
    while path_exists(spark, f"{work_dir}/open/v={version + 1}"):
        version += 1
    return version


def order_window_stats_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The order window statistics as delivered by the stream: an add-only changelog."""
    return order_window_changelog(spark, folder)


ORDER_WINDOW_STATS_CHANGELOG_SQL = """
WITH w AS (
  SELECT *, max(create_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         create_ms - ((create_ms % 5000) + 5000) % 5000 AS ws
  FROM order_feed)
SELECT true AS is_add, user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS total_count, max(money) AS max_money, min(money) AS min_money
FROM w WHERE wm IS NULL OR wm < ws + 4999 GROUP BY user_id, ws"""


def order_window_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The window statistics produced by the streaming SQL job: the rows of its add-only
    changelog (every emitted row is final, so the flag carries no information here)."""
    return order_window_changelog(spark, folder).drop("is_add")
