"""Late-aware signal window totals streamed into a keyed results table, safe to replay.

``late_window_totals`` keeps the table in the shared folder, ``late_window_totals_to_table`` in a
database. ``signal_feed`` is replayed in ``seq`` order. Every micro-batch, inside one transaction if
there is a database:

* unparseable lines are appended to a quarantine table;
* each reading is classified against the watermark it met: the greatest ``event_ms`` of all
  earlier readings (the maximum over earlier batches, carried in the batch ledger, combined
  with a prefix scan inside the batch) minus 2 s; a reading is too late when that watermark
  has passed its window's end by more than the 5 s allowed lateness;
* too-late readings are appended, unchanged, to a side table;
* accepted readings are summed per (signal, window) and merged into the results table:
  totals add up, and ``last_event_ms`` is replaced by the batch's latest accepted reading,
  which corrects a window's row in place when a late reading arrives.

The batch ledger makes a replayed batch a no-op (without a database it overwrites its own files), and
the query's checkpoint keeps the read position, so after any number of stops and restarts the table equals the batch result of
``runnel.plans.signals.signal_late_window_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.parse import signal_reading, signal_readings
from runnel.functions.time import millis_to_ts
from runnel.operators import lateness
from runnel.operators.scan import prefix_aggregate
from runnel.plans.signals import DELAY_MS, LATENESS_MS, WINDOW_MS, parse_signal_feed
from runnel.session import scratch_path
from runnel.sinks import jdbc
from runnel.sinks.keyed import KeyedTable
from runnel.sources.replay import prepare_replay, replay_stream
from runnel.streaming import stateful
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.streaming.state import VersionedTable, stored
from runnel.tables import table_path

RESULTS = "SIGNAL_WINDOW_TOTALS"
TOO_LATE = "SIGNAL_TOO_LATE"
QUARANTINE = "SIGNAL_QUARANTINE"


def _ensure_tables(spark: SparkSession, url: str) -> None:
    jdbc.ensure_table(
        spark,
        url,
        RESULTS,
        '"signal_key" VARCHAR(64) NOT NULL, "signal_id" CLOB, "window_start_ms" BIGINT NOT NULL, "total_cars" BIGINT, '
        '"last_event_ms" BIGINT, PRIMARY KEY ("signal_key", "window_start_ms")',
    )
    jdbc.ensure_table(
        spark,
        url,
        TOO_LATE,
        '"seq" BIGINT, "line" CLOB, "signal_id" CLOB, "cars" INT, "event_ms" BIGINT',
    )
    jdbc.ensure_table(spark, url, QUARANTINE, '"seq" BIGINT, "line" CLOB')


def classify_batch(batch: DataFrame, seen_before: int | None, batch_rows: int | None = None) -> DataFrame:
    """Readings of one micro-batch with ``window_start_ms`` and ``lateness``.

    ``seen_before`` is the greatest event time of all earlier batches (None if none);
    ``batch_rows`` is the micro-batch's row cap, when known.
    """
    p = signal_reading("line")
    good = batch.select("seq", "line", *[v.alias(k) for k, v in p.items()]).where("parsed").drop("parsed")
    scanned = prefix_aggregate(
        good, [], ["seq"], {"__seen": ("max", F.col("event_ms"))}, inclusive=False, bounded_rows=batch_rows
    )
    seen = F.greatest(F.col("__seen"), F.lit(seen_before).cast("bigint"))
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(WINDOW_MS))
    return scanned.select(
        "seq", "line", "signal_id", "cars", "event_ms",
        start.alias("window_start_ms"),
        lateness.lateness_class(seen - DELAY_MS, start + WINDOW_MS, LATENESS_MS).alias("lateness"),
    )


def late_window_totals_to_table(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    url: str | None = None,
    rows_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Run the stream into the results table and return the table's rows."""
    work_dir = work_dir or scratch_path(spark, "signal_upsert")
    url = url or jdbc.derby_url(f"{work_dir}/db")
    _ensure_tables(spark, url)
    checkpoint = f"{work_dir}/checkpoint"

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if jdbc.batch_applied(spark, url, checkpoint, batch_id):
            return
        batch = batch.persist()
        try:
            seen_before = jdbc.last_note(spark, url, checkpoint)
            _, rejected = parse_signal_feed(batch)
            classified = classify_batch(batch, seen_before, rows_per_batch).persist()
            accepted = classified.where(F.col("lateness") != lateness.TOO_LATE)
            partial = accepted.groupBy("signal_id", "window_start_ms").agg(
                F.sum(F.col("cars").cast("bigint")).alias("total_cars"),
                F.max_by("event_ms", "seq").alias("last_event_ms"),
            )
            too_late = classified.where(F.col("lateness") == lateness.TOO_LATE).select(
                "seq", "line", "signal_id", "cars", "event_ms"
            )
            batch_max = classified.agg(F.max("event_ms")).first()[0]
            known = [v for v in (seen_before, batch_max) if v is not None]
            seen_now = max(known) if known else None
            jdbc.upsert_batch(
                partial.select(jdbc.text_key("signal_id").alias("signal_key"), *partial.columns),
                batch_id,
                url,
                RESULTS,
                ["signal_key", "window_start_ms"],
                ["last_event_ms"],
                ["total_cars"],
                query_id=checkpoint,
                fixed=["signal_id"],
                note=seen_now,
                extra_appends=[(too_late, TOO_LATE), (rejected, QUARANTINE)],
            )
            classified.unpersist()
        finally:
            batch.unpersist()

    options = prepare_replay(spark, table_path(folder, "signal_feed"), "seq", rows_per_batch, f"{work_dir}/replay")
    stream = replay_stream(spark, options, ["seq", "arrival_ts", "line"])
    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), checkpoint, stop_after_batches)
    return _with_bounds(jdbc.read(spark, url, RESULTS))


def _with_bounds(totals: DataFrame) -> DataFrame:
    return totals.select(
        "signal_id",
        millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "total_cars",
        "last_event_ms",
    )


def late_window_totals(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    rows_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Run the stream into a results table in the shared folder and return the table's rows.

    A batch replaces the rows of the windows it adds to. It needs the totals so far only of windows
    that may still take readings, and these are few, however long the feed is. Too-late readings and
    unparseable lines are written to ``too_late`` and ``rejected`` under ``work_dir``.
    """
    work_dir = work_dir or scratch_path(spark, "signal_totals")
    key = ["signal_id", "window_start_ms"]
    columns = "signal_id string, window_start_ms bigint, total_cars bigint, last_event_ms bigint, last_seq bigint"
    totals = KeyedTable(spark, f"{work_dir}/totals", columns, key)
    unsettled = VersionedTable(spark, f"{work_dir}/unsettled", columns)
    seen = VersionedTable(spark, f"{work_dir}/seen", "event_ms bigint")

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = seen.before(batch_id)
        classified = classify_batch(batch, before.agg(F.max("event_ms")).first()[0], rows_per_batch).persist()
        too_late = F.col("lateness") == lateness.TOO_LATE
        fresh = classified.where(~too_late).select(*key, F.col("cars").cast("bigint"), "event_ms", "seq")
        changed = unsettled.before(batch_id).union(fresh).groupBy(*key).agg(
            F.sum("total_cars").alias("total_cars"),
            F.max_by("last_event_ms", "last_seq").alias("last_event_ms"),
            F.max("last_seq").alias("last_seq"),
        )
        totals.upsert(changed, batch_id)
        classified.where(too_late).select("seq", "line", "signal_id", "cars", "event_ms").write.mode("overwrite").parquet(
            f"{work_dir}/too_late/batch={batch_id}"
        )
        parse_signal_feed(batch)[1].write.mode("overwrite").parquet(f"{work_dir}/rejected/batch={batch_id}")
        seen.save(before.union(classified.select("event_ms")).agg(F.max("event_ms").alias("event_ms")), batch_id)
        watermark = F.lit(seen.before(batch_id + 1).first()[0]).cast("bigint") - DELAY_MS
        takes_more = lateness.lateness_class(watermark, F.col("window_start_ms") + WINDOW_MS, LATENESS_MS) != lateness.TOO_LATE
        unsettled.save(totals.written(batch_id).where(takes_more), batch_id)
        classified.unpersist()
        batch.unpersist()

    options = prepare_replay(spark, table_path(folder, "signal_feed"), "seq", rows_per_batch, f"{work_dir}/replay")
    stream = replay_stream(spark, options, ["seq", "arrival_ts", "line"])
    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    return _with_bounds(totals.read())


def signal_counts_replay_safe_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Late-aware window totals kept in a keyed table that stays correct under replays."""
    return late_window_totals(spark, folder)


# ---------------------------------------------------------------------------------------
# Per-record keyed state on the replayed feed


def readings_stream(
    spark: SparkSession, folder: str, work_dir: str, rows_per_batch: int | None,
    columns: Sequence[str] = ("seq", "arrival_ts", "signal_id", "cars", "event_ms"),
) -> DataFrame:
    """Parsed readings of ``signal_feed`` as a stream in ``seq`` order (unparseable lines dropped)."""
    needed = ["seq", "arrival_ts", "line"] if "arrival_ts" in columns else ["seq", "line"]
    options = prepare_replay(spark, table_path(folder, "signal_feed"), "seq", rows_per_batch, f"{work_dir}/replay", needed)
    return signal_readings(replay_stream(spark, options, needed)).select(*columns)


def signal_running_totals_stream(
    spark: SparkSession, folder: str, rows_per_batch: int | None = None, work_dir: str | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """The running total per signal emitted after every reading, computed by a streaming job."""
    work_dir = work_dir or scratch_path(spark, "signal_running_stream")
    r = readings_stream(spark, folder, work_dir, rows_per_batch, ["seq", "signal_id", "cars"])
    return stateful.running_sum_stream(
        r, "signal_id", "seq", "cars", "running_cars", work_dir, stop_after_batches=stop_after_batches
    )


def signal_running_max_stream(
    spark: SparkSession, folder: str, rows_per_batch: int | None = None, work_dir: str | None = None
) -> DataFrame:
    """The running maximum per signal (state starting at 0), computed by a streaming job."""
    work_dir = work_dir or scratch_path(spark, "signal_max_stream")
    r = readings_stream(spark, folder, work_dir, rows_per_batch, ["seq", "signal_id", "cars"])
    return stateful.running_max_stream(r, "signal_id", "seq", "cars", work_dir)


def signal_count_windows_stream(
    spark: SparkSession, folder: str, size: int = 5, slide: int | None = None,
    rows_per_batch: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Count windows per signal (tumbling, or sliding by ``slide``) computed by a streaming job."""
    work_dir = work_dir or scratch_path(spark, "signal_count_stream")
    r = readings_stream(spark, folder, work_dir, rows_per_batch, ["seq", "signal_id", "cars"])
    return stateful.count_window_stream(r, "signal_id", "seq", "cars", size, slide, work_dir)


def signal_count_window_sums_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Complete groups of five readings per signal, summed by a streaming job with keyed state."""
    out = signal_count_windows_stream(spark, folder, 5)
    return out.select("signal_id", "window_no", F.col("total").alias("total_cars"), "last_seq")


def signal_count_sliding_sums_stream(spark: SparkSession, folder: str) -> DataFrame:
    """On every third reading of a signal, the cars of its last five, by a job with keyed state."""
    out = signal_count_windows_stream(spark, folder, 5, 3)
    return out.select("signal_id", "at_seq", F.col("total").alias("total_cars"))


def signal_running_totals_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-reading running totals per signal, computed by a streaming job with keyed state."""
    return signal_running_totals_stream(spark, folder)


# ---------------------------------------------------------------------------------------
# Sliding arrival-time window counts with a recoverable running total

def window_counts_to_table(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    rows_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Stream readings into per-signal 4 s / 1 s arrival-window counts and return each
    window with the running total of its signal's window counts.

    Every micro-batch writes its partial window counts to a file set named by its batch
    id: a replayed batch overwrites its own partials, so nothing is counted twice, and the
    files persist across stops and restarts. Reading sums the partials per window (a window
    spanning two batches is added up) and runs the per-signal total over window ends. The sums are
    stored first, as the running total reads them several times.
    """
    from runnel.operators.running import running_sum

    work_dir = work_dir or scratch_path(spark, "signal_window_totals")
    parts = f"{work_dir}/partials"

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("signal_id", F.window("arrival_ts", "4 seconds", "1 second").alias("w")).agg(
            F.count(F.lit(1)).alias("readings")
        ).select("signal_id", F.unix_micros(F.col("w.end")).alias("window_end_us"), "readings")
        counts.write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")

    stream = readings_stream(spark, folder, work_dir, rows_per_batch, ["seq", "arrival_ts", "signal_id"])
    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    table = spark.read.parquet(parts).groupBy("signal_id", "window_end_us").agg(F.sum("readings").alias("readings"))
    table = stored(table, scratch_path(spark, "signal_window_counts"))
    totals = running_sum(table, ["signal_id"], "window_end_us", "readings", "total_of_counts")
    return totals.select(
        "signal_id",
        F.timestamp_micros(F.col("window_end_us") - 4_000_000).alias("window_start"),
        F.timestamp_micros("window_end_us").alias("window_end"),
        F.col("readings").cast("bigint").alias("readings"),
        "total_of_counts",
    )


def signal_window_running_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding arrival-window counts per signal with a running total that survives restarts."""
    return window_counts_to_table(spark, folder)
