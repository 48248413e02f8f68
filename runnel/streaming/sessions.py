"""Event-time sessions on a stream, closed for good by a watermark.

Readings are taken in ``seq`` order. The watermark that a reading meets is the greatest event time of
all earlier readings, of any signal, minus 2 s. Sessions close once the watermark reaches their
end; what comes later opens a session of its own or, if even that would be closed already, is
dropped.

A session is kept as its smallest and greatest event time, its readings and their cars, so that
sessions can be merged when a reading falls between them, and a reading is a session of one. Each
micro-batch puts the open sessions of its signals and its readings in order and merges them in one
pass; sessions that the watermark has closed are written once, the others are the next batch's
state. Watermarks are worked out reading by reading, so the result doesn't depend on where the
stream is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import millis_to_ts
from runnel.operators.lateness import with_watermark_ms
from runnel.plans.signals import DELAY_MS, SESSION_GAP_MS
from runnel.session import ensure_workers_import, scratch_path
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.streaming.signals import readings_stream
from runnel.streaming.state import VersionedTable, stored

SESSION = "signal_id string, first_ms bigint, last_ms bigint, readings bigint, total_cars bigint"


def merge_reading(open_sessions: list[list[int]], reading: list[int], watermark: int | None, gap: int) -> list[list[int]]:
    """Put a reading into a signal's open sessions and return those that its watermark has closed.

    Sessions are lists of first and last event time, readings and cars. A reading merges all open
    sessions that are at most ``gap`` away; without one it is dropped if its own would be closed.
    """

    def closed(session: list[int]) -> bool:
        return watermark is not None and watermark >= session[1] + gap - 1

    done = [s for s in open_sessions if closed(s)]
    near = [s for s in open_sessions if not closed(s) and s[0] - gap <= reading[0] <= s[1] + gap]
    open_sessions[:] = [s for s in open_sessions if s not in done and s not in near]
    if near or not closed(reading):
        all_of_it = [*near, reading]
        merged = [min(s[0] for s in all_of_it), max(s[1] for s in all_of_it), *(sum(s[k] for s in all_of_it) for k in (2, 3))]
        open_sessions.append(merged)
    return done


def merged_sessions(rows: DataFrame, gap: int) -> DataFrame:
    """Merge open sessions and readings into sessions; ``closed`` marks those that are complete.

    ``rows`` are sessions with ``seq`` and ``watermark_ms``; those from earlier batches have no
    ``seq`` and come first. A task goes through the rows of its signals one after the other and
    holds the open sessions of one signal at a time.
    """
    ensure_workers_import(rows.sparkSession)
    columns = ["signal_id", "first_ms", "last_ms", "readings", "total_cars"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signal, open_sessions = None, []
        for batch in batches:
            out = []
            for name, *session, seq, watermark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != signal:
                    out += [(signal, *s, False) for s in open_sessions]
                    signal, open_sessions = name, []
                if seq is None:
                    open_sessions.append(session)
                else:
                    out += [(signal, *s, True) for s in merge_reading(open_sessions, session, watermark, gap)]
            yield packed(out)
        yield packed([(signal, *s, False) for s in open_sessions])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), *[pa.int64()] * 4, pa.bool_()]
        values = zip(*rows, strict=True) if rows else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names=[*columns, "closed"])

    ordered = rows.select(*columns, "seq", "watermark_ms").repartition("signal_id").sortWithinPartitions("signal_id", F.asc_nulls_first("seq"))
    return ordered.mapInArrow(merge, f"{SESSION}, closed boolean")


def signal_sessions(
    spark: SparkSession, folder: str, rows_per_batch: int | None = None, work_dir: str | None = None,
    stop_after_batches: int | None = None, gap: int = SESSION_GAP_MS,
) -> DataFrame:
    """Run the stream and return every session it has written: ``SESSION`` columns, one row each.

    Running again with the same ``work_dir`` goes on where the job stopped. When the feed ends, the
    sessions that are still open are written, too.
    """
    work_dir = work_dir or scratch_path(spark, "signal_sessions")
    still_open = VersionedTable(spark, f"{work_dir}/open", SESSION)
    greatest = VersionedTable(spark, f"{work_dir}/greatest", "event_ms bigint")

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "signal_id", "cars", "event_ms").persist()
        earlier = greatest.before(batch_id).first()
        seen = earlier["event_ms"] if earlier else None
        known = [v for v in (seen, batch.agg(F.max("event_ms")).first()[0]) if v is not None]
        now = max(known) if known else None
        met = with_watermark_ms(batch, "seq", "event_ms", DELAY_MS)
        watermark = F.greatest("watermark_ms", F.lit(seen).cast("bigint") - DELAY_MS)
        readings = met.select(
            "signal_id", F.col("event_ms").alias("first_ms"), F.col("event_ms").alias("last_ms"), F.lit(1).cast("bigint").alias("readings"),
            F.col("cars").cast("bigint").alias("total_cars"), "seq", watermark.alias("watermark_ms"),
        )
        state = still_open.before(batch_id)
        heard = state.join(batch.select("signal_id").distinct(), "signal_id", "left_semi")
        silent = state.join(batch.select("signal_id").distinct(), "signal_id", "left_anti").withColumn("closed", F.lit(False))
        nothing = F.lit(None).cast("bigint")
        merged = merged_sessions(heard.select("*", nothing.alias("seq"), nothing.alias("watermark_ms")).union(readings), gap)
        ends = F.lit(now).cast("bigint") - DELAY_MS >= F.col("last_ms") + gap - 1
        sessions = merged.union(silent).withColumn("closed", F.col("closed") | F.coalesce(ends, F.lit(False)))
        sessions = stored(sessions, f"{work_dir}/merged/v={batch_id}")
        sessions.where("closed").drop("closed").write.mode("overwrite").parquet(f"{work_dir}/closed/batch={batch_id}")
        still_open.save(sessions.where("not closed").drop("closed"), batch_id)
        greatest.save(spark.createDataFrame([(now,)], "event_ms bigint"), batch_id)
        batch.unpersist()

    stream = readings_stream(spark, folder, work_dir, rows_per_batch)
    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    if stop_after_batches is None:
        still_open.latest().write.mode("overwrite").parquet(f"{work_dir}/closed/batch=end")
    return spark.read.schema(SESSION).parquet(f"{work_dir}/closed").drop("batch")


def signal_session_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal's sessions, closed after 30 s of silence by a watermark that trails by 2 s."""
    return signal_sessions(spark, folder).select(
        "signal_id", millis_to_ts("first_ms").alias("session_start"),
        millis_to_ts(F.col("last_ms") + SESSION_GAP_MS).alias("session_end"), "readings", "total_cars",
    )
