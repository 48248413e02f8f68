"""Running a streaming query over a finite replay until the input is exhausted."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ADAPTIVE = "spark.sql.adaptive.enabled"


def adaptively(per_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Let a ``foreachBatch`` function plan its queries adaptively.

    Spark turns this off for the session of a streaming query. The queries that a function runs on
    a micro-batch are ordinary ones, though, and would each use all shuffle partitions for a few rows.
    """

    @functools.wraps(per_batch)
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            per_batch(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    return run


def run_until_exhausted(
    writer: DataStreamWriter, checkpoint: str, stop_after_batches: int | None = None
) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint``, process every available micro-batch, then stop.

    With ``stop_after_batches`` the query is stopped once that many non-empty batches have
    completed in this run, which stops a job part-way; starting it again on the same
    checkpoint resumes from the saved position and state.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        if stop_after_batches is None:
            query.processAllAvailable()
        else:
            _wait_for_batches(query, stop_after_batches)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def _wait_for_batches(query: StreamingQuery, count: int) -> None:
    while query.isActive:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= count:
            return
        query.awaitTermination(0.05)
