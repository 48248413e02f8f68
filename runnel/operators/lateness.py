"""Watermarks and late data, computed exactly per row.

A periodic watermark is "the greatest event time seen so far, minus a fixed delay". Per
row, the watermark in force when the row arrives is the greatest event time among all
earlier rows (of every key), minus the delay. A row then falls into one of three classes
for its event-time window ``[start, end)``:

* ``on_time``: no watermark yet, or ``watermark < end - 1`` (the window has not fired);
* ``late``: ``end - 1 <= watermark < end - 1 + lateness`` (the window fired, but a
  corrected total is still emitted);
* ``too_late``: otherwise; the row goes to the side output only.

Spark's own ``withWatermark`` advances once per micro-batch, so its drop decisions depend
on batch boundaries. These functions take the arrival order from an explicit sequence
column and give the same answer however the input is batched. The global running maximum
is a skew-safe prefix scan (see ``runnel.operators.scan``), never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions.time import window_start_ms
from runnel.operators.scan import prefix_aggregate

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark_ms(
    df: DataFrame, seq: str, event_ms: str, delay_ms: int, name: str = "watermark_ms", **kw
) -> DataFrame:
    """Add the watermark in force when each row arrived (NULL for the first row)."""
    out = prefix_aggregate(df, [], [seq], {"__seen": ("max", F.col(event_ms))}, inclusive=False, **kw)
    return out.withColumn(name, F.col("__seen") - F.lit(delay_ms)).drop("__seen")


def lateness_class(watermark_ms: Column, window_end_ms: Column, lateness_ms: int) -> Column:
    """Classify a row by the watermark it met and the end of its window."""
    fired = window_end_ms - 1
    return (
        F.when(watermark_ms.isNull() | (watermark_ms < fired), F.lit(ON_TIME))
        .when(watermark_ms < fired + F.lit(lateness_ms), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )


def classify_lateness(
    df: DataFrame,
    seq: str,
    event_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    **kw,
) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms`` and ``lateness`` to every row."""
    out = with_watermark_ms(df, seq, event_ms, delay_ms, **kw)
    start = window_start_ms(event_ms, size_ms)
    out = out.withColumn("window_start_ms", start)
    return out.withColumn(
        "lateness", lateness_class(F.col("watermark_ms"), F.col("window_start_ms") + F.lit(size_ms), lateness_ms)
    )
