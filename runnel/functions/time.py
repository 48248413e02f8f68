"""Event-time and processing-time helpers.

Event times arrive as epoch milliseconds. Windows over them are computed with integer
arithmetic (aligned to the epoch, half-open) and turned into timestamps only for output,
so bounds are exact and negative times floor correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(_col(ms))


def ts_to_millis(ts: Column | str) -> Column:
    """A timestamp as whole epoch milliseconds, sub-millisecond part dropped toward -inf."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("bigint")


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` containing ``ms``."""
    ms = _col(ms)
    return (ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))).cast("bigint")


def utc_text_seconds(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text in UTC as epoch seconds, whatever the session's time zone; NULL if it isn't a valid time."""
    text = _col(text)
    whole = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.concat(text, F.lit("Z")))
    return F.unix_seconds(F.try_to_timestamp(whole, F.lit("yyyy-MM-dd HH:mm:ssX")))
