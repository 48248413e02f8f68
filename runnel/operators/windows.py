"""Count windows and event-time sessions.

Time windows (tumbling, sliding, keyless) are Spark's ``window`` grouping and need no
helper. Count windows and sessions depend on the order of a key's rows; they are built on
the skew-safe prefix scan so a key with a huge share of the rows never lands in one task,
and then finish with ordinary partial/final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators.scan import measure_buckets, rows_per_bucket_setting, prefix_aggregate, row_number_by


def count_window_sums(
    df: DataFrame, by: Sequence[str], seq: str, value: str, size: int, **kw
) -> DataFrame:
    """Tumbling count windows: per key, each successive group of ``size`` rows in ``seq`` order.

    Returns ``by``, ``window_no`` (1-based), ``total`` (sum of ``value``) and ``last_seq``;
    an unfinished last group gives no row.
    """
    numbered = row_number_by(df.select(*by, seq, value), by, [seq], "__n", **kw)
    grouped = numbered.withColumn("window_no", F.expr(f"(__n - 1) div {size} + 1"))
    out = grouped.groupBy(*by, "window_no").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
        F.max(seq).alias("last_seq"),
    )
    return out.where(F.col("__rows") == size).drop("__rows")


def sliding_count_sums(
    df: DataFrame, by: Sequence[str], seq: str, value: str, size: int, slide: int, **kw
) -> DataFrame:
    """Sliding count windows: on every ``slide``-th row of a key, total the last ``size`` rows.

    Each row is copied to the (at most ``ceil(size / slide)``) firing positions whose
    window covers it, and the copies are summed with ordinary aggregation. A firing
    position counts only if that row exists, which is checked by the row carrying its own
    position. Returns ``by``, ``at_seq`` and ``total``.
    """
    numbered = row_number_by(df.select(*by, seq, value), by, [seq], "__n", **kw)
    # Firing positions m (multiples of slide) with n <= m <= n + size - 1.
    first = F.expr(f"((__n + {slide} - 1) div {slide}) * {slide}")
    last = F.expr(f"((__n + {size} - 1) div {slide}) * {slide}")
    fires = F.sequence(first, F.greatest(first, last), F.lit(slide).cast("bigint"))
    copies = numbered.select(*by, seq, value, "__n", F.explode(fires).alias("__fire")).where(
        F.col("__fire") <= F.col("__n") + (size - 1)
    )
    out = copies.groupBy(*by, "__fire").agg(
        F.max(F.when(F.col("__n") == F.col("__fire"), F.col(seq))).alias("at_seq"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
    )
    return out.where(F.col("at_seq").isNotNull()).select(*by, "at_seq", "total")


def event_sessions(
    df: DataFrame, by: Sequence[str], event_ms: str, seq: str, gap_ms: int, **kw
) -> DataFrame:
    """Add ``session_start_ms``: sessions per key over ``event_ms`` that close after ``gap_ms``.

    Rows are ordered by ``(event_ms, seq)``. A new session starts at a key's first row and
    wherever a row's time exceeds the previous row's by more than ``gap_ms`` (a gap of
    exactly ``gap_ms`` stays in the session). Both scans share one bucket width, measured once.
    """
    if "width" not in kw:
        kw["buckets"] = measure_buckets(df, event_ms, rows_per_bucket_setting(df, kw.pop("rows_per_bucket", None)))
    prev = prefix_aggregate(df, by, [event_ms, seq], {"__prev": ("max", F.col(event_ms))}, inclusive=False, **kw)
    starts = prev.withColumn(
        "__start",
        F.when(F.col("__prev").isNull() | (F.col(event_ms) - F.col("__prev") > gap_ms), F.col(event_ms)),
    ).drop("__prev")
    out = prefix_aggregate(starts, by, [event_ms, seq], {"session_start_ms": ("max", F.col("__start"))}, **kw)
    return out.drop("__start")


def runs_where(df: DataFrame, by: Sequence[str], order: Sequence[str], condition: Column, name: str = "run", **kw) -> DataFrame:
    """The rows that meet ``condition``, with ``name`` equal for those that follow each other directly.

    Rows are ordered by ``order`` within ``by``; a row that doesn't meet the condition ends a run. A run
    is numbered by the rows before it that don't, counted by a scan that spreads a busy key over tasks.
    """
    others = F.when(F.coalesce(condition, F.lit(False)), None).otherwise(1)
    return prefix_aggregate(df, by, order, {name: ("count", others)}, **kw).where(condition)


def apply_per_window(
    df: DataFrame,
    by: Sequence[str],
    event_ms: str,
    size_ms: int,
    fn,
    schema: str,
) -> DataFrame:
    """Run a whole-window function per key and epoch-aligned tumbling event-time window.

    ``fn(pdf)`` receives every row of one key and window (with ``window_start_ms`` and
    ``window_end_ms`` columns) and returns rows of ``schema``. Prefer built-in aggregates,
    which combine partial results before the shuffle; use this only for logic they cannot
    express. A group holds one key's rows of one window, so its size is bounded by the
    window length and the key's rate.
    """
    from runnel.functions.time import window_start_ms
    from runnel.session import ensure_workers_import

    ensure_workers_import(df.sparkSession)
    start = window_start_ms(event_ms, size_ms)
    framed = df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
    return framed.groupBy(*by, "window_start_ms").applyInPandas(fn, schema)
