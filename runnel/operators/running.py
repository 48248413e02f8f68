"""Keyed running aggregates: one output row per input row, in arrival order.

A stream operator that keeps per-key state and emits after every record (running sum,
running maximum with a starting value, running maximum-by, per-key counters, and the
retract/add changelog of an updating aggregate) equals a prefix aggregate over the rows
of the key ordered by arrival. These functions express them with ``prefix_aggregate`` so
the result does not depend on how a stream was cut into micro-batches, and a hot key is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.scan import prefix_aggregate


def running_sum(df: DataFrame, by: Sequence[str], seq: str, value: str, name: str = "running_sum", **kw) -> DataFrame:
    """Total of ``value`` over the key's rows up to and including this one."""
    return prefix_aggregate(df, by, [seq], {name: ("sum", F.col(value).cast("bigint"))}, **kw)


def running_count(df: DataFrame, by: Sequence[str], seq: str, name: str = "running_count", **kw) -> DataFrame:
    """Number of the key's rows up to and including this one."""
    return prefix_aggregate(df, by, [seq], {name: ("count", F.lit(1))}, **kw)


def running_max(
    df: DataFrame, by: Sequence[str], seq: str, value: str, name: str = "running_max", initial=None, **kw
) -> DataFrame:
    """Greatest ``value`` so far for the key.

    ``initial`` is the value an empty state reads as: with ``initial=0`` a key whose values
    so far are all negative reports 0; with ``None`` the true maximum is reported.
    """
    out = prefix_aggregate(df, by, [seq], {name: ("max", F.col(value))}, **kw)
    if initial is not None:
        out = out.withColumn(name, F.greatest(F.lit(initial).cast(df.schema[value].dataType), F.col(name)))
    return out


def running_max_by(
    df: DataFrame, by: Sequence[str], seq: str, value: str, carry: Sequence[str], prefix: str = "max_", **kw
) -> DataFrame:
    """The whole row with the greatest ``value`` so far for the key; the earliest wins ties.

    Adds ``prefix + c`` for ``c`` in ``carry`` (taken from the chosen row).
    """
    ranked = F.struct(
        F.col(value).alias("__rank_value"), (-F.col(seq)).alias("__rank_tie"), *[F.col(c).alias(c) for c in carry]
    )
    out = prefix_aggregate(df, by, [seq], {"__best": ("max", ranked)}, **kw)
    return out.select(*df.columns, *[F.col("__best").getField(c).alias(prefix + c) for c in carry])


def retract_changelog(
    df: DataFrame, key: str, seq: str, value: str, count_name: str = "order_count", total_name: str = "total_money", **kw
) -> DataFrame:
    """Changelog of a running per-key (count, total).

    Each input row emits a retract row (``is_add`` false) carrying the key's previous
    result when the key had earlier rows, then an add row with the updated result. Both
    carry the input row's ``seq``. Adds minus retracts leave one row per key: its totals.
    """
    running = prefix_aggregate(
        df,
        [key],
        [seq],
        {count_name: ("count", F.lit(1)), total_name: ("sum", F.col(value).cast("bigint"))},
        **kw,
    )
    prev_count = F.col(count_name) - 1
    prev_total = F.col(total_name) - F.col(value).cast("bigint")
    events = F.array(
        F.struct(F.lit(False).alias("is_add"), prev_count.alias(count_name), prev_total.alias(total_name)),
        F.struct(F.lit(True).alias("is_add"), F.col(count_name).alias(count_name), F.col(total_name).alias(total_name)),
    )
    out = running.select(seq, key, F.inline(events))
    return out.where(F.col("is_add") | (F.col(count_name) > 0)).select(seq, "is_add", key, count_name, total_name)
