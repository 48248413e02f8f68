"""Enriching events with a periodically polled dimension, as of each event's arrival.

A job that re-reads a user table on every poll and merges each snapshot into the users it
knows gives an event the attributes of the latest poll at or before the event's arrival in
which its user was present; a user missing from later polls keeps its last attributes, and
an event whose user was never seen has none.

That is an as-of join. It is computed without a range join: snapshot rows and events are
put in one time-ordered stream per key, and each event takes the running maximum of
``(poll time, attributes)`` over the snapshot rows before it - a skew-safe prefix scan, so
a user with a huge share of the events is spread over many tasks and the work stays
linear in events plus snapshot rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.scan import prefix_aggregate


def asof_attributes(
    events: DataFrame,
    snapshots: DataFrame,
    key: str,
    event_time: str,
    snapshot_time: str,
    attrs: Sequence[str],
    **kw,
) -> DataFrame:
    """Add ``__asof`` (a struct of ``attrs``, NULL when the key was never seen) to ``events``.

    A snapshot row applies to events at or after its time (snapshots sort before events
    with the same timestamp).
    """
    ev_cols = events.columns
    snap_struct = F.struct(F.unix_micros(F.col(snapshot_time)).alias("__t"), *[F.col(a).alias(a) for a in attrs])
    snap_rows = snapshots.select(
        F.col(key).alias("__key"),
        F.unix_micros(F.col(snapshot_time)).alias("__time"),
        F.lit(0).alias("__kind"),
        snap_struct.alias("__snap"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
    )
    ev_rows = events.select(
        F.col(key).alias("__key"),
        F.unix_micros(F.col(event_time)).alias("__time"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(snap_struct_type(snapshots, snapshot_time, attrs)).alias("__snap"),
        *ev_cols,
    )
    both = snap_rows.unionByName(ev_rows)
    scanned = prefix_aggregate(both, ["__key"], ["__time", "__kind"], {"__asof": ("max", F.col("__snap"))}, **kw)
    return scanned.where(F.col("__kind") == 1).select(*ev_cols, "__asof")


def snap_struct_type(snapshots: DataFrame, snapshot_time: str, attrs: Sequence[str]) -> str:
    """DDL of the ``(poll time, attributes)`` struct carried by the scan."""
    fields = ["__t: bigint"] + [f"{a}: {snapshots.schema[a].dataType.simpleString()}" for a in attrs]
    return "struct<" + ", ".join(fields) + ">"
