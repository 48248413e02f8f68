"""Joins and lookups.

* Outer joins that write the text ``null`` where the *other row* is absent test a presence
  flag, so a real NULL on a matched row stays NULL.
* A broadcast is used only behind a measured size: ``checked_broadcast`` computes the
  exact payload size of the small side with one aggregate and falls back to a shuffled
  join above the limit.
* Lookup tables are reduced to one row per key before joining, so a lookup never adds
  rows (the last duplicate in a given order wins, as a map built from the table would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from runnel.functions.format import NULL_TEXT

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HINTS = ("auto", "broadcast_if_small", "broadcast_left", "broadcast_right", "shuffle_hash_left", "shuffle_hash_right", "merge")


def payload_bytes(df: DataFrame) -> int:
    """Exact bytes of the string/binary data plus 8 bytes per other field, over all rows."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    if not parts:
        return 0
    total = df.agg(F.sum(sum(parts[1:], parts[0]).cast("bigint")).alias("b")).first()["b"]
    return int(total or 0)


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if payload_bytes(df) <= max_bytes else df


def outer_join_filled(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
) -> DataFrame:
    """Outer join adding ``__left_hit`` / ``__right_hit`` presence flags for each side."""
    lf = left.withColumn("__left_hit", F.lit(True))
    rf = right.withColumn("__right_hit", F.lit(True))
    return lf.join(rf, lf[left_key] == rf[right_key], how)


def fill_if_absent(value: Column, hit_flag: str) -> Column:
    """``value`` when the side that supplies it matched, else the text ``null``."""
    return F.when(F.col(hit_flag).isNull(), F.lit(NULL_TEXT)).otherwise(value)


def hinted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner", strategy: str = "auto"
) -> DataFrame:
    """Equi-join under a chosen physical strategy.

    ``auto`` leaves the choice to the optimizer; ``broadcast_*`` and ``shuffle_hash_*``
    hint the named side (the side that is broadcast or hashed); ``broadcast_if_small``
    broadcasts the right side if its measured size allows; ``merge`` asks for a sort-merge
    join. The rows are the same whichever strategy runs.
    """
    if strategy not in HINTS:
        raise ValueError(f"strategy must be one of {HINTS}")
    if strategy == "auto":
        return left.join(right, on, how)
    if strategy == "broadcast_if_small":
        return left.join(checked_broadcast(right), on, how)
    kind, _, side = strategy.rpartition("_")
    if strategy == "merge":
        return left.hint("merge").join(right, on, how)
    if side == "left":
        return left.hint(kind).join(right, on, how)
    return left.join(right.hint(kind), on, how)


def latest_per_key(dim: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (any row when no order is given)."""
    others = [c for c in dim.columns if c != key]
    if order is None:
        return dim.dropDuplicates([key])
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("__row")
    return dim.groupBy(key).agg(picked).select(key, *[F.col("__row").getField(c).alias(c) for c in others])


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    value: str,
    out: str,
    *,
    order: str | None = None,
    fill: str | None = NULL_TEXT,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``out`` = the dimension's ``value`` for each fact row's key.

    The dimension is reduced to one row per key, then joined left so fact rows are never
    added or removed. It is broadcast when its measured size allows. A missing key gives
    ``fill`` (the text ``null`` by default); a matched NULL value stays NULL.
    """
    d = latest_per_key(dim.select(dim_key, value, *([order] if order else [])), dim_key, order)
    d = d.select(F.col(dim_key).alias("__lk"), F.col(value).alias("__lv"), F.lit(True).alias("__lhit"))
    d = checked_broadcast(d, max_broadcast_bytes)
    joined = facts.join(d, facts[fact_key] == d["__lk"], "left")
    filled = F.col("__lv") if fill is None else F.when(F.col("__lhit").isNull(), F.lit(fill)).otherwise(F.col("__lv"))
    return joined.withColumn(out, filled).drop("__lk", "__lv", "__lhit")


def cross_with_small(big: DataFrame, small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every row of ``big`` paired with every row of ``small``.

    The output is ``|big| x |small|`` rows by definition. If the small side's measured size allows
    a broadcast, the product is formed task-locally; otherwise pairs of partitions are combined.
    """
    return big.crossJoin(checked_broadcast(small, max_bytes))
