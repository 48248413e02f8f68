"""Routing and combining streams: named routes, checked unions and two-input maps."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def with_routes(df: DataFrame, route: Column, name: str = "route") -> DataFrame:
    """Tag each row with the route(s) it belongs to (a string or an array of strings)."""
    return df.withColumn(name, route)


def select_routes(df: DataFrame, names: Iterable[str], route_col: str = "route") -> DataFrame:
    """Rows tagged with any of ``names``; a row with several matching tags appears once."""
    names = list(names)
    col = F.col(route_col)
    if isinstance(df.schema[route_col].dataType, ArrayType):
        return df.where(F.arrays_overlap(col, F.array(*[F.lit(n) for n in names])))
    return df.where(col.isin(names))


def parity_route(value: Column) -> Column:
    """``even`` when the non-negative remainder of ``value`` by 2 is 0, else ``odd``."""
    return F.when(F.pmod(value, F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))


def union_all_checked(*frames: DataFrame) -> DataFrame:
    """Append frames with identical column names and types, keeping duplicates.

    Spark would silently widen mismatched types; here a mismatch is an error, so every
    input must be projected to the same schema first.
    """
    first = frames[0]
    expected = [(f.name, f.dataType) for f in first.schema.fields]
    for other in frames[1:]:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if got != expected:
            raise TypeError(f"union inputs differ: {expected} vs {got}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def connect(
    left: DataFrame,
    right: DataFrame,
    map_left: Callable[[DataFrame], DataFrame],
    map_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map two differently typed inputs with their own functions into one common stream."""
    return union_all_checked(map_left(left), map_right(right))
