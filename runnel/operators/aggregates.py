"""Grouped and global aggregations.

All of these are built-in aggregate functions, so Spark combines partial results before
the shuffle (map-side combine) and a hot key costs no more than its partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extremes(df: DataFrame, key: str, value: str, prefix: str = "") -> DataFrame:
    """Smallest and largest non-null ``value`` per key (the extreme values only)."""
    return df.groupBy(key).agg(F.min(value).alias(f"min_{prefix}{value}"), F.max(value).alias(f"max_{prefix}{value}"))


def extreme_rows(df: DataFrame, key: str, value: str, carry: Sequence[str], tiebreak: str) -> DataFrame:
    """Per key, the whole rows holding the smallest and the largest ``value``.

    Rows with a NULL ``value`` are ignored. Ties go to the smallest ``tiebreak`` for both
    extremes. Adds ``min_<c>`` and ``max_<c>`` for each carried column.
    """
    rows = df.where(F.col(value).isNotNull())
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    lo = F.min_by(payload, F.struct(F.col(value), F.col(tiebreak)))
    hi = F.max_by(payload, F.struct(F.col(value), -F.col(tiebreak)))
    agg = rows.groupBy(key).agg(lo.alias("__lo"), hi.alias("__hi"))
    return agg.select(
        key,
        *[F.col("__lo").getField(c).alias(f"min_{c}") for c in carry],
        *[F.col("__hi").getField(c).alias(f"max_{c}") for c in carry],
    )


def fold_global(df: DataFrame, aggs: dict[str, Column], guard: str) -> DataFrame:
    """One row folding the whole input without a key; no row at all when ``guard`` is 0.

    SQL's keyless aggregate returns one all-NULL row on empty input, whereas a reduce over
    an empty set returns nothing; the guard (a count) restores the latter.
    """
    out = df.agg(*[v.alias(k) for k, v in aggs.items()])
    return out.where(F.col(guard) > 0)


def sorted_lists(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key, every non-null ``value`` gathered into one ascending array (duplicates kept)."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One whole row per key: the row with the smallest ``order``.

    ``min_by`` over a struct of the row is an ordinary aggregate, so it combines partial
    results before the shuffle instead of sorting every key's rows.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__r"))
    return picked.select(*[F.col("__r").getField(c).alias(c) for c in cols])


def reduce_by_key(df: DataFrame, key: str, values: Sequence[str], fn, schema: str) -> DataFrame:
    """Fold the ``values`` of each key with an arbitrary associative, commutative ``fn``.

    ``fn(a, b) -> c`` takes and returns tuples of the value columns. Use built-in aggregates
    when they express the fold; this path is for user functions. Each partition first
    folds its own rows per key (a map-side combine in ``mapInPandas``), so only one partial
    per key and partition is shuffled, and the partials are folded per key with
    ``applyInPandas``. ``schema`` is the output schema: the key, then the value columns.
    """
    from functools import reduce

    import pandas as pd

    from runnel.session import ensure_workers_import

    ensure_workers_import(df.sparkSession)
    cols = [key, *values]

    def fold_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for k, group in pdf.groupby(key, sort=False, dropna=False):
            rows = group[list(values)].itertuples(index=False, name=None)
            out.append((None if pd.isna(k) else k, *reduce(fn, rows)))
        return pd.DataFrame(out, columns=cols)

    def partial(batches):
        for pdf in batches:
            if len(pdf):
                yield fold_frame(pdf)

    partials = df.select(*cols).mapInPandas(partial, schema)
    return partials.groupBy(key).applyInPandas(fold_frame, schema)


def reduce_groups(df: DataFrame, key: str, fn, schema: str) -> DataFrame:
    """Apply a whole-group function: ``fn(pdf)`` sees every row of one key and returns rows.

    The group is held in one task, so use it for groups whose size is bounded; an
    associative fold should use ``reduce_by_key`` or built-in aggregates instead.
    """
    from runnel.session import ensure_workers_import

    ensure_workers_import(df.sparkSession)
    return df.groupBy(key).applyInPandas(fn, schema)
