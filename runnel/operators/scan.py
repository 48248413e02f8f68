"""Skew-safe running (prefix) aggregates.

Running totals, running maxima, row numbers, watermarks and session starts are all prefix
aggregates: for each row, an associative aggregate over the rows of its key that come
before it (or up to it) in a given order. ``Window.partitionBy(key).orderBy(order)``
computes them, but it puts every row of a key into one task, so a key holding a third of
the data would be processed by one core. A global prefix (no key at all) would go through
a single partition.

``prefix_aggregate`` splits the order domain into buckets instead:

1. each row gets a bucket, a range of order values chosen from approximate quantiles of the
   order column so that it holds about ``rows_per_bucket`` rows;
2. a window partitioned by ``(key, bucket)`` computes the prefix inside each bucket;
3. an ordinary aggregate (combined map-side) gives the per-``(key, bucket)`` totals - a
   table far smaller than the input - and an exclusive running aggregate over buckets
   turns them into the carry into each bucket;
4. the carry is joined back on exactly the columns the windowed rows are partitioned by
   (keys are made null-safe up front), so the large side is not shuffled again, and the
   small carry table is broadcast when adaptive execution sees it is small.

No task ever holds more than one bucket of one key, and the data is shuffled by
``(key, bucket)``, which spreads a hot key over many tasks. When the whole input fits in
one bucket, no key can be larger than a bucket and a plain keyed window is used; a scan
without a key is cut into buckets at any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_ROWS_PER_BUCKET = 4_000_000
ROWS_PER_BUCKET_CONF = "spark.runnel.scan.rowsPerBucket"
#: Quantile segments of the order column.
SEGMENTS = 32
_KINDS = ("sum", "count", "max", "min")
_BUCKET = "__scan_bucket"


def rows_per_bucket_setting(df: DataFrame, rows_per_bucket: int | None) -> int:
    """The bucket size: the argument, else ``spark.runnel.scan.rowsPerBucket``, else the default."""
    if rows_per_bucket is not None:
        return max(1, int(rows_per_bucket))
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return max(1, int(value)) if value else DEFAULT_ROWS_PER_BUCKET


@dataclass(frozen=True)
class Buckets:
    """Ranges of order values: segments that hold about as many rows each, cut to equal widths."""

    starts: tuple[int, ...]
    widths: tuple[int, ...]

    def of(self, value: Column) -> Column:
        """The bucket of an order value; buckets ascend with it."""

        def search(lo: int, hi: int) -> Column:
            if lo == hi:
                part = F.greatest((value - self.starts[lo]) / F.lit(self.widths[lo]), F.lit(0))
                return F.floor(part).cast("bigint") + (lo << 40)
            mid = (lo + hi + 1) // 2
            return F.when(value < self.starts[mid], search(lo, mid - 1)).otherwise(search(mid, hi))

        return search(0, len(self.starts) - 1)


def measure_buckets(df: DataFrame, order_col: str, rows_per_bucket: int, *, keyed: bool = True) -> Buckets | None:
    """Buckets of about ``rows_per_bucket`` rows, or None if each key fits one task as it is.

    Without a key there are always several buckets, so that no task gets all rows. Segments come
    from quantiles: far-off values, such as times given in seconds instead of milliseconds,
    stretch only the segment they are in.
    """
    quantiles = [k / SEGMENTS for k in range(SEGMENTS + 1)]
    row = df.agg(F.percentile_approx(F.col(order_col), quantiles, 1_000).alias("q"), F.count(F.col(order_col)).alias("n")).first()
    n = row["n"] or 0
    if row["q"] is None or keyed and n <= rows_per_bucket:
        return None
    starts = sorted({int(q) for q in row["q"]})
    parts = math.ceil(n / SEGMENTS / rows_per_bucket)
    ends = starts[1:] + [starts[-1] + 1]
    return Buckets(tuple(starts), tuple(max(1, math.ceil((e - s) / parts)) for s, e in zip(starts, ends, strict=True)))


def _null_safe_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by (is-null flag, value with NULL replaced) so plain equality is
    null-safe, and the join keys are exactly the columns the data is partitioned by."""
    cols = []
    for i, k in enumerate(by):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        df = df.withColumn(f"__kn{i}", F.col(k).isNull()).withColumn(f"__kv{i}", F.coalesce(F.col(k), default))
        cols += [f"__kn{i}", f"__kv{i}"]
    return df, cols


_WINDOW_FN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_COMBINE_FN = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def prefix_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    *,
    inclusive: bool = True,
    rows_per_bucket: int | None = None,
    bounded_rows: int | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``, ``count``, ``max``
    or ``min``; ``max``/``min`` accept structs, which gives max-by/min-by. Rows are ordered
    by ``order`` (the first column must be integral and is used for bucketing; the
    columns together should be unique within a key). With ``inclusive`` the row itself is
    part of its prefix; otherwise only earlier rows are (and the result for a key's first
    row is NULL, or 0 for counts). Keys are compared null-safely.

    ``bounded_rows`` states an upper bound on the input's row count that the caller already
    knows (a micro-batch capped by its trigger); with a key and within one bucket it skips the
    pass that measures the order column. ``buckets`` reuses those measured earlier (see
    ``measure_buckets``) when several scans run over the same order column.
    """
    for name, (kind, _) in aggs.items():
        if kind not in _KINDS:
            raise ValueError(f"{name}: unsupported running aggregate {kind!r}")
    by, order = list(by), list(order)
    limit = rows_per_bucket_setting(df, rows_per_bucket)
    if buckets is None and not (by and bounded_rows is not None and bounded_rows <= limit):
        buckets = measure_buckets(df, order[0], limit, keyed=bool(by))
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    if buckets is None:
        # Without rows to order, or with too few for any key to exceed a bucket: a plain window.
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(*frame)
        out = df.withColumns({name: _WINDOW_FN[kind](col).over(w) for name, (kind, col) in aggs.items()})
        return out.select(*df.columns, *[_finish(kind, F.col(name), None).alias(name) for name, (kind, _) in aggs.items()])

    x, keys = _null_safe_keys(df, by)
    x = x.withColumn(_BUCKET, buckets.of(F.col(order[0])))
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(*frame)
    x_local = x.withColumns(
        {f"__local_{name}": _WINDOW_FN[kind](col).over(local) for name, (kind, col) in aggs.items()}
    )
    # Per (key, bucket) totals: an ordinary aggregate, combined map-side before its shuffle.
    totals = x.groupBy(*keys, _BUCKET).agg(
        *[_WINDOW_FN[kind](col).alias(f"__total_{name}") for name, (kind, col) in aggs.items()]
    )
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        _BUCKET,
        *[_COMBINE_FN[kind](F.col(f"__total_{name}")).over(before).alias(f"__carry_{name}") for name, (kind, _) in aggs.items()],
    )
    joined = x_local.join(carry, on=[*keys, _BUCKET], how="left")
    return joined.select(
        *df.columns,
        *[_finish(kind, F.col(f"__local_{name}"), F.col(f"__carry_{name}")).alias(name) for name, (kind, _) in aggs.items()],
    )


def _finish(kind: str, local: Column, prior: Column | None) -> Column:
    """Combine a bucket-local running aggregate with the carry from earlier buckets."""
    if prior is None:
        return local.cast("bigint") if kind == "count" else local
    if kind == "count":
        return (F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))).cast("bigint")
    if kind == "sum":
        both_null = local.isNull() & prior.isNull()
        return F.when(both_null, F.lit(None)).otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0)))
    if kind == "max":
        return F.greatest(local, prior)
    return F.least(local, prior)


def row_number_by(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "n", **kw
) -> DataFrame:
    """1-based position of each row within its key, in ``order`` (skew-safe row_number)."""
    return prefix_aggregate(df, by, order, {name: ("count", F.lit(1))}, **kw)
