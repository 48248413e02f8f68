"""The skew-safe prefix scan equals a brute-force running aggregate, however it is bucketed."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.operators.scan import prefix_aggregate


def brute(rows, inclusive):
    """rows: (key, seq, v). Returns {seq: (sum, count, max, min)} over the key's earlier rows."""
    by_key = defaultdict(list)
    for k, s, v in rows:
        by_key[k].append((s, v))
    out = {}
    for items in by_key.values():
        items.sort()
        for i, (s, _) in enumerate(items):
            window = items[: i + 1] if inclusive else items[:i]
            vals = [v for _, v in window if v is not None]
            out[s] = (
                sum(vals) if vals else None,
                len([1 for _, v in window if v is not None]),
                max(vals) if vals else None,
                min(vals) if vals else None,
            )
    return out


def run_scan(spark, rows, inclusive, rows_per_bucket):
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    aggs = {
        "s": ("sum", F.col("v")),
        "c": ("count", F.col("v")),
        "mx": ("max", F.col("v")),
        "mn": ("min", F.col("v")),
    }
    out = prefix_aggregate(df, ["k"], ["seq"], aggs, inclusive=inclusive, rows_per_bucket=rows_per_bucket)
    return {r.seq: (r.s, r.c, r.mx, r.mn) for r in out.collect()}


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("rows_per_bucket", [1, 7, 10_000])
def test_scan_matches_brute_force_with_hot_key(spark, inclusive, rows_per_bucket):
    rnd = random.Random(5)
    rows = []
    seq = 0
    for _ in range(400):
        seq += rnd.randint(1, 50)  # gaps in the log position
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 9)}")
        value = None if rnd.random() < 0.05 else rnd.randint(-100, 100)
        rows.append((key, seq, value))
    assert run_scan(spark, rows, inclusive, rows_per_bucket) == brute(rows, inclusive)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 6),
)
def test_scan_property(spark, items, rows_per_bucket):
    rows = [(k, i * 3, v) for i, (k, v) in enumerate(items)]
    assert run_scan(spark, rows, True, rows_per_bucket) == brute(rows, True)


def test_global_scan_without_key(spark):
    rows = [(i, v) for i, v in enumerate([5, 1, 9, 3, 9, 2, 11])]
    df = spark.createDataFrame(rows, "seq long, v long")
    out = prefix_aggregate(df, [], ["seq"], {"m": ("max", F.col("v"))}, inclusive=False, rows_per_bucket=2)
    got = [r.m for r in out.orderBy("seq").collect()]
    assert got == [None, 5, 5, 9, 9, 9, 9]
