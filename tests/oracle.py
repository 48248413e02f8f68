"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "signal_feed", "order_feed", "event_feed", "word_lines", "user_snapshots",
    "students", "student_polls", "exam_scores", "subjects", "city_codes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def sql_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def assert_same_bag(spark_rows, oracle_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(oracle_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: spark {sum(a.values())} rows, oracle {sum(b.values())} rows\n"
            f"  only in spark: {only_a}\n  only in oracle: {only_b}"
        )


def check(spark_df, folder: str, sql: str, label: str = "") -> int:
    cols = spark_df.columns
    rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert_same_bag(rows, sql_rows(folder, sql), label)
    return len(rows)
