"""User functions with setup: per task, per partition and per worker.

Costly setup (loading a lookup table, building a parser, opening a client) belongs outside
the per-row path. ``mapInPandas`` gives each task an iterator of Arrow batches, so setup
runs once before the loop and rows are processed a batch at a time with pandas. Files
shipped with ``SparkContext.addFile`` are cached per Python worker process, so they are
read once per worker, not once per row or per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from runnel.session import ensure_workers_import

_WORKER_CACHE: dict[str, Any] = {}


def map_with_task_setup(
    df: DataFrame,
    setup: Callable[[], Any],
    fn: Callable[[pd.DataFrame, Any, int], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``fn(batch, state, task_index)`` to every batch, with ``state = setup()`` once per task."""
    ensure_workers_import(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        task_index = TaskContext.get().partitionId()
        for batch in batches:
            yield fn(batch, state, task_index)

    return df.mapInPandas(run, schema)


def worker_cached(key: str, load: Callable[[], Any]) -> Any:
    """Load a value once per Python worker process and reuse it for later tasks."""
    if key not in _WORKER_CACHE:
        _WORKER_CACHE[key] = load()
    return _WORKER_CACHE[key]


def read_id_name_file(path: str) -> dict[int, str]:
    """Read ``id,name`` lines (split at the first comma, name unchanged) into a dict."""
    out: dict[int, str] = {}
    with open(path, encoding="utf-8", newline="\n") as fh:
        for raw in fh:
            line = raw[:-1] if raw.endswith("\n") else raw
            head, sep, rest = line.partition(",")
            if sep:
                out[int(head)] = rest
    return out


def lookup_from_shipped_file(
    df: DataFrame, file_path: str, key: str, out: str, schema: str, fill: str = "null"
) -> DataFrame:
    """Add ``out`` = the name for ``key`` from an ``id,name`` file shipped to every worker.

    The file goes out once with ``addFile``; each worker process parses it once and keeps
    the dict. Keys missing from the file get ``fill``. Use this when the lookup table is a
    file rather than a table; for tables, a broadcast join does the same job.
    """
    spark = df.sparkSession
    ensure_workers_import(spark)
    spark.sparkContext.addFile(file_path)
    name = os.path.basename(file_path.rstrip("/"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = worker_cached(f"idname:{file_path}", lambda: read_id_name_file(SparkFiles.get(name)))
        for batch in batches:
            found = batch[key].map(names)
            batch[out] = found.where(found.notna(), fill)
            yield batch

    return df.mapInPandas(run, schema)
