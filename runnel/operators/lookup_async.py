"""Concurrent key/value lookups from inside tasks.

When the lookup target is a remote service rather than a table, each task opens one client
and keeps up to ``capacity`` requests in flight on threads of their own, so network latency
overlaps instead of adding up per row.

* ordered: results leave in input order; a request that exceeds ``timeout_s`` fails the
  task (and, after retries, the job);
* unordered: results leave as answers arrive; a timed-out request is logged and emits
  nothing.

A client is any object with ``get(key) -> str | None``, made by a picklable factory that
runs once per task on the executor.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, wait
from concurrent.futures import TimeoutError as FutureTimeout
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame

from runnel.session import ensure_workers_import

log = logging.getLogger(__name__)


class KeyValueClient(Protocol):
    """What a lookup needs from a store client: one ``get`` per key (None when absent)."""

    def get(self, key: str | None) -> str | None: ...


class ParquetTableClient:
    """A read-only key/value store holding a two-column table, loaded when opened.

    Stands in for a remote store in tests and in setups where the store's content is
    exported as a small file; the lookup operator treats it like any other client.
    """

    def __init__(self, path: str, key: str, value: str):
        import pyarrow.parquet as pq

        from runnel.session import local_path

        t = pq.read_table(local_path(path), columns=[key, value])
        self._data = dict(zip(t.column(key).to_pylist(), t.column(value).to_pylist()))

    def get(self, key):
        return None if key is None else self._data.get(key)


def _text(v) -> str:
    return "null" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)


def async_lookup(
    df: DataFrame,
    key: str,
    client_factory: Callable[[], KeyValueClient],
    render: Callable[[str | None, str | None], str],
    out: str = "result",
    *,
    keep: tuple[str, ...] = (),
    ordered: bool = True,
    capacity: int = 16,
    timeout_s: float = 1.0,
) -> DataFrame:
    """Look up ``key`` of every row and add ``out = render(key, value)``."""
    ensure_workers_import(df.sparkSession)
    fields = [df.schema[c] for c in keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + f", {out} string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            keys = [None if pd.isna(k) else k for k in batch[key].tolist()]
            rows = batch[list(keep)].to_dict("records")
            if ordered:
                results = _ordered(client, keys, capacity, timeout_s)
                picked = rows
            else:
                done = _unordered(client, keys, capacity, timeout_s)
                picked = [rows[i] for i, _ in done]
                results = [r for _, r in done]
            frame = pd.DataFrame(picked, columns=list(keep))
            frame[out] = [render(_text(k), _text(v)) for k, v in results]
            yield frame

    return df.mapInPandas(run, schema)


def _request(client: KeyValueClient, key: str | None) -> Future:
    """Start a lookup at once, on a thread of its own; gives the value and the seconds it took.

    A lookup that hangs keeps only its own thread, so the ones after it still start on time.
    """
    answer, start = Future(), time.monotonic()

    def run() -> None:
        try:
            value = client.get(key)
            answer.set_result((value, time.monotonic() - start))
        except BaseException as error:
            answer.set_exception(error)

    threading.Thread(target=run, daemon=True).start()
    return answer


def _ordered(client, keys, capacity, timeout_s):
    out, window = [], deque()
    for k in keys:
        if len(window) >= capacity:
            out.append(_finish(*window.popleft(), timeout_s))
        window.append((k, _request(client, k), time.monotonic() + timeout_s))
    while window:
        out.append(_finish(*window.popleft(), timeout_s))
    return out


def _finish(k, answer, deadline, timeout_s):
    try:
        value, took = answer.result(timeout=max(0.0, deadline - time.monotonic()))
    except FutureTimeout:
        took = timeout_s + 1
    if took > timeout_s:
        raise TimeoutError(f"lookup of key {k!r} exceeded {timeout_s}s")
    return k, value


def _unordered(client, keys, capacity, timeout_s):
    out, pending, waiting = [], {}, deque(enumerate(keys))
    while pending or waiting:
        while waiting and len(pending) < capacity:
            i, k = waiting.popleft()
            pending[_request(client, k)] = (i, k, time.monotonic() + timeout_s)
        next_deadline = min(d for _, _, d in pending.values())
        done, _ = wait(list(pending), timeout=max(0.0, next_deadline - time.monotonic()), return_when=FIRST_COMPLETED)
        now = time.monotonic()
        for answer, (i, k, deadline) in list(pending.items()):
            if answer in done and answer.result()[1] <= timeout_s:
                out.append((i, (k, answer.result()[0])))
            elif answer in done or deadline <= now and not answer.done():
                log.warning("lookup of key %r timed out after %ss; no result emitted", k, timeout_s)
            else:
                continue
            del pending[answer]
    return out
