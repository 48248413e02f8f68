"""Streaming sessions against a plain version that takes one reading after the other."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from oracle import assert_same_bag
from runnel.plans.signals import readings, signal_session_windows
from runnel.session import scratch_path
from runnel.streaming.sessions import signal_sessions, signal_session_windows_stream
from runnel.tables import table_path

GAP, DELAY = 30_000, 2_000


def plain_sessions(rows: list[tuple[str, int, int]]) -> list[tuple]:
    """(signal, first, last, readings, cars), closing all sessions of all signals at each reading."""
    greatest, still_open, done = None, [], []
    for signal, cars, event in rows:
        watermark = None if greatest is None else greatest - DELAY
        ended = [s for s in still_open if watermark is not None and watermark >= s[2] + GAP - 1]
        done += ended
        still_open = [s for s in still_open if s not in ended]
        near = [s for s in still_open if s[0] == signal and s[1] - GAP <= event <= s[2] + GAP]
        if near or watermark is None or watermark < event + GAP - 1:
            still_open = [s for s in still_open if s not in near]
            parts = [*near, (signal, event, event, 1, cars)]
            still_open.append((signal, min(p[1] for p in parts), max(p[2] for p in parts), sum(p[3] for p in parts), sum(p[4] for p in parts)))
        greatest = event if greatest is None else max(greatest, event)
    return done + still_open


@pytest.fixture(scope="module")
def feed(spark):
    """A made-up feed of late readings, some between two sessions and some after the end of theirs."""
    dice, folder, rows, now = random.Random(4), scratch_path(spark, "feed"), [], 1_000_000
    for i in range(600):
        now += dice.choice([500, 4_000, 25_000])
        late = dice.choice([0, 0, 0, 1_000, 29_000, 45_000, 90_000])
        rows.append((10 * i, datetime(2026, 3, 2) + timedelta(seconds=i), f"{dice.choice(['A', 'A ', 'a', 'B'])},{dice.randint(0, 9)},{now - late}"))
    spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string").write.parquet(table_path(folder, "signal_feed"))
    return folder


def in_order(spark, folder: str) -> list[tuple]:
    return [(r["signal_id"], r["cars"], r["event_ms"]) for r in readings(spark, folder).orderBy("seq").collect()]


@pytest.mark.parametrize("rows_per_batch", [1_000, 200, 61])
def test_sessions_do_not_depend_on_the_batches(spark, feed, rows_per_batch):
    expected = plain_sessions(in_order(spark, feed))
    assert sum(s[3] for s in expected) < 600  # some readings came too late
    assert_same_bag(signal_sessions(spark, feed, rows_per_batch).collect(), expected)


def test_sessions_after_a_restart(spark, feed):
    work = scratch_path(spark, "sessions")
    first = signal_sessions(spark, feed, 150, work, stop_after_batches=2).count()
    assert first > 0
    done = signal_sessions(spark, feed, 150, work)
    assert_same_bag(done.collect(), plain_sessions(in_order(spark, feed)))


def test_sessions_of_the_sample_feed(spark, small_dir):
    found = signal_session_windows_stream(spark, small_dir)
    assert found.columns == signal_session_windows(spark, small_dir).columns
    assert found.agg({"readings": "sum"}).first()[0] == sum(s[3] for s in plain_sessions(in_order(spark, small_dir)))


def test_sessions_equal_the_batch_job_when_nothing_is_late(spark):
    folder, dice, now = scratch_path(spark, "ordered_feed"), random.Random(5), 0
    rows = []
    for i in range(300):
        now += dice.choice([0, 700, 20_000])
        rows.append((i, datetime(2026, 3, 2), f"{dice.choice('ABC')},{i % 7},{now}"))
    spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string").write.parquet(table_path(folder, "signal_feed"))
    assert_same_bag(signal_session_windows_stream(spark, folder).collect(), signal_session_windows(spark, folder).collect())
