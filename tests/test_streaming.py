"""Streaming jobs: replay order, stream equals batch, stop/restart recovery, replay safety."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_bag, check
from runnel.plans import signals
from runnel.plans.events import parse_event_feed
from runnel.session import scratch_path
from runnel.sinks.keyed import KeyedTable
from runnel.streaming import events, jobs
from runnel.streaming import signals as stream_signals
from runnel.streaming.runner import run_until_exhausted


def test_replay_batches_are_sized_and_ordered(spark, small_dir):
    ranges = jobs.batch_seq_ranges(spark, small_dir, "order_feed", 150, scratch_path(spark, "ranges"))
    got = ranges.orderBy("batch_id").collect()
    assert sum(r.rows for r in got) == 800
    assert all(r.rows == 150 for r in got[:-1])
    assert all(b.min_seq > a.max_seq for a, b in zip(got, got[1:]))


def test_resumable_source_survives_restarts(spark, small_dir):
    work = scratch_path(spark, "resume")
    first = jobs.resumable_offset_source(spark, small_dir, rows_per_batch=100, work_dir=work, stop_after_batches=2)
    assert 0 < first.count() < 800
    second = jobs.resumable_offset_source(spark, small_dir, rows_per_batch=100, work_dir=work, stop_after_batches=3)
    assert second.count() < 800
    final = jobs.resumable_offset_source(spark, small_dir, rows_per_batch=100, work_dir=work)
    stats = final.agg(F.count(F.lit(1)).alias("n"), F.sum("seq").alias("s"), F.count_distinct("seq").alias("d")).first()
    assert stats.n == 800 and stats.d == 800
    check(final, small_dir, jobs.RESUMABLE_OFFSET_SOURCE_SQL, "resume")


def test_keyed_table_replaces_rows_and_takes_replays(spark):
    table = KeyedTable(spark, scratch_path(spark, "keyed"), "word string, count bigint", ["word"])
    assert table.read().isEmpty()
    for batch_id, rows in [(0, [("a", 3), ("a ", 1)]), (1, [("a", None)]), (1, [("a", 2)])]:  # batch 1 comes twice
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("a ", 1)]


def test_keyed_state_streams_equal_batch(spark, small_dir):
    work = scratch_path(spark, "running_stream")
    stream_signals.signal_running_totals_stream(spark, small_dir, 700, work, stop_after_batches=2)
    totals = stream_signals.signal_running_totals_stream(spark, small_dir, 700, work)
    check(totals, small_dir, signals.SIGNAL_RUNNING_TOTALS_SQL, "running totals stream")
    maxima = stream_signals.signal_running_max_stream(spark, small_dir, 900)
    check(maxima, small_dir, signals.SIGNAL_RUNNING_MAX_SQL, "running max stream")
    tumbling = stream_signals.signal_count_windows_stream(spark, small_dir, 5, None, 800)
    check(tumbling.select("signal_id", "window_no", "total", "last_seq"), small_dir,
          signals.SIGNAL_COUNT_WINDOW_SUMS_SQL, "count windows stream")
    sliding = stream_signals.signal_count_windows_stream(spark, small_dir, 5, 3, 800)
    check(sliding.select("signal_id", "at_seq", "total"), small_dir, signals.SIGNAL_COUNT_SLIDING_SUMS_SQL, "sliding stream")


def test_stream_enrichment_equals_batch_as_of(spark, small_dir):
    from runnel.plans import events as event_plans
    from runnel.streaming import events as stream_events

    work = scratch_path(spark, "enrich_stream")
    stream_events.enrich_events_stream(spark, small_dir, rows_per_batch=150, work_dir=work, stop_after_batches=2)
    final = stream_events.enrich_events_stream(spark, small_dir, rows_per_batch=150, work_dir=work)
    check(final, small_dir, event_plans.EVENT_ENRICH_POLLED_USERS_SQL, "stream enrichment")


def test_window_running_total_survives_restart(spark, small_dir):
    work = scratch_path(spark, "window_totals")
    stream_signals.window_counts_to_table(spark, small_dir, work_dir=work, rows_per_batch=700, stop_after_batches=2)
    final = stream_signals.window_counts_to_table(spark, small_dir, work_dir=work, rows_per_batch=700)
    check(final, small_dir, signals.SIGNAL_WINDOW_RUNNING_TOTAL_SQL, "window running total stream")
    assert not any("/partials/" in file for file in final.inputFiles())  # they are added up once, not for each pass


@pytest.mark.parametrize("rows_per_batch", [3400, 1200, 300], ids=["one-batch", "three-batches", "many-batches"])
def test_running_totals_independent_of_batching(spark, small_dir, rows_per_batch):
    out = stream_signals.signal_running_totals_stream(spark, small_dir, rows_per_batch)
    check(out, small_dir, signals.SIGNAL_RUNNING_TOTALS_SQL, f"running totals, {rows_per_batch} rows a batch")


@pytest.mark.parametrize("rows_per_batch", [100, 1])
def test_signals_that_differ_in_spaces_or_case_keep_their_own_totals(spark, rows_per_batch):
    folder, long = scratch_path(spark, "exact_feed"), "L" * 40_000  # made-up readings
    lines = [f"{name},{n},1000" for n, name in enumerate(["A", "A ", "a", long, "A "], 1)]
    rows = [(n, None, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string").write.parquet(f"{folder}/signal_feed.parquet")
    got = stream_signals.late_window_totals_to_table(spark, folder, rows_per_batch=rows_per_batch)
    assert {r.signal_id: r.total_cars for r in got.collect()} == {"A": 1, "A ": 7, "a": 3, long: 4}


def test_broken_payloads_are_set_aside_by_the_stream(spark, odd_dir):
    work = scratch_path(spark, "enrich")
    events.enrich_events_stream(spark, odd_dir, work_dir=work, rows_per_batch=400)
    expected = parse_event_feed(spark.read.parquet(f"{odd_dir}/event_feed.parquet"))[1]
    assert_same_bag(spark.read.parquet(f"{work}/rejected").drop("batch").collect(), expected.collect())
    assert expected.count() > 0


def test_enrichment_reads_every_message_once(spark, small_dir, monkeypatch):
    queries = []
    monkeypatch.setattr(events, "run_until_exhausted", lambda *args: queries.append(run_until_exhausted(*args)))
    events.enrich_events_stream(spark, small_dir)
    read = sum(progress["numInputRows"] for query in queries for progress in query.recentProgress)
    assert read == spark.read.parquet(f"{small_dir}/event_feed.parquet").count()
