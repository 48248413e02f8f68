"""Physical plans: native jobs stay in the JVM, scans are pruned, and no fact table is
funnelled through a single partition."""

from __future__ import annotations

import re

import pytest

from runnel.plans import orders, scores, signals, students
from runnel.sources.replay import in_batches

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        signals.signal_running_totals,
        signals.signal_late_window_counts,
        signals.signal_session_windows,
        signals.signal_count_sliding_sums,
        orders.order_window_stats_sql,
        scores.score_student_lookup,
        students.student_city_full_join,
    ],
    ids=lambda f: f.__name__,
)
def test_native_jobs_have_no_python_stage(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not any(stage in plan for stage in PYTHON_STAGES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed_plan(scores.subject_score_sum(spark, small_dir))
    assert "ReadSchema: struct<subject_id:int,score:double>" in plan


def test_keyless_watermark_is_not_single_partition(spark, sf_dir):
    plan = executed_plan(signals.signal_watermark_trace(spark, sf_dir))
    assert "hashpartitioning(__scan_bucket" in plan
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-bucket totals (one row per bucket) may be gathered in one place.
            assert lines[i + 1].startswith("HashAggregate(keys=[__scan_bucket"), plan


def test_hot_key_spread_over_buckets(spark, sf_dir):
    spark.conf.set("spark.runnel.scan.rowsPerBucket", "5000")
    try:
        plan = executed_plan(signals.signal_running_totals(spark, sf_dir))
    finally:
        spark.conf.unset("spark.runnel.scan.rowsPerBucket")
    assert "hashpartitioning(__kn0" in plan and "__scan_bucket" in plan


def test_lookup_broadcasts_only_within_measured_limit(spark):
    from runnel.operators import joins

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.createDataFrame([(i % 7,) for i in range(50)], "k int")
        dim = spark.createDataFrame([(i, f"name{i}") for i in range(7)], "id int, name string")
        small = executed_plan(joins.lookup(facts, dim, "k", "id", "name", "n"))
        assert "BroadcastHashJoin" in small
        large = executed_plan(joins.lookup(facts, dim, "k", "id", "name", "n", max_broadcast_bytes=10))
        assert "BroadcastHashJoin" not in large
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sliding_counts_add_up_readings_before_giving_them_to_windows(spark, sf_dir):
    plan = signals.signal_sliding_proctime_counts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.index("Expand"):]


def test_laying_out_a_replay_shuffles_only_the_order_column(spark, small_dir, capsys):
    in_batches(spark.read.parquet(f"{small_dir}/signal_feed.parquet"), "seq", 500).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("line#" in columns for columns in shuffled)
