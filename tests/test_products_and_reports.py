"""Carts, trending products, jams, order alerts and exam reports against plain versions."""

from __future__ import annotations

import random
from itertools import groupby

from oracle import assert_same_bag, check
from runnel.operators.windows import runs_where
from runnel.plans.products import carts_settled, users_by_window
from runnel.plans.reports import student_report_cards
from runnel.session import scratch_path
from runnel.streaming.alerts import ALERT, ORDER_SPIKE_ALERTS_SQL, spike_alerts
from runnel.tables import table_path


def made_up_events(spark, n: int = 400):
    dice = random.Random(7)
    kinds = ["cart", "cart", "purchase", "browse"]
    rows = [(dice.choice(["u", "u ", "U"]), dice.randint(1, 3), dice.choice(kinds), dice.randint(0, 300) * 60 + dice.choice([-1, 0, 1])) for _ in range(n)]
    rows += rows[:50]  # repeated messages
    return rows, spark.createDataFrame(rows, "user_id string, product_id int, event_type string, at bigint")


def test_carts_meet_the_earliest_purchase_in_time(spark):
    rows, events = made_up_events(spark)
    expected = []
    for user, product, _, at in {r for r in rows if r[2] == "cart"}:
        bought = [r[3] for r in rows if r[:3] == (user, product, "purchase") and at <= r[3] <= at + 600]
        expected.append((user, product, at, min(bought, default=None)))
    assert {e[3] - e[2] for e in expected if e[3] is not None} >= {0, 600}  # both ends of the ten minutes occur
    assert_same_bag(carts_settled(events).collect(), expected)


def test_users_count_once_in_every_window(spark):
    rows, events = made_up_events(spark)
    users: dict[tuple[int, int], set[str]] = {}
    for user, product, _, at in rows:
        for first in range(at // 60 - 9, at // 60 + 1):
            users.setdefault((product, first), set()).add(user)
    assert_same_bag(users_by_window(events).collect(), [(*k, len(v)) for k, v in users.items()])


def test_runs_across_buckets(spark):
    dice = random.Random(8)
    rows = [(key, at, dice.random() < 0.7) for key in "aab" for at in dice.sample(range(1_000), 150)]
    rows = sorted({(key, at): (key, at, heavy) for key, at, heavy in rows}.values())
    runs = [(key, [r[1] for r in run]) for (key, heavy), run in groupby(rows, lambda r: (r[0], r[2])) if heavy]
    table = spark.createDataFrame(rows, "key string, at bigint, heavy boolean")
    for size in (10, 1_000):
        found = runs_where(table, ["key"], ["at"], table["heavy"], rows_per_bucket=size).groupBy("key", "run").agg({"at": "collect_set"})
        assert_same_bag([(r[0], sorted(r[2])) for r in found.collect()], runs)


def test_alerts_do_not_depend_on_batches_and_restarts(spark, sf_dir):
    work = scratch_path(spark, "alerts")
    first = spike_alerts(spark, sf_dir, 3_000, work, stop_after_batches=1).count()
    assert check(spike_alerts(spark, sf_dir, 3_000, work), sf_dir, ORDER_SPIKE_ALERTS_SQL) > first


def test_resent_orders_raise_no_alert(spark):
    folder = scratch_path(spark, "orders")
    money = [10, 10, 10, 10, 10, 100, 101]  # 100 is ten times the mean, not more
    rows = [(i, f"o{i}", 1, m) for i, m in enumerate(money)] + [(7, "o0", 1, 9_999), (8, "O0", 2, 9_999), (9, "o9", 1, 9_999)]
    spark.createDataFrame(rows, "seq bigint, order_id string, user_id bigint, money bigint").write.parquet(table_path(folder, "order_feed"))
    for size in (100, 4):
        assert [tuple(r) for r in spike_alerts(spark, folder, size).collect()] == [(9, "o9", 1, 9_999, 7, 251)]


def test_no_orders_no_alerts(spark):
    folder = scratch_path(spark, "no_orders")
    spark.createDataFrame([], "seq bigint, order_id string, user_id bigint, money bigint").write.parquet(table_path(folder, "order_feed"))
    assert spike_alerts(spark, folder).schema == spark.createDataFrame([], ALERT).schema


def test_unmatched_scores_are_set_aside_once(spark, odd_dir):
    path = scratch_path(spark, "unmatched")
    student_report_cards(spark, odd_dir, path)
    sql = """SELECT DISTINCT * FROM exam_scores WHERE student_id NOT IN (SELECT student_id FROM students)
             OR subject_id NOT IN (SELECT subject_id FROM subjects)"""
    unmatched = spark.read.parquet(path).select("score_id", "student_id", "subject_id", "score")
    assert check(unmatched, odd_dir, sql) > 0
