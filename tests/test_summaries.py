"""Ordered steps and exact percentiles against plain Python versions."""

from __future__ import annotations

import random

from runnel.operators.funnel import stages_reached
from runnel.operators.quantiles import exact_percentile


def plain_stage(events: list[tuple[int, str]], steps: tuple[str, ...]) -> int:
    stage, since = 0, float("-inf")
    while stage < len(steps) and (times := [t for t, s in events if s == steps[stage] and t >= since]):
        stage, since = stage + 1, min(times)
    return stage


def test_stages_equal_a_plain_fold(spark):
    dice, steps = random.Random(1), ("look", "take", "pay")
    rows = []
    for key in range(200):
        for _ in range(dice.randint(1, 12)):
            rows.append((key, dice.randint(-50, 50), dice.choice([*steps, "other", None])))
    rows += rows[::7] + [(1, None, "look")]
    df = spark.createDataFrame(rows, "key int, at int, step string")
    for span in (3, 7, 1000):
        got = {r["key"]: r["stage"] for r in stages_reached(df, ["key"], "at", "step", steps, span).collect()}
        for key in range(200):
            events = [(t, s) for k, t, s in rows if k == key and t is not None]
            assert got.get(key, 0) == plain_stage(events, steps)


def test_steps_at_the_same_time_count_in_their_order(spark):
    df = spark.createDataFrame([("a", 5, "pay"), ("a", 5, "take"), ("a", 5, "look")], "key string, at int, step string")
    assert stages_reached(df, ["key"], "at", "step", ("look", "take", "pay")).first()["stage"] == 3


def test_percentiles_are_exact(spark):
    dice, rows = random.Random(2), []
    for key, n in ((None, 40), ("a", 1), ("b", 100), ("c", 101), ("d", 999)):
        far = dice.choice([10, 10**6, 10**12, 2**62])
        rows += [(key, dice.randint(-far, far) if dice.random() < 0.7 else dice.randint(-3, 3)) for _ in range(n)]
    df = spark.createDataFrame([*rows, ("a", None), ("none", None)], "key string, value bigint")
    for percent in (1, 50, 99, 100):
        got = {r["key"]: r["percentile"] for r in exact_percentile(df, ["key"], "value", percent).collect()}
        for key in got:
            values = sorted(v for k, v in rows if k == key)
            assert got[key] == next(v for i, v in enumerate(values, 1) if 100 * i >= percent * len(values))
        assert set(got) == {None, "a", "b", "c", "d"}
