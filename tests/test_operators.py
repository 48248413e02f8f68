"""Operators on small inputs built here, including odd rows (nulls, ties, repeats, negatives)."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from runnel.operators import aggregates, joins, lateness, layout, lookup_async, routing, running, windows
from runnel.operators.enrich import asof_attributes
from runnel.plans.students import home_levels


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# --- unions, reduces, distinct ---------------------------------------------------------


def test_union_keeps_duplicates_and_checks_types(spark):
    a = spark.createDataFrame([("walnut",), ("elm",), ("birch",)], "w string")
    b = spark.createDataFrame([("walnut",), ("elm",), ("aspen",)], "w string")
    out = routing.union_all_checked(a, b, b)
    assert out.count() == 9
    counts = {r.w: r["count"] for r in out.groupBy("w").count().collect()}
    assert counts == {"walnut": 3, "elm": 3, "aspen": 2, "birch": 1}
    with pytest.raises(TypeError):
        routing.union_all_checked(a, spark.createDataFrame([(1,)], "w int"))


def test_fold_global_and_empty_input(spark):
    df = spark.createDataFrame([("tram", 4), ("bus", 3), ("tram", -2), ("ferry", 1)], "w string, n int")
    out = aggregates.fold_global(df, {"total": F.sum("n"), "rows": F.count(F.lit(1))}, guard="rows")
    assert rows(out, "total", "rows") == [(6, 4)]
    empty = df.where("n > 5")
    assert aggregates.fold_global(empty, {"total": F.sum("n"), "rows": F.count(F.lit(1))}, guard="rows").count() == 0


def test_first_per_key_and_distinct(spark):
    df = spark.createDataFrame([("north", 8, 31), ("north", 6, 12), ("north", 8, 40), ("south", 3, 20)], "w string, n int, seq long")
    assert rows(aggregates.first_per_key(df, "w", "seq"), "w", "n") == [("north", 6), ("south", 3)]
    assert df.select("w", "n").distinct().count() == 3


def test_extreme_rows_tie_break(spark):
    data = [(11, "tea", 12.5), (12, "tea", 3.0), (13, "coffee", 3.0), (14, "tea", 3.0), (15, "coffee", None), (16, "tea", 14.0)]
    df = spark.createDataFrame(data, "id long, subject string, score double")
    out = aggregates.extreme_rows(df, "subject", "score", ["id"], tiebreak="id")
    assert rows(out, "subject", "min_id", "max_id") == [
        ("coffee", 13, 13), ("tea", 12, 16)
    ]


# --- joins and lookups ------------------------------------------------------------------


def users_cities(spark):
    # Users and cities made up for the test.
    users = spark.createDataFrame([(1, "Odile"), (2, "Tomas"), (3, "Ines"), (5, None)], "id int, name string")
    cities = spark.createDataFrame([(1, "Norwick"), (2, "Salterby"), (4, "Greyport"), (5, "")], "cid int, city string")
    return users, cities


def test_outer_joins_fill_only_missing_rows(spark):
    users, cities = users_cities(spark)
    left = joins.outer_join_filled(users, cities, "id", "cid", "left")
    got = rows(left.select("id", "name", joins.fill_if_absent(F.col("city"), "__right_hit").alias("city")), "id", "name", "city")
    assert got == [(1, "Odile", "Norwick"), (2, "Tomas", "Salterby"), (3, "Ines", "null"), (5, None, "")]
    right = joins.outer_join_filled(users, cities, "id", "cid", "right")
    got = rows(right.select("cid", "city", joins.fill_if_absent(F.col("name"), "__left_hit").alias("name")), "cid", "city", "name")
    assert got == [(1, "Norwick", "Odile"), (2, "Salterby", "Tomas"), (4, "Greyport", "null"), (5, "", None)]
    full = joins.outer_join_filled(users, cities, "id", "cid", "full")
    key = F.when(F.col("__left_hit").isNotNull(), F.col("id")).otherwise(F.col("cid"))
    got = full.select(
        key.alias("k"),
        joins.fill_if_absent(F.col("name"), "__left_hit").alias("name"),
        joins.fill_if_absent(F.col("city"), "__right_hit").alias("city"),
    )
    assert (4, "null", "Greyport") in rows(got, "k", "name", "city")
    assert (3, "Ines", "null") in rows(got, "k", "name", "city")
    assert got.count() == 5


def test_lookup_never_adds_rows_and_fills_unknown(spark):
    scores = spark.createDataFrame([(21, "rowing", 4), (22, "chess", 9), (27, "judo", 1)],
                                   "sid int, subject string, score int")
    students = spark.createDataFrame([(21, "Abel"), (22, "Cy"), (22, "Cyrus"), (23, None)],
                                     "id int, name string")
    out = joins.lookup(scores, students, "sid", "id", "name", "name", order=None)
    assert out.count() == 3
    got = dict(rows(out, "sid", "name"))
    assert got[21] == "Abel" and got[27] == "null" and got[22] in ("Cy", "Cyrus")


def test_lookup_last_duplicate_wins_with_order(spark):
    facts = spark.createDataFrame([(3,)], "sid int")
    dim = spark.createDataFrame([(3, "old", 1), (3, "new", 2)], "id int, name string, version int")
    out = joins.lookup(facts, dim, "sid", "id", "name", "name", order="version")
    assert rows(out, "sid", "name") == [(3, "new")]


@pytest.mark.parametrize(
    "strategy,marker",
    [
        ("broadcast_right", "BroadcastHashJoin"),
        ("broadcast_left", "BroadcastHashJoin"),
        ("shuffle_hash_right", "ShuffledHashJoin"),
        ("shuffle_hash_left", "ShuffledHashJoin"),
        ("merge", "SortMergeJoin"),
    ],
)
def test_hinted_join_uses_requested_strategy(spark, strategy, marker):
    a = spark.createDataFrame([(i, i % 3) for i in range(30)] + [(99, 2)], "id long, k int")
    b = spark.createDataFrame([(0, "x"), (1, "y")], "k int, name string")
    plain = a.join(b, "k")
    hinted = joins.hinted_join(a, b, "k", "inner", strategy)
    assert marker in hinted._jdf.queryExecution().executedPlan().toString()
    assert rows(hinted, "id", "name") == rows(plain, "id", "name")


def test_cross_with_small_pairs_all_rows_at_any_size(spark):
    s = spark.createDataFrame([(i,) for i in range(4)], "sid int")
    subj = spark.createDataFrame([(1, "Botany"), (2, "Choir"), (3, "陶芸"), (4, "Géologie")], "id int, name string")
    assert joins.cross_with_small(s, subj).count() == 16
    assert rows(joins.cross_with_small(s, subj, max_bytes=10), "sid", "id") == rows(joins.cross_with_small(s, subj), "sid", "id")


def test_home_levels(spark):
    df = spark.createDataFrame(
        [("Odile", "Norland,Upper Vale,Norwick"), ("Tomas", "Norland,Lower Vale,Salterby"), ("x", "A"), ("y", None), ("z", "A, B")],
        "name string, home string",
    )
    out = {(r.name, r.level): r.path for r in home_levels(df).collect()}
    assert out[("Odile", 3)] == ["Norland", "Upper Vale", "Norwick"]
    assert out[("Odile", 1)] == ["Norland"]
    assert out[("x", 1)] == ["A"]
    assert out[("z", 2)] == ["A", " B"]
    assert not any(k[0] == "y" for k in out)
    assert len(out) == 9


# --- layout -----------------------------------------------------------------------------


def test_hash_and_range_layout_laws(spark):
    data = [(i, f"g{min(i % 7, 3)}", i % 5) for i in range(200)]
    df = spark.createDataFrame(data, "id long, grp string, v int")
    tagged = layout.hash_partitioned(df, 4, "grp").withColumn("p", F.spark_partition_id())
    per_key = tagged.groupBy("grp").agg(F.count_distinct("p").alias("n")).collect()
    assert all(r.n == 1 for r in per_key)
    assert layout.hash_partitioned(df, 4, "grp").rdd.getNumPartitions() == 4
    ranged = layout.range_sorted(df, 3, "grp", ["v"]).withColumn("p", F.spark_partition_id())
    bounds = ranged.groupBy("p").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).orderBy("p").collect()
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi < b.lo
    busy = df.where("v > 2")
    sizes = [r["rows"] for r in layout.partition_sizes(layout.rebalanced(busy, 4)).collect()]
    assert sum(sizes) == busy.count()
    assert max(sizes) <= 2 * (sum(sizes) / 4)


def test_partition_profile_laws(spark):
    data = [(i, "hot" if i % 3 == 0 else f"s{i % 11}") for i in range(300)]
    df = spark.createDataFrame(data, "id long, signal string")
    prof = layout.partition_profile(df, 4, "signal").collect()
    assert len(prof) <= 4
    assert sum(r.readings for r in prof) == 300
    assert sum(r.signals for r in prof) == df.select("signal").distinct().count()
    assert max(r.readings for r in prof) >= 100
    laid_out = layout.hash_partitioned(df, 4, "signal").groupBy(F.spark_partition_id()).agg(F.count("*"), F.count_distinct("signal"))
    assert sorted(map(tuple, prof)) == sorted(map(tuple, laid_out.collect()))


def test_split_and_select_routes(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, -3, -4]], "v int")
    tagged = routing.with_routes(df, routing.parity_route(F.col("v")))
    assert sorted(r.v for r in routing.select_routes(tagged, ["even"]).collect()) == [-4, 2, 4, 6]
    assert sorted(r.v for r in routing.select_routes(tagged, ["odd"]).collect()) == [-3, 1, 3, 5]
    assert routing.select_routes(tagged, ["even", "odd"]).count() == 8


def test_connect_maps_each_side(spark):
    nums = spark.createDataFrame([(2,), (3,)], "n long")
    strs = spark.createDataFrame([("str2",), ("str3",)], "s string")
    out = routing.connect(
        nums, strs,
        lambda d: d.select(F.concat(F.lit("long"), F.col("n").cast("string")).alias("v")),
        lambda d: d.select(F.concat(F.lit("string"), F.col("s")).alias("v")),
    )
    assert sorted(r.v for r in out.collect()) == ["long2", "long3", "stringstr2", "stringstr3"]


# --- count windows, running state, sessions ----------------------------------------------

#: Visitors counted at the gates of a park, made up for the test.
VISITORS = [("west", 4), ("east", 1), ("west", 10), ("west", 0), ("east", 6), ("west", 5), ("north", 8), ("west", 2), ("west", 7)]


def visitors(spark):
    return spark.createDataFrame([(10 * i, gate, n) for i, (gate, n) in enumerate(VISITORS)], "seq long, gate string, cnt int")


def test_running_sum_per_record(spark):
    out = running.running_sum(visitors(spark), ["gate"], "seq", "cnt", "r", rows_per_bucket=2)
    assert [r.r for r in out.orderBy("seq").collect()] == [4, 1, 14, 14, 7, 19, 8, 21, 28]


def test_count_windows(spark):
    t = visitors(spark)
    assert rows(windows.count_window_sums(t, ["gate"], "seq", "cnt", 5), "gate", "total") == [("west", 21)]
    slid = windows.sliding_count_sums(t, ["gate"], "seq", "cnt", 5, 3)
    assert rows(slid, "gate", "total") == [("west", 14), ("west", 24)]
    one = spark.createDataFrame([(i, "k", i) for i in range(1, 13)], "seq long, k string, v int")
    assert [r.total for r in windows.count_window_sums(one, ["k"], "seq", "v", 5, rows_per_bucket=3).orderBy("window_no").collect()] == [15, 40]
    got = windows.sliding_count_sums(one, ["k"], "seq", "v", 5, 3, rows_per_bucket=4).orderBy("at_seq").collect()
    assert [r.total for r in got] == [6, 20, 35, 50]


def test_running_max_initial_value_and_map_counts(spark):
    df = spark.createDataFrame([(1, "k", -5), (2, "k", 3), (3, "k", 2), (4, "k", 7)], "seq long, key string, v int")
    with_zero = running.running_max(df, ["key"], "seq", "v", "m", initial=0)
    assert [r.m for r in with_zero.orderBy("seq").collect()] == [0, 3, 3, 7]
    true_max = running.running_max(df, ["key"], "seq", "v", "m")
    assert [r.m for r in true_max.orderBy("seq").collect()] == [-5, 3, 3, 7]
    pairs = [("red", 5), ("blue", 2), ("red", -1), ("blue", 2), ("green", 0), ("red", 6)]
    kv = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)], "seq long, key string, v int")
    sums = running.running_sum(kv, ["key"], "seq", "v", "s")
    assert [r.s for r in sums.orderBy("seq").collect()] == [5, 2, 4, 4, 0, 10]


def test_running_max_by_earliest_wins_ties(spark):
    df = spark.createDataFrame([(1, "k", 5, 100), (2, "k", 5, 200), (3, "k", 7, 300), (4, "k", -1, 400)],
                               "seq long, key string, v int, t long")
    out = running.running_max_by(df, ["key"], "seq", "v", ["seq", "v", "t"]).orderBy("seq").collect()
    assert [(r.max_seq, r.max_v, r.max_t) for r in out] == [(1, 5, 100), (1, 5, 100), (3, 7, 300), (3, 7, 300)]


def test_retract_changelog_laws(spark):
    df = spark.createDataFrame([(1, 0, 10), (2, 1, 5), (3, 0, 7), (4, 0, 1)], "seq long, user long, money long")
    out = running.retract_changelog(df, "user", "seq", "money", rows_per_bucket=1)
    got = rows(out, "seq", "is_add", "user", "order_count", "total_money")
    assert got == [
        (1, True, 0, 1, 10), (2, True, 1, 1, 5), (3, False, 0, 1, 10), (3, True, 0, 2, 17),
        (4, False, 0, 2, 17), (4, True, 0, 3, 18),
    ]


def test_sessions_gap_boundary(spark):
    df = spark.createDataFrame(
        [(1, "a", 0), (2, "a", 30000), (3, "a", 61000), (4, "a", 61000), (5, "b", 5), (6, "a", 91001)],
        "seq long, k string, ms long",
    )
    out = windows.event_sessions(df, ["k"], "ms", "seq", 30000, rows_per_bucket=2)
    got = {r.seq: r.session_start_ms for r in out.collect()}
    assert got == {1: 0, 2: 0, 3: 61000, 4: 61000, 5: 5, 6: 91001}


# --- late data --------------------------------------------------------------------------


def test_lateness_classes_follow_watermark_rule(spark):
    data = [(1, 1, 1000), (2, 2, 6000), (3, 4, 3000), (4, 8, 7000), (5, 16, 2000), (6, 32, 12000), (7, 64, 4000), (8, 128, 4500)]
    df = spark.createDataFrame([(s, "k", n, t) for s, n, t in data], "seq long, id string, num int, ts long")
    out = lateness.classify_lateness(df, "seq", "ts", 5000, 2000, 5000, rows_per_bucket=3).orderBy("seq").collect()
    assert [r.watermark_ms for r in out] == [None, -1000, 4000, 4000, 5000, 5000, 10000, 10000]
    assert [r.lateness for r in out] == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "too_late", "too_late"]
    accepted = [r for r in out if r.lateness != "too_late"]
    totals = {}
    for r in accepted:
        totals[r.window_start_ms] = totals.get(r.window_start_ms, 0) + r.num
    assert totals == {0: 21, 5000: 10, 10000: 32}


# --- enrichment -------------------------------------------------------------------------


def test_asof_enrichment_steps(spark):
    # Users and events made up for the test.
    snaps = spark.createDataFrame(
        [("u1", 10, "ann", 20), ("u1", 20, "ann", 21), ("u2", 20, "bob", None)],
        "user_id string, t long, user_name string, user_age int",
    ).withColumn("polled_at", F.timestamp_seconds("t"))
    events = spark.createDataFrame(
        [(1, "u1", 5), (2, "u1", 10), (3, "u1", 15), (4, "u1", 25), (5, "u2", 30), (6, "U1", 30), (7, "u1", 40)],
        "seq long, user_id string, t long",
    ).withColumn("arrival_ts", F.timestamp_seconds("t"))
    out = asof_attributes(events, snaps, "user_id", "arrival_ts", "polled_at", ["user_name", "user_age"], rows_per_bucket=2)
    got = {r.seq: (r["__asof"].user_name, r["__asof"].user_age) if r["__asof"] else None for r in out.collect()}
    assert got == {1: None, 2: ("ann", 20), 3: ("ann", 20), 4: ("ann", 21), 5: ("bob", None), 6: None, 7: ("ann", 21)}


# --- concurrent lookups -----------------------------------------------------------------


def make_client(slow_key=None, delay=0.0):
    """A key/value store stand-in made up for the test: "1" -> Norwick, slow for one key.

    Defined inside a function so the workers receive it by value.
    """

    class SlowClient:
        def get(self, key):
            if key == slow_key:
                time.sleep(delay)
            return {"1": "Norwick"}.get(key)

    def factory():
        return SlowClient()

    return factory


def renderers():
    def ordered(k, v):
        return f"{v};{k}"

    def unordered(k, v):
        return f"{k}>>>{v}"

    return ordered, unordered


def test_async_lookup_ordered_and_unordered(spark):
    keys = spark.createDataFrame([(i, str(i)) for i in range(1, 10)], "id long, key string").coalesce(1)
    r_ordered, r_unordered = renderers()
    ordered = lookup_async.async_lookup(keys, "key", make_client(), r_ordered, keep=("id",), ordered=True, capacity=2)
    got = [r.result for r in ordered.collect()]
    assert got[0] == "Norwick;1" and got[1] == "null;2" and len(got) == 9
    unordered = lookup_async.async_lookup(keys, "key", make_client(), r_unordered, keep=("id",), ordered=False)
    assert sorted(r.result for r in unordered.collect())[0] == "1>>>Norwick"


def test_async_lookup_timeouts(spark):
    keys = spark.createDataFrame([(i, str(i)) for i in range(1, 6)], "id long, key string").coalesce(1)
    r_ordered, r_unordered = renderers()
    slow = make_client(slow_key="3", delay=1.5)
    dropped = lookup_async.async_lookup(keys, "key", slow, r_unordered, keep=("id",), ordered=False, timeout_s=0.3)
    assert sorted(r.id for r in dropped.collect()) == [1, 2, 4, 5]
    failing = lookup_async.async_lookup(keys, "key", slow, r_ordered, keep=("id",), ordered=True, timeout_s=0.3)
    with pytest.raises(Exception):
        failing.collect()


def test_apply_per_window_sees_whole_window(spark):
    import pandas as pd

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "k": [pdf["k"].iloc[0]], "start": [int(pdf["window_start_ms"].iloc[0])],
            "end": [int(pdf["window_end_ms"].iloc[0])], "n": [len(pdf)], "cars": [int(pdf["v"].sum())],
        })

    df = spark.createDataFrame([("a", 1000, 1), ("a", 4999, 2), ("a", 5000, 4), ("b", 1, 8)], "k string, ms long, v int")
    out = windows.apply_per_window(df, ["k"], "ms", 5000, summarise, "k string, start long, end long, n long, cars long")
    assert rows(out, "k", "start", "end", "n", "cars") == [("a", 0, 5000, 2, 3), ("a", 5000, 10000, 1, 4), ("b", 0, 5000, 1, 8)]


def test_lateness_partition_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.integers(0, 40_000), min_size=1, max_size=30))
    def check_case(times):
        df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(times)], "seq long, id string, ts long")
        out = lateness.classify_lateness(df, "seq", "ts", 5000, 2000, 5000, rows_per_bucket=4).orderBy("seq").collect()
        assert len(out) == len(times)
        marks = [r.watermark_ms for r in out if r.watermark_ms is not None]
        assert marks == sorted(marks)
        for i, r in enumerate(out):
            expected = None if i == 0 else max(times[:i]) - 2000
            assert r.watermark_ms == expected
        classes = {r.lateness for r in out}
        assert classes <= {"on_time", "late", "too_late"}

    check_case()


def test_reduce_by_key_with_user_function(spark):
    data = [("oak", 2), ("fir", 7), ("oak", 3), (None, 4)] * 5
    df = spark.createDataFrame(data, "word string, n long").repartition(3)

    def add(a, b):
        return (a[0] + b[0],)

    out = aggregates.reduce_by_key(df, "word", ["n"], add, "word string, n long")
    assert {r.word: r.n for r in out.collect()} == {"oak": 25, "fir": 35, None: 20}


def test_reduce_groups_sees_whole_group(spark):
    import pandas as pd

    df = spark.createDataFrame([(1, 3.0), (1, 1.0), (2, 5.0), (1, 2.0)], "sid long, score double")

    def sorted_scores(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sid": [pdf["sid"].iloc[0]], "scores": [sorted(pdf["score"].tolist())]})

    out = aggregates.reduce_groups(df, "sid", sorted_scores, "sid long, scores array<double>")
    assert {r.sid: r.scores for r in out.collect()} == {1: [1.0, 2.0, 3.0], 2: [5.0]}


def test_lookups_do_not_lose_rows_to_hung_ones(spark):
    import time

    from runnel.operators.lookup_async import async_lookup

    class Store:  # made up for the test: some keys hang
        def get(self, key):
            time.sleep({"hang": 30, "slow": 0.5}.get(key[:4], 0.02))
            return key.upper()

    def found(keys, **options):
        rows = spark.createDataFrame([(k,) for k in keys], "k string").coalesce(1)
        return [r.result for r in async_lookup(rows, "k", Store, lambda k, v: f"{k}={v}", keep=("k",), capacity=2, timeout_s=0.3, **options).collect()]

    fast = [f"k{i:02}" for i in range(20)]
    assert sorted(found(["hang1", "hang2", *fast], ordered=False)) == [f"{k}={k.upper()}" for k in fast]
    with pytest.raises(Exception, match="exceeded"):
        found(["a", "b", "slow"], ordered=True)
