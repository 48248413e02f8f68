"""Small fixtures through the library's own job building blocks (all inputs made up here)."""

from __future__ import annotations
from runnel.plans.orders import USER_MONEY_STATS_QUERY
from runnel.plans.students import parse_id_name_lines
from runnel.plans.words import word_counts


def test_word_count_of_repeated_lines(spark):
    lines = spark.createDataFrame([(i, "red kite") for i in range(3)], "seq long, line string")
    got = sorted((r.word, r["count"]) for r in word_counts(lines).collect())
    assert got == [("kite", 3), ("red", 3)]


def test_id_name_lines_parse_once_per_partition(spark):
    lines = spark.createDataFrame([("11,Odile Brandt",), ("12,Tomás",), ("13, Ng, May",)], "line string").repartition(2)
    got = sorted((r.student_id, r.name) for r in parse_id_name_lines(lines).collect())
    assert got == [(11, "Odile Brandt"), (12, "Tomás"), (13, " Ng, May")]


def test_batch_sql_money_stats(spark):
    orders = spark.createDataFrame(
        [(1, 40, 7), (2, 40, 19), (3, 41, 250), (4, 42, 0), (5, 42, 3), (6, 42, 3)],
        "seq long, user_id long, money long",
    )
    out = spark.sql(USER_MONEY_STATS_QUERY, orders=orders)
    got = sorted(tuple(r) for r in out.select("user_id", "total_money", "max_money", "min_money", "total_count").collect())
    assert got == [(40, 26, 19, 7, 2), (41, 250, 250, 250, 1), (42, 6, 3, 0, 3)]
