"""File, collection and log readers; written files read back exactly."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runnel.sources import collection, files
from runnel.sinks.text import write_text

LINES = ["hello world", "", "   ", "a\tb", " lead", "trail ", "hello world", "ünï 😀"]


def test_text_lines_round_trip_plain_gzip_and_nested(spark):
    top = tempfile.mkdtemp(prefix="runnel-text-")
    with open(os.path.join(top, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES[:4]) + "\n")
    os.makedirs(os.path.join(top, "x", "y"))
    with gzip.open(os.path.join(top, "x", "b.txt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(LINES[4:6]) + "\n")
    with open(os.path.join(top, "x", "y", "c.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES[6:]) + "\n")
    flat = sorted(r.line for r in files.read_text_lines(spark, top).collect())
    assert flat == sorted(LINES[:4])
    nested = sorted(r.line for r in files.read_text_lines(spark, top, recursive=True).collect())
    assert nested == sorted(LINES)


def test_csv_row_is_checked_whichever_columns_are_read(spark, tmp_path):
    schema = "a int, b int, c double"
    for n, row in enumerate(("1,2", "1,x,3.5")):  # rows malformed for the test
        (tmp_path / f"{n}.csv").write_text(f"4,5,6.5\n{row}\n")
        rows = files.read_csv_typed(spark, str(tmp_path / f"{n}.csv"), schema)
        for query in (lambda r=rows: r.count(), lambda r=rows: r.select("a").collect()):
            with pytest.raises(Exception, match="MALFORMED|Malformed"):
                query()


def test_replay_reads_spark_files_and_rows_added_later(spark, tmp_path):
    from runnel.streaming.jobs import replay_to_parquet

    def add(first: int, mode: str) -> None:
        rows = spark.range(first, first + 50).selectExpr("id as seq", "timestamp_seconds(id) as at")
        rows.write.mode(mode).parquet(str(tmp_path / "feed"))

    for first in (0, 50):
        add(first, "append")
        path = replay_to_parquet(spark, str(tmp_path / "feed"), lambda s: s, str(tmp_path / "work"), 20)
        assert sorted(tuple(r) for r in spark.read.parquet(path).selectExpr("seq", "unix_seconds(at)").collect()) == [(k, k) for k in range(first + 50)]


def test_replay_of_a_large_table_takes_few_batches_that_read_only_their_rows(spark, tmp_path):
    from runnel.sources.replay import ReplayStreamReader, prepare_replay

    rows = spark.range(1_700_000).selectExpr("1700000 - id as seq", "id as other")
    rows.repartition(3).write.parquet(str(tmp_path / "feed"))  # rows of all times in every file
    reader = ReplayStreamReader(prepare_replay(spark, str(tmp_path / "feed"), work_dir=str(tmp_path / "work")), None)
    bounds = [spark.read.parquet(folder).selectExpr("min(seq)", "max(seq)", "count(1)").first() for folder in reader.folders]
    assert [tuple(b) for b in bounds] == [(k * 212_500 + 1, (k + 1) * 212_500, 212_500) for k in range(8)]


def test_replay_writes_only_the_columns_that_a_job_needs(spark, tmp_path):
    from runnel.sources.replay import ReplayStreamReader, prepare_replay

    spark.range(30).selectExpr("id as seq", "id as other", "id as needed").write.parquet(str(tmp_path / "feed"))
    options = prepare_replay(spark, str(tmp_path / "feed"), "seq", 10, str(tmp_path / "work"), ["seq", "needed"])
    folders = ReplayStreamReader(options, None).folders
    assert [spark.read.parquet(folder).columns for folder in folders] == [["seq", "needed"]] * 3


def test_replay_batches_keep_their_size_beside_far_off_and_repeated_positions(spark):
    from runnel.sources.replay import in_batches

    rows = spark.range(1_000).selectExpr("if(id = 999, 1000000000000000, id div 4) as seq")
    got = in_batches(rows, "seq", 100).groupBy("batch").agg(F.min("seq"), F.count("seq")).sort("batch").collect()
    assert [tuple(r) for r in got] == [(k, k * 25, 100) for k in range(10)]


def test_csv_typed_reads_nulls_and_fails_on_malformed_rows(spark):
    folder = tempfile.mkdtemp(prefix="runnel-csv-")
    with open(os.path.join(folder, "ok.csv"), "w") as fh:
        fh.write("1,10,3,56.5\n2,11,3,\n2,11,3,\n")
    schema = "score_id bigint, student_id bigint, subject_id int, score double"
    got = sorted(tuple(r) for r in files.read_csv_typed(spark, folder, schema).collect())
    assert got == [(1, 10, 3, 56.5), (2, 11, 3, None), (2, 11, 3, None)]
    for bad in ("3,12\n", "4,x,3,1.0\n"):
        bad_folder = tempfile.mkdtemp(prefix="runnel-csv-bad-")
        with open(os.path.join(bad_folder, "bad.csv"), "w") as fh:
            fh.write("1,10,3,56.5\n" + bad)
        with pytest.raises(Exception):
            files.read_csv_typed(spark, bad_folder, schema).collect()


def test_collections(spark):
    m = collection.from_mapping(spark, {"a7": "Millbrook", "b": ""})
    assert sorted(tuple(r) for r in m.collect()) == [("a7", "Millbrook"), ("b", "")]
    lists = collection.from_lists(spark, [[1, 2, 3], [4]])
    assert sorted(r.value for r in lists.collect()) == [[1, 2, 3], [4]]
    assert collection.sequence(spark, 1, 10).count() == 10
    assert collection.sequence(spark, 1, 10, inclusive=False).count() == 9


def test_text_sink_one_line_per_record(spark):
    out = tempfile.mkdtemp(prefix="runnel-sink-") + "/counts"
    df = spark.createDataFrame([("(hello,3)",), ("(world,3)",)], "value string")
    write_text(df, out, files=1)
    write_text(df, out, files=1)  # replaces earlier output
    assert sorted(r.line for r in files.read_text_lines(spark, out).collect()) == ["(hello,3)", "(world,3)"]


def test_generated_orders_are_seeded_and_bounded(spark):
    from runnel.sources.generated import generate_orders

    a = generate_orders(spark, 500, users=3, max_money=100, seed=7)
    b = generate_orders(spark, 500, users=3, max_money=100, seed=7, partitions=5)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    stats = a.selectExpr("min(user_id) lo", "max(user_id) hi", "max(money) m", "count(distinct order_id) n").first()
    assert (stats.lo, stats.hi) == (0, 2) and stats.m <= 100 and stats.n == 500


def test_counter_stream_repeats_each_value_per_instance(spark):
    from runnel.session import scratch_path
    from runnel.sources.generated import counter_stream

    work = scratch_path(spark, "counter")
    stream = counter_stream(spark, instances=3, rows_per_batch=5)
    query = stream.writeStream.format("parquet").option("path", f"{work}/out").option(
        "checkpointLocation", f"{work}/ck").trigger(processingTime="0 seconds").start()
    try:
        while len([p for p in query.recentProgress if p["numInputRows"] > 0]) < 2:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    out = spark.read.parquet(f"{work}/out")
    per_value = {r.value: r["count"] for r in out.groupBy("value").count().collect()}
    assert min(per_value) == 1 and set(per_value.values()) == {3}
