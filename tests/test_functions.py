"""Column functions: tokenising, strict parsing, JSON validity and record formatting."""

from __future__ import annotations

from runnel.functions.format import record_text, tuple_text
from runnel.functions.parse import json_object, signal_reading, signal_readings, user_event
from runnel.functions.time import utc_text_seconds


def test_signal_reading_accepts_and_rejects(spark):
    rows = [
        ("SIG1,3,1000",),  # plain
        ("SIG1, 3,1000  ",),  # spaces around numbers
        (" SIG1,3,1000",),  # leading space kept in the id
        ("SIG1,-4,1000",),  # negative count kept
        ("SIG1,3,1000,extra",),  # fourth field ignored
        ("SIG1,3",),  # too short
        ("",),  # empty
        ("SIG1,3.5,1000",),  # decimal
        ("SIG1,,1000",),  # empty field
        ("SIG1,+3,1000",),  # plus sign is not allowed
        ("SIG1,99999999999,1000",),  # does not fit int
        ("SIG1,three,1000",),  # word
    ]
    p = signal_reading("line")
    out = spark.createDataFrame(rows, "line string").select("line", *[v.alias(k) for k, v in p.items()]).collect()
    parsed = {r.line: (r.signal_id, r.cars, r.event_ms) for r in out if r.parsed}
    assert parsed == {
        "SIG1,3,1000": ("SIG1", 3, 1000),
        "SIG1, 3,1000  ": ("SIG1", 3, 1000),
        " SIG1,3,1000": (" SIG1", 3, 1000),
        "SIG1,-4,1000": ("SIG1", -4, 1000),
        "SIG1,3,1000,extra": ("SIG1", 3, 1000),
    }
    readings = signal_readings(spark.createDataFrame(rows, "line string"))
    assert {r.line: (r.signal_id, r.cars, r.event_ms) for r in readings.collect()} == parsed
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1  # each line is split once


def test_json_object_validity(spark):
    # Payloads made up for the test, covering broken and unusual JSON.
    rows = [
        ('{"userID":"u1","productID":"7"}', True),
        ("{}", True),
        ('{"userID":"u1"}}', False),
        ('{"userID":"u1",', False),
        ("null", False),
        ("", False),
        ("[1]", False),
        ('"x"', False),
        ('{"a":1} x', False),
        ("{'userID':'u1'}", False),
        ('{"userID":"u1"},0]', False),
        ('{"userID":"u1"}]', False),
        ('{"userID":"a\tb"}', False),
        ('{"userID":NaN}', False),
        (' {"userID":{"deep":[1]}} ', True),
    ]
    df = spark.createDataFrame(rows, "p string, expected boolean")
    for r in df.select("p", "expected", json_object("p", "userID string").isNotNull().alias("ok")).collect():
        assert r.ok == r.expected, r.p


def test_user_event_product_id_rules(spark):
    # Payloads made up for the test.
    rows = [
        ('{"userID":"u1","productID":7}', 7),
        ('{"userID":"u1","productID":"7"}', 7),
        ('{"userID":"u1"}', 0),
        ('{"userID":"u1","productID":null}', 0),
        ('{"userID":"u1","productID":7.5}', 0),
        ('{"userID":"u1","productID":"x"}', 0),
    ]
    p = user_event("p")
    df = spark.createDataFrame(rows, "p string, expected int")
    for r in df.select("expected", p["product_id"].alias("got"), p["user_id"].alias("u")).collect():
        assert r.got == r.expected
        assert r.u == "u1"


def test_record_text_formats(spark):
    df = spark.createDataFrame([(7, "Ana Rosk", 19), (8, None, None)], "id long, name string, age int")
    got = [r.v for r in df.select(record_text("Student", "id", "name", "age").alias("v")).orderBy("v").collect()]
    assert got == ["Student(7,Ana Rosk,19)", "Student(8,null,null)"]
    t = spark.createDataFrame([("hello", 3)], "w string, c long").select(tuple_text("w", "c").alias("v")).first().v
    assert t == "(hello,3)"


def test_utc_text_in_any_session_time_zone(spark):
    texts = ["2026-03-08 02:30:00", "2026-03-08 2:30:00", "2026-02-30 00:00:00", "2026-03-08 02:30:00 ", "", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):  # where the first time doesn't exist
            spark.conf.set("spark.sql.session.timeZone", name)
            found = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_text_seconds("t")).collect()
            assert [r[0] for r in found] == [1_772_937_000, None, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
