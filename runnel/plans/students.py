"""Student jobs over ``students``, ``subjects`` and ``city_codes``.

``students.city_code`` refers to ``city_codes.code`` (text; some unknown, some NULL).
Outer joins write the text ``null`` where the other side has no row, while a matched NULL
stays NULL. ``home`` is ``country,province,city`` text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.format import NULL_TEXT
from runnel.operators import joins, lookup_async, udf
from runnel.session import ensure_workers_import
from runnel.tables import read_table, table_path


def student_city_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every student with the city of its code, or the text ``null`` when no code matches."""
    s = read_table(spark, folder, "students").select("student_id", "name", "city_code")
    c = read_table(spark, folder, "city_codes")
    j = joins.outer_join_filled(s, c, "city_code", "code", "left")
    return j.select("student_id", "name", joins.fill_if_absent(F.col("city"), "__right_hit").alias("city"))


STUDENT_CITY_LEFT_JOIN_SQL = """
SELECT s.student_id, s.name, CASE WHEN c.code IS NULL THEN 'null' ELSE c.city END AS city
FROM students s LEFT JOIN city_codes c ON s.city_code = c.code"""


def _codes_without_students(students: DataFrame, cities: DataFrame) -> DataFrame:
    """Codes no student refers to: an anti join against the distinct student codes, which
    are combined map-side, so the student table is never shuffled whole."""
    used = students.select(F.col("city_code").alias("code")).where(F.col("code").isNotNull()).distinct()
    return cities.join(used, "code", "left_anti")


def student_city_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every code with its matching students (city side first); ``null`` text for codes no student has.

    Matched rows come from an inner join and unmatched codes from an anti join. When the city
    table's measured size allows a broadcast, a code shared by a huge share of the students
    cannot skew a shuffle.
    """
    s = read_table(spark, folder, "students").select("student_id", "name", "city_code")
    c = read_table(spark, folder, "city_codes")
    small = joins.checked_broadcast(c)
    matched = s.join(small, s["city_code"] == small["code"], "inner").select("code", "city", "student_id", "name")
    unmatched = _codes_without_students(s, c).select(
        "code", "city", F.lit(None).cast("bigint").alias("student_id"), F.lit(NULL_TEXT).alias("name")
    )
    return matched.unionByName(unmatched)


STUDENT_CITY_RIGHT_JOIN_SQL = """
SELECT c.code, c.city, s.student_id, CASE WHEN s.student_id IS NULL THEN 'null' ELSE s.name END AS name
FROM students s RIGHT JOIN city_codes c ON s.city_code = c.code"""


def student_city_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Students and codes fully outer-joined; the key comes from whichever side exists.

    Like the right join: a left join for the students plus an anti join for the codes no
    student has; the city table is broadcast when its measured size allows.
    """
    s = read_table(spark, folder, "students").select("student_id", "name", "city_code")
    c = read_table(spark, folder, "city_codes")
    small = joins.checked_broadcast(c)
    students = joins.outer_join_filled(s, small, "city_code", "code", "left").select(
        F.col("city_code").alias("code"),
        "student_id",
        "name",
        joins.fill_if_absent(F.col("city"), "__right_hit").alias("city"),
    )
    unmatched = _codes_without_students(s, c).select(
        "code", F.lit(None).cast("bigint").alias("student_id"), F.lit(NULL_TEXT).alias("name"), "city"
    )
    return students.unionByName(unmatched)


STUDENT_CITY_FULL_JOIN_SQL = """
SELECT CASE WHEN s.student_id IS NOT NULL THEN s.city_code ELSE c.code END AS code, s.student_id,
       CASE WHEN s.student_id IS NULL THEN 'null' ELSE s.name END AS name,
       CASE WHEN c.code IS NULL THEN 'null' ELSE c.city END AS city
FROM students s FULL JOIN city_codes c ON s.city_code = c.code"""


def student_subject_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Every student paired with every subject (the subject list is small and size-checked)."""
    s = read_table(spark, folder, "students").select("student_id", "name")
    j = read_table(spark, folder, "subjects").select("subject_id", "subject_name")
    return joins.cross_with_small(s, j).select("student_id", "name", "subject_id", "subject_name")


STUDENT_SUBJECT_CROSS_SQL = """
SELECT s.student_id, s.name, j.subject_id, j.subject_name FROM students s CROSS JOIN subjects j"""


def home_levels(df: DataFrame, place: str = "home", sep: str = ",") -> DataFrame:
    """One row per level of a separated place path: ``level`` i and the first i parts."""
    parts = F.split(F.col(place), sep, -1)
    levels = F.sequence(F.lit(1), F.size(parts))
    return df.where(F.col(place).isNotNull()).select(
        *[c for c in df.columns if c != place],
        F.inline(F.transform(levels, lambda i: F.struct(i.alias("level"), F.slice(parts, 1, i).alias("path")))),
    )


def student_home_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's home expanded into country, country+province, ... rows."""
    s = read_table(spark, folder, "students").select("student_id", "name", "home")
    return home_levels(s).select("student_id", "name", F.col("level").cast("int"), "path")


STUDENT_HOME_HIERARCHY_SQL = """
SELECT student_id, name, CAST(i AS INTEGER) AS level, string_split(home, ',')[1:i] AS path
FROM students, range(1, len(string_split(home, ',')) + 1) t(i) WHERE home IS NOT NULL"""


def student_rich_map_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's city via a row function whose task-level setup loads the city table once.

    Also reports which task handled the row.
    """
    students = read_table(spark, folder, "students").select("student_id", "city_code")
    cities = table_path(folder, "city_codes")

    def setup():
        return lookup_async.ParquetTableClient(cities, "code", "city")

    def per_batch(batch: pd.DataFrame, store, task_index: int) -> pd.DataFrame:
        found = [store.get(None if pd.isna(c) else c) for c in batch["city_code"]]
        return pd.DataFrame(
            {
                "student_id": batch["student_id"],
                "city": [NULL_TEXT if v is None else v for v in found],
                "task_index": task_index,
            }
        )

    return udf.map_with_task_setup(students, setup, per_batch, "student_id long, city string, task_index int")


def parse_id_name_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed ``(student_id, name)`` records from ``id,name`` lines, split at the first comma.

    The parser is built once per partition; each batch is then parsed with vectorised
    pandas string operations.
    """

    ensure_workers_import(lines.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split_once = _first_comma_splitter()
        for batch in batches:
            yield split_once(batch[line])

    return lines.select(line).mapInPandas(run, "student_id long, name string")


def _first_comma_splitter():
    def split_once(texts: pd.Series) -> pd.DataFrame:
        parts = texts.str.partition(",")
        return pd.DataFrame({"student_id": parts[0].astype("int64"), "name": parts[2]})

    return split_once


def city_lookup(spark: SparkSession, folder: str, ordered: bool, capacity: int = 16, timeout_s: float = 1.0) -> DataFrame:
    """Look up each student's city code in the key/value store with concurrent requests."""
    students = read_table(spark, folder, "students").select("student_id", "city_code")
    cities = table_path(folder, "city_codes")

    def factory():
        return lookup_async.ParquetTableClient(cities, "code", "city")

    if ordered:
        students = students.orderBy("student_id")
    render = _value_then_key if ordered else _key_then_value
    return lookup_async.async_lookup(
        students, "city_code", factory, render, keep=("student_id",), ordered=ordered,
        capacity=capacity, timeout_s=timeout_s,
    )


def _value_then_key(key: str, value: str) -> str:
    return f"{value};{key}"


def _key_then_value(key: str, value: str) -> str:
    return f"{key}>>>{value}"


def city_lookup_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """``city;code`` per student, results leaving in student-id order."""
    return city_lookup(spark, folder, ordered=True)


CITY_LOOKUP_ORDERED_SQL = """
SELECT s.student_id, coalesce(c.city, 'null') || ';' || coalesce(s.city_code, 'null') AS result
FROM students s LEFT JOIN city_codes c ON s.city_code = c.code"""


def city_lookup_unordered(spark: SparkSession, folder: str) -> DataFrame:
    """``code>>>city`` per student, results leaving as answers arrive."""
    return city_lookup(spark, folder, ordered=False)


CITY_LOOKUP_UNORDERED_SQL = """
SELECT s.student_id, coalesce(s.city_code, 'null') || '>>>' || coalesce(c.city, 'null') AS result
FROM students s LEFT JOIN city_codes c ON s.city_code = c.code"""


STUDENT_TABLE_POLL_CHANGES_SQL = """
with polls as (select poll_id, lead(poll_id) over (order by poll_id) as next_id from (select distinct poll_id from student_polls)),
later as (select distinct poll_id, student_id, name, age from student_polls),
earlier as (select distinct p.next_id as poll_id, s.student_id, s.name, s.age
            from student_polls s join polls p using (poll_id) where p.next_id is not null)
select coalesce(l.poll_id, e.poll_id) as poll_id, coalesce(l.student_id, e.student_id) as student_id,
       case when e.poll_id is null then 'insert' when l.poll_id is null then 'delete' else 'update' end as change,
       l.name, l.age, e.name as old_name, e.age as old_age
from later l full join earlier e on l.poll_id = e.poll_id and l.student_id = e.student_id
where e.poll_id is null or l.poll_id is null or l.name is distinct from e.name or l.age is distinct from e.age
"""


def student_table_poll_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive full reads of the student table.

    Each read is moved on to the next one's number and joined with it, so both sides are spread
    by read and student. The first read is all inserts.
    """
    rows = read_table(spark, folder, "student_polls").select("poll_id", "student_id", "name", "age").dropDuplicates(["poll_id", "student_id"])
    polls = rows.select("poll_id").distinct()  # one row for each read of the table
    following = polls.select("poll_id", F.lead("poll_id").over(Window.orderBy("poll_id")).alias("next_id")).where("next_id is not null")
    earlier = rows.join(following, "poll_id").select(
        F.col("next_id").alias("poll_id"), "student_id", F.col("name").alias("old_name"), F.col("age").alias("old_age"), F.lit(True).alias("was")
    )
    both = rows.withColumn("is", F.lit(True)).join(earlier, ["poll_id", "student_id"], "full")
    change = F.when(F.col("was").isNull(), "insert").when(F.col("is").isNull(), "delete").otherwise("update")
    same = F.col("name").eqNullSafe(F.col("old_name")) & F.col("age").eqNullSafe(F.col("old_age"))
    return both.where(F.col("was").isNull() | F.col("is").isNull() | ~same).select(
        "poll_id", "student_id", change.alias("change"), "name", "age", "old_name", "old_age"
    )
