"""Exam reports over ``students``, ``exam_scores``, ``subjects`` and ``city_codes``.

A score counts if it is known, its student and its subject exist, and once however often its row is
repeated. Scores are summed up per student before they meet the students, so a student with very
many of them is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import joins
from runnel.plans.students import home_levels
from runnel.session import scratch_path
from runnel.tables import read_table


def results_by_student(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """``student_id, exams, subjects, total, best``: counting scores per student, unknown students included.

    ``best`` holds the highest score and its subject's name; the smallest subject id wins ties.
    """
    named = joins.checked_broadcast(subjects.select("subject_id", "subject_name"))
    counting = scores.distinct().where("score is not null").join(named, "subject_id")
    by_subject = counting.groupBy("student_id", "subject_id", "subject_name").agg(
        F.count("*").alias("exams"), F.sum("score").alias("total"), F.max("score").alias("score")
    )
    best = F.max(F.struct("score", (-F.col("subject_id").cast("bigint")).alias("smallest"), "subject_name"))
    return by_subject.groupBy("student_id").agg(
        F.sum("exams").alias("exams"), F.count("*").alias("subjects"), F.sum("total").alias("total"), best.alias("best")
    )


def unmatched_scores(scores: DataFrame, students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Scores of an unknown student or subject, each different row once."""
    known = joins.checked_broadcast(subjects.select("subject_id").distinct())
    different = scores.distinct()
    of_known_subjects = different.join(known, "subject_id", "left_semi")
    return different.join(known, "subject_id", "left_anti").unionByName(of_known_subjects.join(students.select("student_id"), "student_id", "left_anti"))


def student_report_cards(spark: SparkSession, folder: str, unmatched_path: str | None = None) -> DataFrame:
    """Each student's city, number of exams, average and best subject, also without any scores.

    Scores of unknown students or subjects are written to ``unmatched_path`` instead.
    """
    scores, subjects = read_table(spark, folder, "exam_scores"), read_table(spark, folder, "subjects")
    students = read_table(spark, folder, "students").select("student_id", "name", "city_code")
    unmatched_path = unmatched_path or scratch_path(spark, "unmatched_scores")
    unmatched_scores(scores, students, subjects).write.mode("overwrite").parquet(unmatched_path)
    placed = joins.lookup(students, read_table(spark, folder, "city_codes"), "city_code", "code", "city", "city", fill=None)
    return placed.join(results_by_student(scores, subjects), "student_id", "left").select(
        "student_id", "name", "city", F.coalesce("exams", F.lit(0)).alias("exams"), F.coalesce("subjects", F.lit(0)).alias("subjects"),
        (F.col("total") / F.col("exams")).alias("average_score"), F.col("best.subject_name").alias("best_subject"),
        F.col("best.score").alias("best_score"),
    )


COUNTING_CTE = """
counting AS (SELECT s.*, subject_name FROM (SELECT DISTINCT * FROM exam_scores) s JOIN subjects USING (subject_id) WHERE score IS NOT NULL)"""

STUDENT_REPORT_CARDS_SQL = f"""WITH {COUNTING_CTE},
r AS (SELECT student_id, count(*) AS exams, count(DISTINCT subject_id) AS subjects, avg(score) AS average_score,
        arg_max(subject_name, (score, -subject_id)) AS best_subject, max(score) AS best_score FROM counting GROUP BY student_id)
SELECT s.student_id, s.name, c.city, coalesce(exams, 0) AS exams, coalesce(subjects, 0) AS subjects, average_score, best_subject, best_score
FROM students s LEFT JOIN city_codes c ON c.code = s.city_code LEFT JOIN r ON r.student_id = s.student_id"""


def place_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Students, exams and average score of every country, province and city in the students' homes."""
    students = read_table(spark, folder, "students").where("home is not null").select("student_id", "home")
    results = results_by_student(read_table(spark, folder, "exam_scores"), read_table(spark, folder, "subjects"))
    # One row for each home, before homes are spread over their levels.
    homes = students.join(results.select("student_id", "exams", "total"), "student_id", "left").groupBy("home").agg(
        F.count("*").alias("students"), F.sum("exams").alias("exams"), F.sum("total").alias("total")
    )
    place = F.array_join(F.transform("path", lambda part: F.trim(part)), ",")
    return home_levels(homes).groupBy(place.alias("place"), F.col("level").cast("int").alias("level")).agg(
        F.sum("students").alias("students"), F.coalesce(F.sum("exams"), F.lit(0)).alias("exams"),
        (F.sum("total") / F.sum("exams")).alias("average_score"),
    )


PLACE_SCORE_REPORT_SQL = f"""WITH {COUNTING_CTE},
r AS (SELECT student_id, count(*) AS exams, sum(score) AS total FROM counting GROUP BY student_id),
h AS (SELECT student_id, list_transform(string_split(home, ','), lambda x: trim(x)) AS parts FROM students WHERE home IS NOT NULL)
SELECT array_to_string(parts[1:i], ',') AS place, CAST(i AS INTEGER) AS level, count(*) AS students,
       CAST(coalesce(sum(exams), 0) AS BIGINT) AS exams, sum(total) / sum(exams) AS average_score
FROM h LEFT JOIN r USING (student_id), range(1, len(parts) + 1) t(i) GROUP BY ALL"""
