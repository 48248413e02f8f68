"""Exam-score jobs over ``exam_scores``, ``subjects`` and ``students``.

``exam_scores`` may repeat whole rows, refer to unknown students or subjects, and hold
NULL scores. Aggregates count repeated rows each time and skip NULL scores the way SQL
aggregates do; joins keep repeated rows; lookups never add or remove rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import aggregates, joins, udf
from runnel.tables import read_table

SCORE_COLUMNS = ("score_id", "student_id", "subject_id", "score")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_scores")


def subject_score_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of non-null scores per subject (NULL when a subject has only NULL scores)."""
    return _scores(spark, folder).groupBy("subject_id").agg(F.sum("score").alias("total_score"))


SUBJECT_SCORE_SUM_SQL = "SELECT subject_id, sum(score) AS total_score FROM exam_scores GROUP BY subject_id"


def subject_score_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest score per subject, the values only."""
    return aggregates.extremes(_scores(spark, folder), "subject_id", "score")


SUBJECT_SCORE_MIN_MAX_SQL = (
    "SELECT subject_id, min(score) AS min_score, max(score) AS max_score FROM exam_scores GROUP BY subject_id"
)


def subject_score_min_by_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, the score rows holding the lowest and the highest score (smallest id on ties)."""
    out = aggregates.extreme_rows(
        _scores(spark, folder), "subject_id", "score", ["score_id", "student_id", "score"], tiebreak="score_id"
    )
    return out.select(
        "subject_id", "min_score_id", "min_student_id", "min_score", "max_score_id", "max_student_id", "max_score"
    )


SUBJECT_SCORE_MIN_BY_MAX_BY_SQL = """
SELECT subject_id,
  arg_min(score_id, (score, score_id)) AS min_score_id, arg_min(student_id, (score, score_id)) AS min_student_id,
  min(score) AS min_score,
  arg_max(score_id, (score, -score_id)) AS max_score_id, arg_max(student_id, (score, -score_id)) AS max_student_id,
  max(score) AS max_score
FROM exam_scores WHERE score IS NOT NULL GROUP BY subject_id"""


def total_score_global(spark: SparkSession, folder: str) -> DataFrame:
    """All non-null scores folded into one total; no row at all when there are none."""
    scored = _scores(spark, folder).where(F.col("score").isNotNull())
    return aggregates.fold_global(
        scored, {"total_score": F.sum("score"), "scored_rows": F.count(F.lit(1))}, guard="scored_rows"
    )


TOTAL_SCORE_GLOBAL_SQL = """
SELECT sum(score) AS total_score, count(*) AS scored_rows FROM exam_scores WHERE score IS NOT NULL
HAVING count(*) > 0"""


def student_score_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, total and count of non-null scores (an associative per-key reduce)."""
    scored = _scores(spark, folder).where(F.col("score").isNotNull())
    return scored.groupBy("student_id").agg(F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("exams"))


STUDENT_SCORE_REDUCE_SQL = """
SELECT student_id, sum(score) AS total_score, count(*) AS exams FROM exam_scores
WHERE score IS NOT NULL GROUP BY student_id"""


def student_score_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, every non-null score in one ascending list, and its length."""
    lists = aggregates.sorted_lists(_scores(spark, folder), "student_id", "score", "scores")
    return lists.withColumn("exams", F.size("scores").cast("bigint"))


STUDENT_SCORE_LISTS_SQL = """
SELECT student_id, list_sort(list(score)) AS scores, count(*) AS exams FROM exam_scores
WHERE score IS NOT NULL GROUP BY student_id"""


def exam_score_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows with whole-row repeats removed (NULLs compare equal)."""
    return _scores(spark, folder).distinct()


EXAM_SCORE_DISTINCT_ROWS_SQL = "SELECT DISTINCT score_id, student_id, subject_id, score FROM exam_scores"


def score_subject_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each score paired with its subject's name (inner equi-join; unknown subjects drop)."""
    return score_subject_join_hinted(spark, folder, "auto")


SCORE_SUBJECT_JOIN_HINTED_SQL = """
SELECT s.score_id, s.student_id, s.subject_id, j.subject_name, s.score
FROM exam_scores s JOIN subjects j ON s.subject_id = j.subject_id"""


def score_subject_join_hinted(spark: SparkSession, folder: str, strategy: str = "broadcast_if_small") -> DataFrame:
    """The score-subject join under a chosen physical strategy (see ``joins.hinted_join``)."""
    scores = _scores(spark, folder)
    subjects = read_table(spark, folder, "subjects").select("subject_id", "subject_name")
    joined = joins.hinted_join(scores, subjects, "subject_id", "inner", strategy)
    return joined.select("score_id", "student_id", "subject_id", "subject_name", "score")


SCORE_SUBJECT_JOIN_SQL = """
SELECT s.score_id, s.student_id, s.subject_id, j.subject_name, s.score
FROM exam_scores s JOIN subjects j ON s.subject_id = j.subject_id"""


def score_student_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each score with the student's name instead of the id; the text ``null`` for unknown ids.

    The student table is reduced to one row per id and broadcast to every task when its
    measured size allows, so the score table is never shuffled.
    """
    scores = _scores(spark, folder)
    students = read_table(spark, folder, "students")
    out = joins.lookup(scores, students, "student_id", "student_id", "name", "student_name")
    return out.select("score_id", "student_name", "subject_id", "score")


SCORE_STUDENT_LOOKUP_SQL = """
SELECT s.score_id, CASE WHEN t.student_id IS NULL THEN 'null' ELSE t.name END AS student_name, s.subject_id, s.score
FROM exam_scores s LEFT JOIN students t ON s.student_id = t.student_id"""


def scores_with_names_from_file(scores: DataFrame, id_name_file: str) -> DataFrame:
    """Each score with the student name taken from an ``id,name`` text file shipped to workers."""
    named = udf.lookup_from_shipped_file(
        scores.select("score_id", "student_id", "subject_id", "score"),
        id_name_file,
        "student_id",
        "student_name",
        "score_id long, student_id long, subject_id int, score double, student_name string",
    )
    return named.select("score_id", "student_name", "subject_id", "score")
