"""Word jobs over ``word_lines``.

Tokens are the pieces of a line split at every single space: leading and inner empty
tokens stay, trailing ones go, an empty line gives one empty token and a line of spaces
gives none (see ``runnel.functions.text.space_tokens``). Tokens are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.format import tuple_text
from runnel.functions.text import code_point_length, explode_tokens
from runnel.session import scratch_path
from runnel.sinks.text import write_text
from runnel.tables import read_table

# DuckDB form of the same tokenising rule, shared by the SQL checks below.
TOKENS_CTE = """
tokens AS (
  SELECT seq, arrival_ts, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token FROM (
    SELECT seq, arrival_ts,
      CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM word_lines))
"""


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``seq``, ``position`` (from 1) and ``token``."""
    return explode_tokens(lines, "line", keep=("seq",))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokens(read_table(spark, folder, "word_lines"))


WORD_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT seq, position, token FROM tokens"


def word_long_tokens(spark: SparkSession, folder: str, min_length: int = 5) -> DataFrame:
    """Tokens of at least ``min_length`` code points (longer than four by default)."""
    return word_tokens(spark, folder).where(code_point_length("token") >= min_length)


WORD_LONG_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT seq, position, token FROM tokens WHERE length(token) > 4"


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token (the empty token included)."""
    return tokens(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def batch_word_count_to_text(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Count every token and write ``(word,count)`` lines as text, replacing earlier output."""
    counts = word_counts(read_table(spark, folder, "word_lines"))
    write_text(counts.select(tuple_text("word", "count").alias("value")), out_path or scratch_path(spark, "word_counts"))
    return counts


BATCH_WORD_COUNT_TO_TEXT_SQL = f"WITH {TOKENS_CTE} SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"


def word_count_windows(lines: DataFrame, size: str = "5 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """Word counts per tumbling processing-time window of ``size``."""
    tok = explode_tokens(lines, "line", keep=(time_col,))
    out = tok.groupBy(F.window(time_col, size).alias("w"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def word_count_proctime_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in 5-second tumbling windows of arrival time."""
    return word_count_windows(read_table(spark, folder, "word_lines"))


WORD_COUNT_PROCTIME_WINDOWS_SQL = f"""WITH {TOKENS_CTE},
w AS (SELECT make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS ws, token FROM tokens)
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, token AS word, count(*) AS count
FROM w GROUP BY ws, token"""
