"""Loading the project's tables.

Each table is one Parquet file (or folder) named ``<table>.parquet`` in a data folder. Only
the columns a job selects are read, and filters reach the Parquet scan, because every job
is declared with DataFrame expressions on top of this plain reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("signal_feed", "order_feed", "event_feed", "word_lines")
DATABASE_TABLES = ("user_snapshots", "students", "exam_scores", "subjects", "city_codes")


def table_path(folder: str, name: str) -> str:
    """Path of ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(folder, name))
