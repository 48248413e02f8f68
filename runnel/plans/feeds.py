"""Jobs that combine several message feeds into one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.routing import connect, union_all_checked
from runnel.tables import read_table


def message_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The raw text of the signal, word and event feeds appended into one table, repeats kept."""
    signal = read_table(spark, folder, "signal_feed").select(
        F.lit("signal").alias("source"), "seq", F.col("line").alias("text")
    )
    word = read_table(spark, folder, "word_lines").select(F.lit("word").alias("source"), "seq", F.col("line").alias("text"))
    event = read_table(spark, folder, "event_feed").select(
        F.lit("event").alias("source"), "seq", F.col("payload").alias("text")
    )
    return union_all_checked(signal, word, event)


MESSAGE_UNION_ALL_SQL = """
SELECT 'signal' AS source, seq, line AS text FROM signal_feed
UNION ALL SELECT 'word', seq, line FROM word_lines
UNION ALL SELECT 'event', seq, payload FROM event_feed"""


def _order_record(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.lit("order").alias("kind"),
        "seq",
        "arrival_ts",
        F.concat(F.lit("order:"), F.col("order_id")).alias("detail"),
        F.col("money").cast("bigint").alias("money"),
    )


def _event_record(events: DataFrame) -> DataFrame:
    return events.select(
        F.lit("event").alias("kind"),
        "seq",
        "arrival_ts",
        F.concat(F.lit("event:"), F.col("payload")).alias("detail"),
        F.lit(None).cast("bigint").alias("money"),
    )


def order_event_connect(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and user events, each mapped by its own function into one common record stream."""
    return connect(
        read_table(spark, folder, "order_feed"), read_table(spark, folder, "event_feed"), _order_record, _event_record
    )


ORDER_EVENT_CONNECT_SQL = """
SELECT 'order' AS kind, seq, arrival_ts, 'order:' || order_id AS detail, money FROM order_feed
UNION ALL SELECT 'event', seq, arrival_ts, 'event:' || payload, CAST(NULL AS BIGINT) FROM event_feed"""
