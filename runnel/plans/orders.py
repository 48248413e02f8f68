"""Order jobs over ``order_feed``.

``order_feed`` is a typed order stream: ``seq`` is the log position, ``create_ms`` the event
time in epoch milliseconds. Orders are delivered at least once, so the same ``order_id``
can come again (sometimes with a changed amount). Statistics count every delivered row
unless a job removes repeats explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import millis_to_ts, window_start_ms
from runnel.operators import aggregates, lateness, running
from runnel.tables import read_table

WINDOW_MS = 5_000
DELAY_MS = 2_000


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


USER_MONEY_STATS_QUERY = """
SELECT user_id,
       sum(money) AS total_money, max(money) AS max_money, min(money) AS min_money, count(*) AS total_count
FROM {orders}
GROUP BY user_id
"""


def order_user_money_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Batch SQL: per user, total, largest and smallest amount and number of orders."""
    return spark.sql(USER_MONEY_STATS_QUERY, orders=_orders(spark, folder))


ORDER_USER_MONEY_STATS_SQL = USER_MONEY_STATS_QUERY.format(orders="order_feed")


WINDOW_STATS_QUERY = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       count(*) AS total_count, max(money) AS max_money, min(money) AS min_money
FROM {orders}
WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + {window_ms} - 1
GROUP BY user_id, window(event_ts, '{window_ms} milliseconds')
"""


def order_window_stats_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming-SQL semantics on stored orders: per user and 5-second event-time window, the
    count, largest and smallest amount, under a 2-second watermark with no allowed lateness.

    The watermark each order meets (greatest earlier ``create_ms`` minus the delay) comes
    from a prefix scan over ``seq``; an order whose window had already fired is dropped, so
    every emitted row is final.
    """
    o = _orders(spark, folder).select("seq", "user_id", "money", "create_ms")
    wm = lateness.with_watermark_ms(o, "seq", "create_ms", DELAY_MS)
    view = wm.select(
        "user_id",
        "money",
        "watermark_ms",
        window_start_ms("create_ms", WINDOW_MS).alias("window_start_ms"),
        millis_to_ts("create_ms").alias("event_ts"),
    )
    return spark.sql(WINDOW_STATS_QUERY.format(orders="{orders}", window_ms=WINDOW_MS), orders=view)


ORDER_WINDOW_STATS_SQL_SQL = """
WITH w AS (
  SELECT *, max(create_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         create_ms - ((create_ms % 5000) + 5000) % 5000 AS ws
  FROM order_feed)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS total_count, max(money) AS max_money, min(money) AS min_money
FROM w WHERE wm IS NULL OR wm < ws + 4999 GROUP BY user_id, ws"""


def order_stats_retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the running per-user (order count, total money): retract, then add."""
    o = _orders(spark, folder).select("seq", "user_id", "money")
    return running.retract_changelog(o, "user_id", "seq", "money", "order_count", "total_money")


ORDER_STATS_RETRACT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, user_id, money,
    count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS c,
    sum(money) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS t
  FROM order_feed)
SELECT seq, true AS is_add, user_id, c AS order_count, CAST(t AS BIGINT) AS total_money FROM r
UNION ALL
SELECT seq, false, user_id, c - 1, CAST(t - money AS BIGINT) FROM r WHERE c > 1"""


def order_distinct_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per order id: the first delivered (smallest ``seq``)."""
    return aggregates.first_per_key(_orders(spark, folder), "order_id", "seq")


ORDER_DISTINCT_BY_ID_SQL = """
SELECT seq, arrival_ts, order_id, user_id, money, create_ms FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1"""


def order_distinct_content(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with exact content repeats removed (log position and arrival time ignored)."""
    return _orders(spark, folder).select("order_id", "user_id", "money", "create_ms").distinct()


ORDER_DISTINCT_CONTENT_SQL = "SELECT DISTINCT order_id, user_id, money, create_ms FROM order_feed"
