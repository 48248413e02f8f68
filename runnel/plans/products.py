"""What users do with products: carts that end in a purchase or not, and products on the rise.

Both jobs read the JSON events of ``event_feed`` by their event time. Messages may be repeated or come
in any order; neither changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.plans.events import EVENTS_CTE, product_events

PATIENCE_S = 600
WINDOW_MINUTES = 10
PLACES = 5


def carts_settled(events: DataFrame, patience_s: int = PATIENCE_S) -> DataFrame:
    """``user_id, product_id, cart_at, bought_at``: each cart and the earliest purchase within ``patience_s``.

    Time is cut into stretches as long as the patience, so a purchase can only settle carts of its own
    stretch and of the one before. It is sent to both, and one aggregate brings carts and purchases
    together: a group never holds more different times than three stretches have seconds, however
    busy the user.
    """
    stretch = F.floor(F.col("at") / patience_s)
    bought = F.col("event_type") == "purchase"
    stretches = F.when(bought, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))
    sent = events.where("event_type in ('cart', 'purchase')").withColumn("stretch", F.explode(stretches))
    met = sent.groupBy("user_id", "product_id", "stretch").agg(
        F.collect_set(F.when(~bought, F.col("at"))).alias("carts"), F.collect_set(F.when(bought, F.col("at"))).alias("purchases")
    )
    carts = met.select("user_id", "product_id", F.explode("carts").alias("cart_at"), "purchases")
    in_time = F.filter("purchases", lambda p: p.between(F.col("cart_at"), F.col("cart_at") + patience_s))
    return carts.select("user_id", "product_id", "cart_at", F.array_min(in_time).alias("bought_at"))


def cart_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product put in a cart, and whether the user bought it within ten minutes.

    A cart without a purchase is ``open`` while the newest event of all leaves it time, then
    ``abandoned``.
    """
    events = product_events(spark, folder)
    newest = events.agg(F.max("at")).scalar()
    open_still = newest <= F.col("cart_at") + PATIENCE_S
    outcome = F.when(F.col("bought_at").isNotNull(), "bought").when(open_still, "open").otherwise("abandoned")
    return carts_settled(events).select(
        "user_id", "product_id", F.timestamp_seconds("cart_at").alias("cart_time"), outcome.alias("outcome"),
        F.timestamp_seconds("bought_at").alias("bought_at"),
    )


PRODUCT_EVENTS_CTE = f"""{EVENTS_CTE},
e AS (SELECT user_id, product_id, event_type, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts
      FROM events WHERE user_id IS NOT NULL AND product_id <> 0 AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))"""

CART_OUTCOMES_SQL = f"""WITH {PRODUCT_EVENTS_CTE},
c AS (SELECT DISTINCT user_id, product_id, ts FROM e WHERE event_type = 'cart'),
b AS (SELECT c.user_id, c.product_id, c.ts, min(p.ts) AS bought_at FROM c LEFT JOIN e p
      ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_type = 'purchase'
        AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 10 MINUTE GROUP BY ALL)
SELECT user_id, product_id, ts AS cart_time,
  CASE WHEN bought_at IS NOT NULL THEN 'bought' WHEN (SELECT max(ts) FROM e) <= ts + INTERVAL 10 MINUTE THEN 'open' ELSE 'abandoned' END AS outcome,
  bought_at FROM b"""


def users_by_window(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``product_id, first_minute, users``: different users in each window of ``minutes``, one starting every minute.

    A user counts in a window through the last minute in it that has one of their events. These
    windows follow from a minute and the user's next one, so users are counted without comparing
    them window by window, and partial counts are combined before the shuffle.
    """
    seen = events.select("product_id", "user_id", F.floor(F.col("at") / 60).alias("minute")).distinct()
    following = F.lead("minute").over(Window.partitionBy("product_id", "user_id").orderBy("minute"))
    last = F.least("minute", F.col("following") - minutes)  # least() skips the NULL after a user's last minute
    windows = F.explode(F.sequence(F.col("minute") - (minutes - 1), last))
    return seen.withColumn("following", following).select("product_id", windows.alias("first_minute")).groupBy("product_id", "first_minute").agg(F.count("*").alias("users"))


def trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute, the five products that the most users dealt with in ten minutes; the smaller id wins ties."""
    order = Window.partitionBy("first_minute").orderBy(F.desc("users"), "product_id")
    ranked = users_by_window(product_events(spark, folder)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PLACES)
    return ranked.select(
        F.timestamp_seconds(F.col("first_minute") * 60).alias("window_start"),
        F.timestamp_seconds((F.col("first_minute") + WINDOW_MINUTES) * 60).alias("window_end"), "rank", "product_id", "users",
    )


TRENDING_PRODUCTS_SQL = f"""WITH {PRODUCT_EVENTS_CTE},
w AS (SELECT date_trunc('minute', ts) - i * INTERVAL 1 MINUTE AS s, product_id, count(DISTINCT user_id) AS users
      FROM e, range(0, 10) t(i) GROUP BY ALL)
SELECT s AS window_start, s + INTERVAL 10 MINUTE AS window_end,
  CAST(row_number() OVER (PARTITION BY s ORDER BY users DESC, product_id) AS INTEGER) AS rank, product_id, users
FROM w QUALIFY rank <= 5"""
