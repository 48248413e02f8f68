"""User-event jobs over ``event_feed`` and ``user_snapshots``.

``event_feed`` carries JSON user events as log messages; some payloads are broken and are
set aside. ``user_snapshots`` holds the successive full reads of a user table taken by a
poller. Ids are compared exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.parse import user_event
from runnel.functions.time import utc_text_seconds
from runnel.operators import enrich, running
from runnel.operators.funnel import stages_reached
from runnel.session import scratch_path
from runnel.tables import read_table


def tag_event_feed(feed: DataFrame) -> DataFrame:
    """Messages with the typed fields of their event; those that are not JSON objects are not ``parsed``."""
    p = user_event("payload")
    return feed.select("seq", "arrival_ts", "payload", *[v.alias(k) for k, v in p.items()])


def split_event_feed(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged messages into (events, rejected): typed events, and non-object payloads with ``seq``."""
    events = tagged.where("parsed").select(
        "seq", "arrival_ts", "user_id", "event_time", "event_type", "product_id"
    )
    rejected = tagged.where(~F.col("parsed")).select("seq", "payload")
    return events, rejected


def parse_event_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (events, rejected)."""
    return split_event_feed(tag_event_feed(feed))


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user events of ``event_feed`` (payloads that are not JSON objects left out)."""
    return parse_event_feed(read_table(spark, folder, "event_feed"))[0]


EVENTS_CTE = """
events AS (
  SELECT seq, arrival_ts, json_extract_string(payload, '$.userID') AS user_id,
    json_extract_string(payload, '$.eventTime') AS event_time,
    json_extract_string(payload, '$.eventType') AS event_type,
    coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.productID')), '-?[0-9]+')
                  THEN TRY_CAST(trim(json_extract_string(payload, '$.productID')) AS INTEGER) END, 0) AS product_id
  FROM event_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
"""


def quarantine_payloads(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Write payloads that are not JSON objects, with their ``seq``, to a quarantine."""
    path = path or scratch_path(spark, "event_quarantine")
    parse_event_feed(read_table(spark, folder, "event_feed"))[1].write.mode("overwrite").parquet(path)
    return path


def event_parse_json(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed user events; payloads that are not JSON objects go to a quarantine with their ``seq``."""
    quarantine_payloads(spark, folder, quarantine_path)
    return events(spark, folder)


EVENT_PARSE_JSON_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the as-of-arrival user attributes (``__asof`` struct, NULL if unknown)."""
    ev = events(spark, folder)
    snaps = read_table(spark, folder, "user_snapshots").select("user_id", "polled_at", "user_name", "user_age")
    return enrich.asof_attributes(ev, snaps, "user_id", "arrival_ts", "polled_at", ["user_name", "user_age"])


def event_enrich_polled_users(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Events with their user's latest polled attributes; events of not-yet-known users dropped
    and payloads that are not JSON objects set aside in a quarantine."""
    quarantine_payloads(spark, folder, quarantine_path)
    e = enriched_events(spark, folder).where(F.col("__asof").isNotNull())
    return e.select(
        "seq", "user_id", "event_time", "event_type", "product_id",
        F.col("__asof.user_name").alias("user_name"),
        F.coalesce(F.col("__asof.user_age"), F.lit(0)).alias("user_age"),
    )


ASOF_CTE = f"""{EVENTS_CTE},
m AS (
  SELECT e.seq, max(u.polled_at) AS pa FROM events e JOIN user_snapshots u
    ON u.user_id = e.user_id AND u.polled_at <= e.arrival_ts GROUP BY e.seq),
a AS (SELECT DISTINCT user_id, polled_at, user_name, user_age FROM user_snapshots)
"""

EVENT_ENRICH_POLLED_USERS_SQL = f"""WITH {ASOF_CTE}
SELECT e.seq, e.user_id, e.event_time, e.event_type, e.product_id, a.user_name, coalesce(a.user_age, 0) AS user_age
FROM events e JOIN m ON m.seq = e.seq JOIN a ON a.user_id = e.user_id AND a.polled_at = m.pa"""


def event_enrich_keep_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its user's as-of attributes; unknown users get NULLs and ``known`` false."""
    e = enriched_events(spark, folder)
    known = F.col("__asof").isNotNull()
    return e.select(
        "seq", "user_id", "event_type", "product_id",
        F.col("__asof.user_name").alias("user_name"),
        F.when(known, F.coalesce(F.col("__asof.user_age"), F.lit(0))).alias("user_age"),
        known.alias("known"),
    )


EVENT_ENRICH_KEEP_UNKNOWN_SQL = f"""WITH {ASOF_CTE}
SELECT e.seq, e.user_id, e.event_type, e.product_id, a.user_name,
       CASE WHEN m.pa IS NOT NULL THEN coalesce(a.user_age, 0) END AS user_age, m.pa IS NOT NULL AS known
FROM events e LEFT JOIN m ON m.seq = e.seq LEFT JOIN a ON a.user_id = e.user_id AND a.polled_at = m.pa"""


def event_running_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and event type, the running count of events, emitted for every event."""
    e = events(spark, folder).where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    e = e.select("seq", "user_id", "event_type")
    return running.running_count(e, ["user_id", "event_type"], "seq", "running_count")


EVENT_RUNNING_TYPE_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT seq, user_id, event_type,
  count(*) OVER (PARTITION BY user_id, event_type ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL"""


def product_events(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, product_id, event_type, at`` (epoch seconds) of events with a user, a product and a valid time."""
    e = events(spark, folder).where("user_id is not null and product_id <> 0")
    return e.select("user_id", "product_id", "event_type", utc_text_seconds("event_time").alias("at")).where("at is not null")


FUNNEL = ("browse", "cart", "purchase")


def product_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how many users browsed it, then put it in the cart, then bought it.

    A step counts from the earliest event at or after the step before. Events without a user, a
    product or a valid time are left out.
    """
    timed = product_events(spark, folder).where("event_type is not null")
    reached = stages_reached(timed, ["product_id", "user_id"], "at", "event_type", FUNNEL)
    counts = [F.count_if(F.col("stage") > n).alias(name) for n, name in enumerate(("browsers", "carters", "buyers"))]
    return reached.groupBy("product_id").agg(*counts).where("browsers > 0")


PRODUCT_PURCHASE_FUNNEL_SQL = f"""WITH {EVENTS_CTE},
e AS (SELECT product_id, user_id, event_type, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts
      FROM events WHERE user_id IS NOT NULL AND product_id <> 0
        AND regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
b AS (SELECT product_id, user_id, min(ts) AS ts FROM e WHERE event_type = 'browse' AND ts IS NOT NULL GROUP BY ALL),
c AS (SELECT product_id, user_id, min(e.ts) AS ts FROM e JOIN b USING (product_id, user_id)
      WHERE event_type = 'cart' AND e.ts >= b.ts GROUP BY ALL),
p AS (SELECT product_id, user_id, min(e.ts) AS ts FROM e JOIN c USING (product_id, user_id)
      WHERE event_type = 'purchase' AND e.ts >= c.ts GROUP BY ALL)
SELECT product_id, count(*) AS browsers, count(c.ts) AS carters, count(p.ts) AS buyers
FROM b LEFT JOIN c USING (product_id, user_id) LEFT JOIN p USING (product_id, user_id) GROUP BY product_id"""
