"""A live profile of every user: attributes from a polled user table and counts of events by type.

The events and the polls are two streams with one state: each user's latest poll and a counter for
each event type, kept by Spark's streaming aggregation. Partial results are combined before the
shuffle, so a very active user is no burden. Each micro-batch passes on the profiles it has
changed, and only those; a profile's last version is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.plans.events import EVENTS_CTE, parse_event_feed
from runnel.session import scratch_path
from runnel.sources.replay import prepare_replay, replay_stream
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.tables import table_path

COUNTERS = {
    "browses": "browse", "clicks": "click", "carts": "cart", "purchases": "purchase", "favorites": "favorite", "shares": "share"
}


def profiles(events: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per user of ``events`` (``user_id, event_type``) and ``polls`` (the rows of a user table).

    Works on streams and on tables. The attributes are those of the greatest ``poll_id``; users
    that no poll has are not ``known`` and have none. A null age is read as 0, a null name stays.
    """
    happened = events.where("user_id is not null").select("user_id", F.struct("event_type").alias("event"))
    read = polls.select("user_id", F.struct("poll_id", "user_name", "user_age").alias("poll"))
    both = happened.unionByName(read, allowMissingColumns=True)
    latest = F.max_by("poll", F.col("poll.poll_id"))
    counts = [F.count_if(F.col("event.event_type") == kind).alias(name) for name, kind in COUNTERS.items()]
    state = both.groupBy("user_id").agg(latest.alias("latest"), F.count("event").alias("events"), *counts)
    known = F.col("latest").isNotNull()
    return state.select(
        "user_id", known.alias("known"), F.col("latest.user_name").alias("user_name"),
        F.when(known, F.coalesce("latest.user_age", F.lit(0))).alias("user_age"), "events", *COUNTERS,
    )


def profile_changes(
    spark: SparkSession, folder: str, work_dir: str | None = None, events_per_batch: int | None = None, polls_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Run the stream and return every version of every profile, with the ``batch`` that wrote it.

    Running again with the same ``work_dir`` goes on with the profiles as they were.
    """
    work_dir = work_dir or scratch_path(spark, "profiles")
    feed = prepare_replay(spark, table_path(folder, "event_feed"), "seq", events_per_batch, f"{work_dir}/events")
    users = prepare_replay(spark, table_path(folder, "user_snapshots"), "poll_id", polls_per_batch, f"{work_dir}/polls")
    events, _ = parse_event_feed(replay_stream(spark, feed, ["seq", "arrival_ts", "payload"]))
    polls = replay_stream(spark, users, ["poll_id", "user_id", "user_name", "user_age"])

    @adaptively
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work_dir}/changes/batch={batch_id}")

    writer = profiles(events, polls).writeStream.outputMode("update").foreachBatch(write)
    run_until_exhausted(writer, f"{work_dir}/checkpoint", stop_after_batches)
    return spark.read.option("basePath", f"{work_dir}/changes").parquet(f"{work_dir}/changes")


def user_activity_profiles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The current profile of every user that occurs in an event or in a poll of the user table."""
    changes = profile_changes(spark, folder, **options)
    columns = [c for c in changes.columns if c not in ("user_id", "batch")]
    last = changes.groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch").alias("last"))
    return last.select("user_id", "last.*")


USER_ACTIVITY_PROFILES_SQL = f"""WITH {EVENTS_CTE},
counts AS (SELECT user_id, count(*) AS events, {', '.join(f"count(*) FILTER (event_type = '{k}') AS {n}" for n, k in COUNTERS.items())}
           FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
polled AS (SELECT user_id, user_name, coalesce(user_age, 0) AS user_age FROM user_snapshots
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY poll_id DESC) = 1)
SELECT user_id, p.user_id IS NOT NULL AS known, user_name, user_age, coalesce(events, 0) AS events,
       {', '.join(f'coalesce({n}, 0) AS {n}' for n in COUNTERS)}
FROM counts c FULL JOIN polled p USING (user_id)"""
