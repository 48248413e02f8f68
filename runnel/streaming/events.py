"""Enriching the user-event stream with a user table that is re-read on every poll.

The event feed is replayed in ``seq`` order; arrival times never decrease along it. Each
micro-batch:

1. takes the user-table rows polled since the previous batch's last arrival, up to this
   batch's last arrival (the polls that have happened by then);
2. enriches the batch's events as of their own arrival from the users known so far plus
   those new poll rows (``runnel.operators.enrich.asof_attributes``), so an event sees
   exactly the polls at or before it;
3. merges the new poll rows into the known users, keeping each user's latest attributes
   (a user missing from later polls keeps them), and saves that as the next version.

Payloads that are not JSON objects are set aside with their ``seq``. Outputs and known-user
versions are written per batch id, so a micro-batch replayed after
a failure overwrites its own output and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.enrich import asof_attributes
from runnel.plans.events import split_event_feed, tag_event_feed
from runnel.session import path_exists, scratch_path
from runnel.sources.replay import MOST_ROWS, prepare_replay, replay_stream
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.tables import read_table, table_path

USER_COLUMNS = ["user_id", "polled_at", "user_name", "user_age"]


def enrich_events_stream(
    spark: SparkSession,
    folder: str,
    keep_unknown: bool = False,
    rows_per_batch: int | None = None,
    work_dir: str | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Run the enrichment stream over ``event_feed`` and return every enriched event."""
    work_dir = work_dir or scratch_path(spark, "event_enrich_stream")
    users = read_table(spark, folder, "user_snapshots").select(*USER_COLUMNS)

    @adaptively
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_event_feed(batch).persist()  # parsing takes most of the time, so it is done once
        events, rejected = split_event_feed(tagged)
        try:
            rejected.write.mode("overwrite").parquet(f"{work_dir}/rejected/batch={batch_id}")
            cut = events.agg(F.max("arrival_ts")).first()[0]
            previous = f"{work_dir}/known/v={batch_id - 1}"
            if batch_id > 0 and path_exists(spark, previous):
                known = spark.read.parquet(previous)
                prev_cut = known.agg(F.max("__cut")).first()[0]
                known = known.drop("__cut")
            else:
                known, prev_cut = spark.createDataFrame([], users.schema), None
            if cut is None:
                fresh = spark.createDataFrame([], users.schema)
            else:
                fresh = users.where(F.col("polled_at") <= F.lit(cut))
                if prev_cut is not None:
                    fresh = fresh.where(F.col("polled_at") > F.lit(prev_cut))
            dimension = known.unionByName(fresh)
            enriched = asof_attributes(
                events, dimension, "user_id", "arrival_ts", "polled_at", ["user_name", "user_age"],
                bounded_rows=rows_per_batch or MOST_ROWS,
            )
            enriched.select(
                "seq", "user_id", "event_time", "event_type", "product_id",
                F.col("__asof.user_name").alias("user_name"),
                F.when(F.col("__asof").isNotNull(), F.coalesce(F.col("__asof.user_age"), F.lit(0))).alias("user_age"),
                F.col("__asof").isNotNull().alias("known"),
            ).write.mode("overwrite").parquet(f"{work_dir}/out/batch={batch_id}")
            latest = dimension.groupBy("user_id").agg(
                F.max_by(F.struct("polled_at", "user_name", "user_age"), "polled_at").alias("u")
            ).select("user_id", "u.polled_at", "u.user_name", "u.user_age")
            next_cut = cut if cut is not None else prev_cut
            latest.withColumn("__cut", F.lit(next_cut).cast("timestamp")).write.mode("overwrite").parquet(
                f"{work_dir}/known/v={batch_id}"
            )
        finally:
            tagged.unpersist()

    options = prepare_replay(spark, table_path(folder, "event_feed"), "seq", rows_per_batch, f"{work_dir}/replay")
    stream = replay_stream(spark, options, ["seq", "arrival_ts", "payload"])
    run_until_exhausted(stream.writeStream.foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    out = spark.read.parquet(f"{work_dir}/out").drop("batch")
    if keep_unknown:
        return out.select("seq", "user_id", "event_type", "product_id", "user_name", "user_age", "known")
    return out.where("known").select(
        "seq", "user_id", "event_time", "event_type", "product_id", "user_name", "user_age"
    )


def event_enrich_polled_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Events enriched by the streaming job from the user table re-read every poll."""
    return enrich_events_stream(spark, folder)
