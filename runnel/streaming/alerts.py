"""Alerts on a stream of orders: an order far larger than what its user has ordered before.

Orders come at least once, and only the first message of an order counts. The stream keeps each
order's first message in Spark's own streaming state, combined before the shuffle; an order is new to
a batch if that message lies past everything read before. What came earlier for a user is the
total that the last batch left, plus a running total within the batch, so the alerts don't depend
on where the stream is cut, and a replayed batch writes the same alerts in place of its own.

The state holds one entry for each order and user ever seen, as a resend may come at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.scan import prefix_aggregate
from runnel.session import path_exists, scratch_path
from runnel.sources.replay import MOST_ROWS, prepare_replay, replay_stream
from runnel.streaming.runner import adaptively, run_until_exhausted
from runnel.streaming.state import VersionedTable
from runnel.tables import table_path

ALERT = "seq bigint, order_id string, user_id bigint, money bigint, earlier_orders bigint, earlier_money bigint"
LEAST_ORDERS = 5
TIMES_THE_MEAN = 10


def with_earlier_orders(orders: DataFrame, totals: DataFrame, rows_per_batch: int | None = None) -> DataFrame:
    """``orders`` with the number and sum of each user's orders before them: ``earlier_orders, earlier_money``.

    ``totals`` (``user_id, orders, money``) sums up what came before all of ``orders``.
    """
    amounts = {"n": ("count", F.lit(1)), "sum": ("sum", F.col("money"))}
    met = prefix_aggregate(orders, ["user_id"], ["seq"], amounts, inclusive=False, bounded_rows=rows_per_batch)
    known = totals.select("user_id", F.col("orders").alias("past_orders"), F.col("money").alias("past_money"))
    # Joined by a shuffle: a broadcast would send all users' totals through the driver in every batch.
    return met.join(known.hint("merge"), "user_id", "left").select(
        *orders.columns, (F.col("n") + F.coalesce("past_orders", F.lit(0))).alias("earlier_orders"),
        (F.coalesce("sum", F.lit(0)) + F.coalesce("past_money", F.lit(0))).alias("earlier_money"),
    )


def spike_alerts(
    spark: SparkSession, folder: str, rows_per_batch: int | None = None, work_dir: str | None = None, stop_after_batches: int | None = None
) -> DataFrame:
    """Run the stream over ``order_feed`` and return all alerts written so far.

    Running again with the same ``work_dir`` goes on where the job stopped.
    """
    work_dir = work_dir or scratch_path(spark, "order_alerts")
    totals = VersionedTable(spark, f"{work_dir}/totals", "user_id bigint, orders bigint, money bigint")
    position = VersionedTable(spark, f"{work_dir}/position", "seq bigint")

    @adaptively
    def per_batch(touched: DataFrame, batch_id: int) -> None:
        touched = touched.persist()
        before = position.before(batch_id).first()
        orders = touched.select("order_id", "first.*").where(F.col("seq") > before["seq"] if before else F.lit(True))
        past = totals.before(batch_id)
        wide = "decimal(19, 0)"  # products of two amounts
        spike = F.col("money").cast(wide) * F.col("earlier_orders") > F.col("earlier_money").cast(wide) * TIMES_THE_MEAN
        alerts = with_earlier_orders(orders, past, rows_per_batch or MOST_ROWS).where((F.col("earlier_orders") >= LEAST_ORDERS) & spike)
        alerts.select("seq", "order_id", "user_id", "money", "earlier_orders", "earlier_money").write.mode("overwrite").parquet(f"{work_dir}/alerts/batch={batch_id}")
        added = past.union(orders.select("user_id", F.lit(1).cast("bigint"), "money"))
        totals.save(added.groupBy("user_id").agg(F.sum("orders").alias("orders"), F.sum("money").alias("money")), batch_id)
        position.save(touched.agg(F.max("last").alias("seq")), batch_id)
        touched.unpersist()

    options = prepare_replay(spark, table_path(folder, "order_feed"), "seq", rows_per_batch, f"{work_dir}/replay")
    feed = replay_stream(spark, options, ["seq", "order_id", "user_id", "money"])
    orders = feed.groupBy("order_id").agg(F.min(F.struct("seq", "user_id", "money")).alias("first"), F.max("seq").alias("last"))
    run_until_exhausted(orders.writeStream.outputMode("update").foreachBatch(per_batch), f"{work_dir}/checkpoint", stop_after_batches)
    if not path_exists(spark, f"{work_dir}/alerts"):  # no orders yet
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(f"{work_dir}/alerts").drop("batch")


def order_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of more than ten times the mean of their user's earlier ones, of which there are five at least."""
    return spike_alerts(spark, folder)


ORDER_SPIKE_ALERTS_SQL = """
WITH o AS (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
e AS (SELECT seq, order_id, user_id, money, count(*) OVER w AS earlier_orders, CAST(coalesce(sum(money) OVER w, 0) AS BIGINT) AS earlier_money
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * FROM e WHERE earlier_orders >= 5 AND money * earlier_orders > 10 * earlier_money"""
