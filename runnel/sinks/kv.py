"""Key/value hash output: ``HSET hash field value`` semantics, last write per field wins.

The store is a table ``(hash, field, value)``, keyed by a hash of the first two and reached through JDBC; each micro-batch is
reduced to its last write per field and merged exactly once (see ``runnel.sinks.jdbc``).
Values are text, as a key/value store keeps them. ``FileHash`` keeps a hash in a shared folder instead,
for clusters without a database.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.sinks import jdbc
from runnel.sinks.keyed import KeyedTable

KV_TABLE = "RUNNEL_KV_HASH"


def ensure_store(spark, url: str, properties=None) -> None:
    """Create the key/value table unless it exists."""
    jdbc.ensure_table(
        spark,
        url,
        KV_TABLE,
        '"key" VARCHAR(64) NOT NULL PRIMARY KEY, "hash" VARCHAR(1000) NOT NULL, "field" CLOB, "value" CLOB',
        properties,
    )


def last_writes(batch: DataFrame, field: str, value: str, order: str) -> DataFrame:
    """One write per field: the value with the greatest ``order`` within the batch."""
    return batch.groupBy(field).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def hset_batch(
    batch: DataFrame,
    batch_id: int,
    url: str,
    hash_name: str,
    field: str,
    value: str,
    *,
    query_id: str,
    order: str | None = None,
    properties=None,
) -> bool:
    """Write ``field -> value`` pairs into ``hash_name``, replacing older values.

    With ``order``, a batch may hold several writes to one field and the one with the
    greatest ``order`` wins; without it the batch must hold one write per field.
    """
    ensure_store(batch.sparkSession, url, properties)
    if order is not None:
        batch = last_writes(batch, field, value, order)
    name = F.col(field).cast("string")
    rows = batch.select(
        jdbc.text_key(F.concat(F.lit(f"{len(hash_name)}:{hash_name}"), name)).alias("key"), F.lit(hash_name).alias("hash"),
        name.alias("field"), F.col(value).cast("string").alias("value"),
    )
    return jdbc.upsert_batch(
        rows, batch_id, url, KV_TABLE, ["key"], ["value"], fixed=["hash", "field"], query_id=query_id, properties=properties
    )


def read_hash(spark, url: str, hash_name: str, properties=None) -> DataFrame:
    """The fields and values of one hash."""
    t = jdbc.read(spark, url, KV_TABLE, properties)
    return t.where(F.col("hash") == hash_name).select("field", "value")


class FileHash:
    """The hash ``name`` among those under ``path``."""

    def __init__(self, spark, path: str, name: str) -> None:
        self.fields = KeyedTable(spark, f"{path}/{quote(name, safe='')}", "field string, value string", ["field"])

    def hset_batch(self, batch: DataFrame, batch_id: int, field: str, value: str) -> None:
        """Write ``field -> value`` pairs, one per field, replacing older values."""
        text = [F.col(field).cast("string").alias("field"), F.col(value).cast("string").alias("value")]
        self.fields.upsert(batch.select(*text), batch_id)

    def read(self) -> DataFrame:
        """The fields and values."""
        return self.fields.read()
