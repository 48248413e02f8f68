"""Labelled rows for training, and those set aside to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """One of five parts of the documents, by a checksum of the id; part 0 is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5, F.lit(0))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of labelled documents outside part 0, ``most`` at most.

    The choice among more is by a hash of the id. Repeated labels of one document count once,
    the larger if they differ; documents without a label are left out. As ``most`` bounds the
    label rows, they go to all tasks and no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id")) > 0))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
