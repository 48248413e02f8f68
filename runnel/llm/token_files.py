"""Token files: the ids of all documents end to end, with compact document boundaries.

A token file is a folder of Parquet blocks, written by Spark so that a failed or repeated task
leaves no partial block. Each block holds the ids of some whole documents, in ascending
``doc_id`` order, as one array of two- or four-byte numbers, and the ends of its documents as
an Elias-Fano sequence instead of a table of 64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.elias_fano import EliasFano
from runnel.llm.encoding import encoder
from runnel.operators.joins import checked_broadcast
from runnel.session import ensure_workers_import

#: part: place of the task's range of documents; first: ids before the block in that range.
BLOCK = (
    "part int, first bigint, n_ids bigint, id_bytes int, doc_ids array<bigint>, ids binary, "
    "ends_low_bits int, ends_low binary, ends_high binary"
)


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, block_ids: int = 1 << 18) -> None:
    """Encode every whole text, add ``end_id`` to each document and write the token file.

    A null text counts as empty: the document is just the end id. Null ids come first; rows
    with equal ids follow each other in order of their texts. A block closes at the document
    that fills ``block_ids`` ids, so only a longer document makes a larger block.
    """
    ensure_workers_import(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([end_id], encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        first, doc_ids, parts, ends = 0, [], [], [0]

        def block() -> pa.RecordBatch:
            coded = EliasFano.encode(np.array(ends[1:]))
            row = [part, first, ends[-1], encode.dtype.itemsize, doc_ids, b"".join(parts), coded.low_bits, coded.low, coded.high]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode.encode(text or "") + end
                doc_ids.append(doc_id)
                parts.append(ids)
                ends.append(ends[-1] + len(ids) // encode.dtype.itemsize)
                if ends[-1] >= block_ids:
                    yield block()
                    first, doc_ids, parts, ends = first + ends[-1], [], [], [0]
        if doc_ids:
            yield block()

    names = [c.split()[0] for c in BLOCK.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(blocks, BLOCK).write.option("parquet.block.size", 16 << 20).parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document of a token file.

    ``start`` counts the ids of all documents before this one and ``ids_crc32`` is the unsigned
    checksum of its ids as little-endian 32-bit numbers.
    """
    ensure_workers_import(spark)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("part", F.coalesce(before, F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4")
                ends = EliasFano(len(b["doc_ids"]), b["ends_low_bits"], b["ends_low"], b["ends_high"]).decode()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(starts, ends, strict=True)]
                columns = [b["doc_ids"], starts + b["first"] + b["base"], ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.join(checked_broadcast(bases), "part").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
