"""A Merkle manifest: one root hash for a whole dataset, and for each row the proof that it is in it.

Rows are numbered within their group. The base-16 digits of the numbers are grouped away one after
the other, each time nesting up to 16 nodes in the node above them, until a block of 4,096 rows is
one row. Only the few blocks are then put in order again, in the same way, up to the group's root
and from there to the root of all groups. Taking the nested nodes apart gives each row its siblings;
rows are never joined with anything, only blocks are told what lies above them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators.scan import measure_buckets, prefix_aggregate, rows_per_bucket_setting
from runnel.session import shared_root

FAN = 16
#: Digits that are grouped away within a block.
DIGITS = 3
SIBLINGS = "array<struct<before string, after string>>"


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; a dash for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(nodes: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add ``at``, the place from 0 within ``by``; nulls come first. A large group is cut into ranges."""
    buckets = measure_buckets(nodes, order[0], rows_per_bucket_setting(nodes, None), keyed=False)
    if buckets:
        nodes = nodes.withColumn(order[0], F.coalesce(order[0], F.lit(buckets.starts[0] - 1)))
    return prefix_aggregate(nodes, by, order, {"at": ("count", F.lit(1))}, inclusive=False, buckets=buckets)


def _rolled(nodes: DataFrame, by: list[str]) -> DataFrame:
    """``by, at, node, inner``: blocks of nodes, with all that is below a block nested in ``inner``.

    A run of nodes becomes the hash of them all. The only node of its group stays as it is: its run
    is the first one and has no other member.
    """
    digits = [F.expr(f"at div {FAN**n} % {FAN}").alias(f"digit{n}") for n in range(DIGITS)]
    level = nodes.select(*by, F.expr(f"at div {FAN**DIGITS}").alias("block"), *digits, "node", "inner").repartition(*by, "block")
    for n in range(DIGITS):
        above = ["block", *(f"digit{k}" for k in range(n + 1, DIGITS))]
        run = F.sort_array(F.collect_list(F.struct(f"digit{n}", "node", "inner")))
        level = level.groupBy(*by, *above).agg(run.alias("inner"))
        lone = (F.size("inner") == 1) & (F.greatest(*above, F.lit(0)) == 0)
        node = F.when(lone, F.col("inner")[0]["node"]).otherwise(F.sha2(F.array_join("inner.node", ""), 256))
        level = level.select(*by, *above, node.alias("node"), "inner")
    return level.withColumnRenamed("block", "at")


def _unrolled(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """``keep, node, inner, path`` of what the blocks were made of; ``path`` has the siblings up to the root."""

    def below(child: Column, place: Column) -> Column:
        before = F.array_join(F.slice("inner.node", F.lit(1), place), "")
        after = F.array_join(F.slice("inner.node", place + 2, F.lit(FAN)), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        path = F.when(child["node"] == F.col("node"), F.col("path")).otherwise(F.concat(step, "path"))
        return F.struct(child["node"].alias("node"), child["inner"].alias("inner"), path.alias("path"))

    for _ in range(DIGITS):
        blocks = blocks.select(*keep, F.explode(F.transform("inner", below)).alias("child")).select(*keep, "child.*")
    return blocks


def _climb(nodes: DataFrame, by: list[str]) -> list[DataFrame]:
    """Blocks, blocks of blocks and so on, until each group is one block."""
    floors = []
    while True:
        floors.append(_rolled(nodes, by).checkpoint())
        if not floors[-1].agg(F.max("at")).first()[0]:
            return floors
        nodes = floors[-1].select(*by, "at", "node", F.struct(*by, "at").alias("inner"))


def _descend(floors: list[DataFrame], top: DataFrame, by: list[str], keep: list[str]) -> DataFrame:
    """The nodes that ``floors`` began with; ``top`` is the last floor with ``path`` and ``keep``."""
    nodes = _unrolled(top, keep)
    for blocks in reversed(floors[:-1]):
        nodes = _unrolled(blocks.join(nodes.select("inner.*", "path", *keep), [*by, "at"]), keep)
    return nodes


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that hold their hash in ``leaf``.

    Within a ``group`` rows are in order of the whole number ``order``, without one first, and rows
    of equal numbers in order of their hashes, so that repeated rows give the same root every time.
    Groups are in order of their UTF-8 bytes, null first. ``proof`` lists the siblings from the leaf
    up to the root, those before and those after the node, each as one text of hexadecimal digits. An
    empty table gives no rows. Any further columns stay; keep them few, since they are shuffled.
    """
    shared_root(leaves.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # sorts null first, too
    packed = leaves.select(
        key.alias("key"), F.col(order).cast("bigint").alias("place"), F.col("leaf").alias("node"), F.struct("*").alias("inner")
    )
    floors = _climb(_numbered(packed, ["key"], ["place", "node"]), ["key"])
    head = F.rpad(F.hex(F.substring(F.col("key").cast("binary"), 1, 7)), 14, "0")
    groups = floors[-1].select(
        F.conv(head, 16, 10).cast("bigint").alias("place"), "key", "node", F.struct("key", F.col("node").alias("subroot")).alias("inner")
    )
    above = _climb(_numbered(groups, [], ["place", "key"]), [])
    root = above[-1].withColumns({"path": F.array().cast(SIBLINGS), "root": F.col("node")})
    subroots = _descend(above, root, [], ["root"]).select("inner.*", "path", "root")
    rows = _descend(floors, floors[-1].join(subroots, "key"), ["key"], ["subroot", "root"])
    return rows.select("inner.*", "subroot", "root", F.col("path").alias("proof"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """The manifest of documents, tried on altered texts.

    In about a fifth of the documents, chosen by a checksum of the id, the text's A to Z become
    lower case before the root is worked out from the proof. ``verified`` tells whether that gives
    the manifest's root. A null text cannot change; a document without an id is left as it is.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = row_hash([*fields[:-1], F.translate("text", capitals, capitals.lower())])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", row_hash(fields).alias("leaf"), F.when(chosen, altered).alias("altered"))
    found = with_proofs(leaves).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
