"""The Merkle manifest against a plain version that builds the whole tree in memory."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from runnel.llm.merkle_manifest import checked_documents, with_proofs

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands before and after it at every level."""
    paths, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 16 * 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for s in sources}
    trees = {s: tree([leaf(*r[:5]) for r in members[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    out = {}
    for s, upper in zip(sources, above, strict=True):
        subroot, paths = trees[s]
        for r, path in zip(members[s], paths, strict=True):
            proof = path + upper
            node = leaf(*r[:5])
            changed = r[4] is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0
            fold = leaf(*r[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4])) if changed else node
            for before, after in proof:
                fold = sha(before, fold, after)
            out[r[0], node] = (subroot, root, sha(*(b + a for b, a in proof)), fold, fold == root)
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "not the hash") for r in rows], SCHEMA)
    got = [tuple(r) for r in checked_documents(docs).collect()]
    expected = plain_manifest(rows)
    assert len(got) == len(rows)
    assert {(r[0], r[1]): r[2:] for r in got} == expected


def test_manifest_equals_a_tree_built_in_memory(spark):
    large = [(i * 7 - 900, "largest", "en", i, f"Text {i}") for i in range(4_500)]  # more than a block
    small = [(i, s, None, None, t) for s, n in (("a", 1), ("é", 16), ("a2", 17), ("", 257)) for i, t in enumerate(["Ä B"] * n)]
    odd = [(None, None, None, None, None), (None, None, None, None, None), (5, None, "de", 3, "Abc"), (5, None, "de", 3, "Abc"), (5, None, "de", 3, "")]
    many = [(i, f"source {i}", "en", 1, "X" * (i % 3)) for i in range(300)]
    check(spark, large + small + odd + many)


def test_one_row_is_its_own_root(spark):
    check(spark, [(3, "a", "en", 1, "x")])


def test_empty_manifest(spark):
    assert checked_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_further_columns_stay(spark):
    leaves = spark.range(40).select("id", (F.col("id") % 2).alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(1).alias("path"))
    found = with_proofs(leaves, "part", "id")
    assert found.columns == ["id", "part", "leaf", "path", "subroot", "root", "proof"]
    assert found.select("root").distinct().count() == 1 and found.count() == 40
