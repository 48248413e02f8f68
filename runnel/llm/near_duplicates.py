"""Near-duplicate documents by a chosen-path similarity join.

Every document is a set of word shingles, with a row of minwise values standing for it. A tree
sends documents down paths of minwise values picked at random for each node: documents that
share much of their sets tend to go the same way, others part quickly. Nodes that are small
enough are compared exhaustively. Independent trees make it unlikely that a similar pair never
meets: two documents of Jaccard similarity s share a two-step node of one tree with probability
s * s, so ten trees miss a pair at 0.85 about once in 400,000 times.

The comparison of minwise values only proposes groups. Links are confirmed on the full shingle
sets, and only as many as connect a group, never all of its pairs. Documents with equal sets
are one document throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.components import components
from runnel.llm.shingles import minwise, mixed, shingle_set
from runnel.operators.joins import checked_broadcast
from runnel.session import ensure_workers_import, shared_root

VALUES = 64
MULTIPLIERS = np.random.default_rng(64).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents are proposed down to this much below the similarity asked for: estimates stray.
SLACK = 0.25
#: So many shingles weigh as much as one more document where a task compares whole sets.
HEAVY = 1_000


def weight(shingles: str = "n_shingles") -> Column:
    """How much documents take up in a task: their number, and more for long texts."""
    return F.count("*") + F.floor(F.sum(shingles) / HEAVY)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, values``: set size, 128-bit set hash, minwise values."""

    @F.pandas_udf("n_shingles bigint, set_a bigint, set_b bigint, values binary")
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, words)
            sums = [int(mixed(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)]
            rows.append((len(s), *sums, minwise(s, MULTIPLIERS).tobytes()))
        return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "values"])

    return docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*")


def connect(
    values: np.ndarray,
    least: float,
    confirm: Callable[[int, np.ndarray], np.ndarray] | None = None,
    known: np.ndarray | None = None,
) -> list[tuple[int, int]]:
    """Links that connect all rows which agree in ``least`` of their values, each to the first of its group.

    Every pair is considered unless its rows are connected already; rows with equal ``known``
    are from the start. ``confirm`` picks from the rows that may be linked with one those that are.
    Rows whose values are the most common go first, as the original of many copies is linked to
    most of them.
    """
    n = len(values)
    order = range(n)
    if n > 8:
        common = np.zeros(n)
        for column in values.T:
            _, which, counts = np.unique(column, return_inverse=True, return_counts=True)
            common += counts[which]
        order = np.argsort(-common, kind="stable")
    group, waiting = np.arange(n) if known is None else known.copy(), np.ones(n, bool)
    for i in order:
        waiting[i] = False
        others = np.flatnonzero(waiting & (group != group[i]))
        others = others[(values[others] == values[i]).mean(axis=1) >= least]
        if confirm and len(others):
            others = confirm(i, others)
        if len(others):
            group[np.isin(group, group[others])] = group[i]
    _, first, which = np.unique(group, return_index=True, return_inverse=True)
    return [(i, int(j)) for i, j in enumerate(first[which]) if i != j]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal keys in sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                if held and held[-1][key][0].as_py() != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def links_within(rows: DataFrame, key: str, column: str, link: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """Links ``a, b`` that ``link`` finds between the ``column`` values of each group's ids."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, key):
            ids = group["id"].to_pylist()
            found = [(ids[i], ids[j]) for i, j in link(group[column].to_pylist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

    return rows.select(key, "id", column).repartition(key).sortWithinPartitions(key, "id").mapInArrow(find, "a bigint, b bigint")


def value_at(place: Column | int, values: str = "values") -> Column:
    place = F.lit(place) if isinstance(place, int) else place
    return F.substring(values, place * 4 + 1, F.lit(4))


def agreement(a: str, b: str) -> Column:
    """The share of equal minwise values."""
    places = F.sequence(F.lit(0), F.lit(VALUES - 1))
    return F.size(F.filter(places, lambda k: value_at(k, a) == value_at(k, b))) / VALUES


def small_nodes(sets: DataFrame, trees: int, limit: int, similarity: float, levels: int = VALUES) -> DataFrame:
    """``node, id``: nodes of about ``limit`` documents at most in which similar pairs meet.

    Trees start with paths of two minwise values. Larger nodes branch on, by more values at once
    the larger they are. Many copies of one text would take the same path for ever, so a large node
    first gives up the documents that are similar to its first one: what is similar to them is not
    far from that first document either. They form nodes of their own, each with the first document.
    Which document is first, and which ones share a node with it, differs from node to node. Nodes
    that are still large after ``levels`` are cut into shares, each of which meets every other.
    """
    dice = np.random.default_rng(10)
    places = [dice.permutation(VALUES)[:2].tolist() for _ in range(trees)]
    first = F.array(*[F.xxhash64(F.lit(t), value_at(a), value_at(b)) for t, (a, b) in enumerate(places)])
    nodes, done = sets.select("id", F.explode(first).alias("node")), []
    zero = F.lit(0).cast("bigint")
    for depth in range(levels + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("node", "id")).alias("first")).where("n > 1")
        nodes = nodes.join(sizes, "node").withColumn("shares", F.ceil(F.col("n") / limit)).checkpoint()
        done.append(nodes.where("shares = 1").select("node", "id"))
        large = nodes.where("shares > 1")
        if large.isEmpty():
            break
        if depth == levels:
            own, other = F.pmod(F.xxhash64("id", "node"), F.col("shares") * 2), F.explode(F.sequence(zero, F.col("shares") * 2 - 1))
            met = large.select("node", "id", own.alias("own"), other.alias("other"))
            done.append(met.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id"))
            break
        centres = large.where("id = first").join(sets, "id").select("node", F.col("values").alias("centre"))
        compared = large.join(sets, "id").join(centres, "node").withColumn("near", agreement("values", "centre")).checkpoint()
        own = F.array(F.pmod(F.xxhash64("id", "node"), "shares"))
        share = F.when(F.col("id") == F.col("first"), F.sequence(zero, F.col("shares") - 1)).otherwise(own)
        around = compared.where(F.col("near") >= similarity - SLACK).select("node", "id", F.explode(share).alias("share"))
        done.append(around.select(F.xxhash64("node", "share", F.lit(depth)).alias("node"), "id"))
        steps = F.sequence(F.lit(0), F.ceil(F.log2("shares")).cast("int"))
        path = F.transform(steps, lambda k: value_at(F.pmod(F.xxhash64("node", k), F.lit(VALUES)).cast("int")))
        nodes = compared.where(F.col("near") < similarity).select("id", F.xxhash64("node", path).alias("node"))
    return reduce(DataFrame.union, done).repartition("node").checkpoint()


def across_shares(groups: DataFrame, joined: DataFrame, limit: int) -> DataFrame:
    """``id, key, known``: sets of about ``limit`` documents in which all that may still be linked meet.

    ``groups`` has ``id``, ``component`` and ``n_shingles`` of documents that may be linked, ``joined`` those
    of links found so far. The largest part of a group that is connected already needs no
    comparison within itself. The others are dealt into shares, and each share meets every
    share of the whole group, so no pair is left out. ``known`` tells the connected parts.
    """
    half = max(1, limit // 2)
    parts = groups.join(joined.withColumnRenamed("component", "known"), "id", "left")
    parts = parts.select("id", "component", "n_shingles", F.coalesce("known", "id").alias("known")).checkpoint()
    sizes = parts.groupBy("component", "known").agg(weight().alias("count")).groupBy("component")
    sizes = sizes.agg(F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("known", F.struct("count", "known")).alias("main"))
    sizes = sizes.where("n > most").select(
        "component", "main", F.ceil(F.col("n") / half).alias("shares"), F.ceil((F.col("n") - F.col("most")) / half).alias("rest_shares")
    )
    dealt = parts.join(F.broadcast(sizes), "component")  # one row for each group above the limit
    share, rest_share = (F.pmod(F.xxhash64("id", F.lit(k)), F.col(c)) for k, c in enumerate(("shares", "rest_shares")))
    zero = F.lit(0).cast("bigint")
    everyone = dealt.select("id", "component", "known", share.alias("x"), F.explode(F.sequence(zero, F.col("rest_shares") - 1)).alias("y"))
    rest = dealt.where("known <> main")
    rest = rest.select("id", "component", "known", F.explode(F.sequence(zero, F.col("shares") - 1)).alias("x"), rest_share.alias("y"))
    return everyone.union(rest).select("id", F.xxhash64("component", "x", "y").alias("key"), "known").distinct()


def near_duplicates(
    docs: DataFrame, words: int = 3, percent: int = 85, trees: int = 10, node_limit: int = 500, group_limit: int = 5000
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of shingles of ``words`` words share ``percent`` of
    their union or more. ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the documents with that id. Shingles ignore the case of A-Z; a text of fewer words is
    one shingle. Texts that are null or have no word are linked with nothing. Rows with the same
    id are one document. A row with a null id joins its copies but links nothing, and is kept if
    it has none.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    shared_root(spark)
    least = percent / 100 - SLACK
    signed = signatures(docs.select("doc_id", "text"), words).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    sets = signed.where("n_shingles > 0").join(
        classes.select("id", F.col("set_a").alias("a"), F.col("set_b").alias("b")),
        (F.col("doc_id") == F.col("id")) & (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")),
    ).select("id", "values", "n_shingles").dropDuplicates(["id"]).checkpoint()

    def proposed(values: list[bytes]) -> list[tuple[int, int]]:
        return connect(np.frombuffer(b"".join(values), np.uint32).reshape(-1, VALUES), least)

    def confirmed(rows: list[dict]) -> list[tuple[int, int]]:
        found = [shingle_set(r["text"], words) for r in rows]
        sizes = np.array([len(s) for s in found])
        numbers = np.split(np.unique(np.concatenate(found), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        marked = np.zeros(sizes.sum(), bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            if len(others):
                marked[numbers[i]] = True
                starts = np.cumsum(sizes[others]) - sizes[others]
                shared = np.add.reduceat(marked[np.concatenate([numbers[j] for j in others])], starts, dtype=np.int64)
                marked[numbers[i]] = False
                others = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
            return others

        known = np.unique([r["known"] for r in rows], return_inverse=True)[1]
        return connect(np.array([minwise(s, MULTIPLIERS) for s in found]), least, linked, known)

    def confirmed_links(keys: DataFrame) -> DataFrame:
        rows = docs.select(F.col("doc_id").alias("id"), "text").join(checked_broadcast(keys), "id")
        return links_within(rows.select("id", "key", F.struct("text", "known").alias("row")), "key", "row", confirmed)

    nodes = small_nodes(sets.select("id", "values"), trees, node_limit, percent / 100)
    groups = components(links_within(nodes.join(sets, "id"), "node", "values", proposed)).join(sets.select("id", "n_shingles"), "id").checkpoint()
    # A group too large for one task is confirmed node by node, then between what is left apart.
    large = groups.groupBy("component").agg(weight().alias("weight")).where(F.col("weight") > group_limit).select("component")
    large = groups.join(large, "component", "left_semi").checkpoint()
    by_node = nodes.join(large, "id", "left_semi").select("id", F.col("node").alias("key"))
    by_group = groups.join(large, "id", "left_anti").select("id", F.col("component").alias("key"))
    links = confirmed_links(by_group.union(by_node).withColumn("known", F.col("id")))
    if not large.isEmpty():
        links = links.checkpoint()
        links = links.union(confirmed_links(across_shares(large, components(links), group_limit)))
    joined = components(links)

    found = classes.join(joined, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (
        signed.join(found, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with one of each near-duplicate group left, the one with the smallest id.

    Rows repeated under one id are reduced to one. Rows without an id stay.
    """
    found = near_duplicates(docs, **options).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    found = found.where("doc_id is not null and (not kept or n > 1)").checkpoint()
    rest = docs.join(checked_broadcast(found.select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(checked_broadcast(found.where("kept").select("doc_id")), "doc_id", "left_semi")
    return rest.select(docs.columns).unionByName(repeated.dropDuplicates(["doc_id"]).select(docs.columns))
