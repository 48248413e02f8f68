"""Fingerprints that stay alike under edits, by a randomised edit embedding.

A walk reads a text one character at a time and stays on each for a random while that depends
on the character and on the time, by dice that all texts share. Where two texts differ by an
insertion, their walks soon fall into step again, so edit distance becomes Hamming distance
between the characters they stand on at equal times. Sampling a few times of each walk, more
thinly as it gets longer, gives a short fingerprint; equal bands of samples propose pairs and
whole fingerprints verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.components import components
from runnel.llm.near_duplicates import connect, links_within
from runnel.session import ensure_workers_import, shared_root

PERIOD = 4096  # times after which the dice repeat
KINDS = 32  # characters are told apart by a hash to so many kinds
SAMPLES = 16  # for each doubling of the walk's length
MOST_DOUBLINGS = 32
NOTHING = "."


def _dice() -> list[list]:
    """State t gives, for each kind of character, the state in which the walk leaves it.

    From each time on, a coin decides whether to go on after it. States end with their time.
    """
    coins = np.random.default_rng(3).integers(0, 2, (PERIOD, KINDS))
    leave = np.zeros((PERIOD, KINDS), int)
    following = np.full(KINDS, -1)
    for t in range(2 * PERIOD - 1, -1, -1):
        following = np.where(coins[t % PERIOD], (t + 1) % PERIOD, following)
        leave[t % PERIOD] = following
    states: list[list] = [[] for _ in range(PERIOD)]
    for t, state in enumerate(states):
        state.extend(states[u] for u in leave[t])
        state.append(t)
    return states


def _times() -> np.ndarray:
    """The sampled times, SAMPLES in each of the ranges 0-31, 32-63, 64-127, ..."""
    dice = np.random.default_rng(5)
    ranges = [(0, 32)] + [(32 << k, 64 << k) for k in range(MOST_DOUBLINGS - 1)]
    return np.concatenate([np.sort(dice.choice(32, SAMPLES, False) if b <= 64 else dice.integers(a, b, SAMPLES)) + (a if b == 64 else 0) for a, b in ranges])


STATES, TIMES = _dice(), _times()


def fingerprint(text: str | None) -> str:
    """One hexadecimal digit for each sampled time up to the end of the text's walk.

    The digit is a hash of the character that the walk stands on. The last range is filled up
    with dots. A null or empty text has an empty fingerprint; equal texts have equal ones.
    """
    if not text:
        return ""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = (points * np.uint32(0x9E3779B1)) >> np.uint32(23)
    kinds = (hashes % KINDS).astype(np.uint8).tobytes()
    left = np.fromiter(map(itemgetter(KINDS), accumulate(kinds, getitem, initial=STATES[0])), np.int64, len(points) + 1)
    left[1:] += PERIOD * np.cumsum(left[1:] <= left[:-1])
    reached = int(np.searchsorted(TIMES, left[-1]))
    digits = hashes[np.searchsorted(left, TIMES[:reached], side="right") - 1] >> np.uint32(5)
    return "".join("0123456789abcdef"[d] for d in digits).ljust(-(-reached // SAMPLES) * SAMPLES, NOTHING)


def likeness(a: str, b: str) -> float:
    """The estimated share of equal places in two walks, 0 to 1.

    Each range of samples counts by its length. Two empty texts are alike.
    """
    if a == b:
        return 1.0
    n = max(len(a), len(b))
    x, y = (np.frombuffer(s.ljust(n, " ").encode(), np.uint8).reshape(-1, SAMPLES) for s in (a, b))
    used = (x > 46) | (y > 46)  # digits come after the dot
    widths = np.array([32, *(32 << k for k in range(len(x) - 1))])
    return float((((x == y) & used).sum(axis=1) @ widths) / (used.sum(axis=1) @ widths))


def with_successors(docs: DataFrame) -> DataFrame:
    """``part, after, doc_id, text``: the documents by descending id, dealt so that each meets the next.

    Parts are ranges of ids. Each also holds, with ``after`` set, the first document of the part
    below it; the lowest part, where null ids are, has the first document of all.
    """
    n = 4 * max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = np.unique(docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 10_000)).first()[0] or [])

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), len(cuts) + 1, len(cuts) - np.searchsorted(cuts, ids.fillna(0))), dtype="int32")

    rows = docs.select("doc_id", "text", part_of("doc_id").alias("part"))
    firsts = rows.groupBy("part").agg(F.max("doc_id").alias("first")).orderBy("part").collect()  # one row for each part
    above = {row["part"]: firsts[k - 1]["part"] for k, row in enumerate(firsts)}
    leads = [row["first"] for row in firsts if row["first"] is not None]
    lead = F.col("doc_id").isin(leads) if firsts and firsts[-1]["first"] is not None else F.col("doc_id").isin(leads) | F.col("doc_id").isNull()
    part_above = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])[F.col("part")] if above else F.col("part")
    borrowed = rows.where(lead).select("doc_id", "text", part_above.alias("part"), F.lit(True).alias("after"))
    return rows.withColumn("after", F.lit(False)).unionByName(borrowed).select("part", "after", "doc_id", "text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text, of an edited version, and how alike they are.

    The edited version ends, for its last third, in the beginning of the next document by
    descending id; the last document takes that of the first. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. A null text counts
    as empty. Rows with equal ids follow each other in order of their texts; a table of one row
    has itself as the next.
    """
    ensure_workers_import(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document that waits for its successor
        for batch in batches:
            out = []
            for after, doc_id, text in zip(*(batch[c].to_pylist() for c in ("after", "doc_id", "text")), strict=True):
                text = text or ""
                own = fingerprint(text)
                if last:
                    before_id, before, print_before = last
                    third = len(before) // 3
                    edited = before[: len(before) - third] + text[:third]
                    new = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((before_id, len(before), digest, print_before, new, likeness(print_before, new), likeness(print_before, own)))
                last = None if after else (doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    kinds = ["bigint", "bigint", "string", "string", "string", "double", "double"]
    rows = with_successors(docs.select("doc_id", "text")).repartition("part")
    rows = rows.sortWithinPartitions("part", "after", F.desc_nulls_last("doc_id"), "text")
    return rows.mapInArrow(compare, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def similar_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, group_id`` for every document; a group's id is its smallest ``doc_id``.

    Texts whose fingerprints are alike by ``least`` share a group. Bands of four samples, from
    the last three ranges that a walk fills, propose pairs: two texts that are just alike enough
    share at least one band in 98 of 100 cases. Whole fingerprints verify them, until a band's
    texts are connected. Equal fingerprints are one text throughout. Texts without a filled
    range (under about 16 characters) only join their copies; null ids stay null.
    """
    ensure_workers_import(docs.sparkSession)
    shared_root(docs.sparkSession)
    printed = docs.select("doc_id", F.pandas_udf(lambda texts: texts.map(fingerprint), "string")("text").alias("print")).checkpoint()
    texts = printed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"))
    filled = (F.length("print") / SAMPLES).cast("int") - F.contains("print", F.lit(NOTHING)).cast("int")
    starts = F.sequence(F.greatest(filled - 3, F.lit(0)) * SAMPLES, filled * SAMPLES - 4, F.lit(4))
    bands = F.transform(starts, lambda at: F.xxhash64(at, F.substring("print", at + 1, F.lit(4))))

    def alike(prints: list[str]) -> list[tuple[int, int]]:
        return connect(np.zeros((len(prints), 1)), 0, lambda i, j: likeness(prints[i], prints[j]) >= least)

    banded = texts.withColumn("filled", filled).where("filled > 0").select("id", "print", F.explode(bands).alias("band"))
    groups = components(links_within(banded, "band", "print", alike))
    found = texts.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("group_id"))
    return printed.join(found, "print", "left").select("doc_id", "group_id")
