"""Packing documents into full-length training sequences.

Documents become token ids with an end id; longer ones are cut into pieces of the sequence
length. Each task packs its share of the pieces: best fit gives a first packing, then a local
search moves and exchanges pieces between underfull sequences. Every step makes the sum of
squared fills larger, which drives the emptiest sequences to nothing.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.encoding import encoder
from runnel.session import ensure_workers_import

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every whole text's token ids.

    A null text counts as empty and gives one piece with the end id alone. ``start`` counts the
    document's ids before the piece; ``ids_crc32`` is the unsigned checksum of the piece's ids
    as little-endian 32-bit numbers.
    """
    ensure_workers_import(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.frombuffer(encode.encode(text or "") + end, encode.dtype).astype("<u4")
                for n, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((doc_id, n, start, len(part), zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = [c.split()[0] for c in PIECE.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


class Room:
    """Sequences by their free room: finds the smallest room that is large enough."""

    def __init__(self) -> None:
        self.at: dict[int, set[int]] = defaultdict(set)
        self.sizes = 0  # bit r is set if a sequence has room r

    def add(self, sequence: int, room: int) -> None:
        self.at[room].add(sequence)
        self.sizes |= 1 << room

    def remove(self, sequence: int, room: int) -> None:
        self.at[room].discard(sequence)
        if not self.at[room]:
            self.sizes &= ~(1 << room)

    def least(self, needed: int) -> int | None:
        """The smallest room of ``needed`` or more."""
        larger = self.sizes >> needed
        return needed + (larger & -larger).bit_length() - 1 if larger else None

    def emptiest(self) -> int | None:
        """A sequence of the greatest room."""
        return min(self.at[self.sizes.bit_length() - 1]) if self.sizes else None


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences of item numbers: each item, longest first, goes where least room is left."""
    room, packed = Room(), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        free = room.least(lengths[item])
        if free is None:
            free, target = capacity, len(packed)
            packed.append([])
        else:
            target = min(room.at[free])
            room.remove(target, free)
        packed[target].append(item)
        room.add(target, free - lengths[item])
    return packed


def best_step(lengths: list[int], giver: list[int], taker: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """The pieces to pass to ``taker`` and back that fill most of its room.

    One or two pieces go for one that is shorter in all, or one goes for none.
    """
    alike: dict[int, list[int]] = defaultdict(list)
    for i in giver:
        alike[lengths[i]].append(i)
    given, back = [i for same in alike.values() for i in same[:2]], {lengths[i]: i for i in taker}
    best, step = 0, None
    for group in [[i] for i in given] + [[*pair] for pair in combinations(given, 2)]:
        size = sum(lengths[i] for i in group)
        for returned in [[], *([i] for i in back.values())]:
            gain = size - sum(lengths[i] for i in returned)
            if best < gain <= room:
                best, step = gain, (group, returned)
    return step


def exchange(lengths: list[int], packed: list[list[int]], capacity: int) -> list[list[int]]:
    """Improve a packing by moves and exchanges between underfull sequences.

    Underfull sequences, the fullest first, take from whichever is the emptiest then. Each step makes
    the sum of squared fills larger; it ends when none can take anything more from the emptiest.
    """
    packed = [list(items) for items in packed]
    free = [capacity - sum(lengths[i] for i in items) for items in packed]
    room, moved = Room(), True
    for n, left in enumerate(free):
        if left:
            room.add(n, left)
    while moved:
        moved = False
        for taker in sorted((n for left in room.at.values() for n in left), key=lambda n: (free[n], n)):
            giver = room.emptiest()
            if not free[taker] or not packed[taker] or giver in (taker, None):
                continue
            step = best_step(lengths, packed[giver], packed[taker], free[taker])
            if not step:
                continue
            moved, gain = True, sum(lengths[i] for i in step[0]) - sum(lengths[i] for i in step[1])
            packed[giver] = [i for i in packed[giver] if i not in step[0]] + step[1]
            packed[taker] = [i for i in packed[taker] if i not in step[1]] + step[0]
            for n, change in ((giver, gain), (taker, -gain)):
                room.remove(n, free[n])
                free[n] += change
                if free[n] and packed[n]:
                    room.add(n, free[n])
    return [items for items in packed if items]


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0, at_once: int = 50_000) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place in it.

    Sequences hold at most ``length`` ids without gaps. Pieces are dealt to tasks by a hash and
    packed ``at_once`` at a time; sequences left underfull are packed again with the next ones,
    so that each task ends with few of them. An empty table gives no rows.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        waiting = pa.table({})
        for batch in chain(batches, [None]):
            last = batch is None
            if not last:
                waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])][not len(waiting) :])
            if not len(waiting) or not last and len(waiting) < at_once:
                continue
            sizes = waiting["length"].to_pylist()
            packed = exchange(sizes, best_fit(sizes, length), length)
            fills = [sum(sizes[i] for i in items) for items in packed]
            done, held = [], 0
            for n in sorted(range(len(packed)), key=lambda n: (fills[n], n)):  # the emptiest wait for more pieces
                held += len(packed[n])
                if last or fills[n] == length or held > at_once // 2:
                    done.append(packed[n])
            order = [i for items in done for i in items]
            ids = np.repeat(np.arange(next_id, next_id + len(done)), [len(p) for p in done])
            offsets = [place for p in done for place in accumulate((sizes[i] for i in p[:-1]), initial=0)]
            next_id += len(done)
            out = waiting.take(order).append_column("sequence_id", [ids]).append_column("offset", [pa.array(offsets, pa.int64())])
            yield from out.combine_chunks().to_batches()
            rest = np.ones(len(waiting), bool)
            rest[order] = False
            waiting = waiting.filter(rest)

    dealt = pieces(docs, vocabulary, length, end_id).repartition(F.xxhash64("doc_id", "piece"))
    in_order = dealt.sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids_crc32")
    return in_order.mapInArrow(sequences, f"{PIECE}, sequence_id bigint, offset bigint")
