"""Packing token sequences into as few bins as possible.

How well pieces can be packed depends on their lengths alone, so the whole
corpus is one instance of bin packing with as many kinds of pieces as a
sequence has tokens, and a count for each. Only these counts reach the driver.

The instance is first reduced by dominance. A set of a piece and at most two
others dominates all other sets with that piece if every other set's pieces can
be dealt to pieces of this one that are at least as long as those dealt to them
together. Some optimal packing then has this set in a bin, so the bin is fixed
and its pieces leave the instance. What is left is packed by best fit, the longest
pieces first.

Both steps work on counts, so a bin stands for all bins with the same contents.
Each piece finds its place from its number among the pieces of its length,
which tasks count for themselves, so nothing is sorted and a length may be as
common as it likes.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.arrow import releasing
from cartwheel.llm.byte_tokens import byte_encoder
from cartwheel.llm.tokens import slices
from cartwheel.sources.storage import fresh_location

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


class Bins(NamedTuple):
    """``number`` bins that hold the same pieces: ``contents`` lists a length and how many pieces have it."""

    contents: tuple[tuple[int, int], ...]
    number: int


def _dominant(counts: np.ndarray, length: int, size: int) -> tuple[int, ...] | None:
    """The set with a piece of ``length`` that dominates all others, if one of at most three pieces does."""
    others = counts.copy()
    others[length] -= 1
    room = size - length
    lengths = np.flatnonzero(others)
    least = np.repeat(lengths[:3], np.minimum(others[lengths[:3]], 3))[:3]
    if not len(least) or least[0] > room:
        return (length,)
    lengths = lengths[lengths <= room]
    longest = int(lengths[-1])
    if longest == room or len(least) < 2 or least[:2].sum() > room:
        return length, longest
    if len(least) == 3 and least.sum() <= room:
        return None
    # At most two more pieces fit. Each length's longest partner, which may have the same length if there are two.
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    at -= (at >= 0) & (lengths[at] == lengths) & (others[lengths] < 2)
    pairs = np.where(at >= 0, lengths + lengths[at], 0)
    if longest >= pairs.max():
        return length, longest
    partner = int(lengths[at[-1]]) if at[-1] >= 0 else 0
    # In any pair that fits, the shorter piece has at most half the room.
    if partner and partner >= lengths[lengths <= room // 2].max(initial=0):
        return length, longest, partner
    return None


def fix_dominant(counts: np.ndarray, size: int) -> list[Bins]:
    """Bins that some optimal packing has. Their pieces are taken out of ``counts`` (by length)."""
    bins, before = [], -1
    while before != len(bins):
        before = len(bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (found := _dominant(counts, length, size)):
                contents = tuple(sorted(Counter(found).items(), reverse=True))
                # The set dominates for as long as its pieces last.
                number = min(int(counts[n]) // times for n, times in contents)
                for n, times in contents:
                    counts[n] -= number * times
                bins.append(Bins(contents, number))
    return bins


def best_fit(counts: np.ndarray, size: int) -> list[Bins]:
    """Pack the pieces in ``counts``, the longest first, each into the fullest bin that has room for it."""
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, size) if by_room[r]), size)
            fill = room // length  # a bin stays the fullest until no more pieces fit
            contents, number = by_room[room].pop() if room < size else Bins((), -(-left // fill))
            full = min(number, left // fill)
            if full:
                by_room[room - fill * length].append(Bins((*contents, (length, fill)), full))
                left -= full * fill
            if number > full and left:  # fewer pieces than fill a bin
                by_room[room - left * length].append(Bins((*contents, (length, left)), 1))
                full, left = full + 1, 0
            if number > full:
                by_room[room].append(Bins(contents, number - full))
    return [bins for group in by_room.values() for bins in group]


class Places:
    """Where the pieces of each length go, by their number among the pieces of that length."""

    def __init__(self, packed: list[Bins]):
        rows, taken, sequence = [], Counter(), 0
        for contents, number in packed:
            offset = 0
            for length, times in contents:
                rows.append((length, taken[length], times, sequence, offset))
                taken[length] += number * times
                offset += length * times
            sequence += number
        rows.sort()
        self.length, self.first, self.times, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        self.sequences = sequence

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.length << 50 | self.first, length << 50 | number, side="right") - 1
        past = number - self.first[at]
        return self.sequence[at] + past // self.times[at], self.offset[at] + past % self.times[at] * length


def _cut(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The pieces of every document, each with its number among those of its length in its task."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, seen = TaskContext.get().partitionId(), byte_encoder(tokenizer), [0] * (size + 1)
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    start = 0
                    for piece, stop in enumerate(range((total - 1) % size + 1, total + 1, size)):
                        length = stop - start
                        rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), task, seen[length]))
                        seen[length] += 1
                        start = stop
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [c.split()[0] for c in PIECES.split(", ")])

    location = fresh_location(docs.sparkSession, "pieces")
    docs.select("doc_id", "text").mapInArrow(releasing(cut), PIECES).write.parquet(location)
    return docs.sparkSession.read.parquet(location)


def pack_best_fit(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Pack the whole ``text`` of every row of ``docs`` into sequences of at most ``size`` tokens; one row per piece.

    A document is its text's ids and ``end_id``; a null text has ``end_id``
    alone. Only documents longer than ``size`` are cut, and all their pieces but
    the first are full. Rows that repeat an id are packed one by one. Other columns
    are ignored.
    """
    pieces = _cut(docs, tokenizer, end_id, size)
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most a row per length
        counts[row.length] = row.n
    fixed = fix_dominant(counts, size)
    places = docs.sparkSession.sparkContext.broadcast(Places(fixed + best_fit(counts, size)))

    # One row per task and length, so this window has a row per task at most.
    upto = Window.partitionBy("length").orderBy("task")
    earlier = by_task.select("task", "length", (F.sum("n").over(upto) - F.col("n")).alias("earlier"))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy() + batch.column("earlier").to_numpy()
            placed = places.value.find(batch.column("length").to_numpy(), number)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, placed)],
                                             [*names, "sequence_id", "offset"])

    return pieces.join(earlier, ["task", "length"]).mapInArrow(put, PLACED)
