"""Removal of passages that repeat an earlier document, by relative Lempel-Ziv parsing.

The reference is the corpus itself, cut into blocks where its content says so:
consecutive ``WINDOW``-word windows that have the same smallest ``GRAM``-word
hash, the anchor, form a block. Every block is indexed under the hash of its
words, with the first document that holds it.

A document is parsed from left to right into factors. A factor copies words of
one earlier document and goes on, block after block, as long as that document
does. Where a factor ends inside a block, the block's anchor occurs with other
words around it elsewhere; those blocks are compared window by window, so that
a factor reaches its exact end. Factors so found cover exactly the windows that
occur in an earlier document.

Blocks and windows meet their holders in Spark joins and sums, so a passage may
occur in any share of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrow import gather, lists, mix, releasing, row_blocks
from cartwheel.llm.text import word_hashes, words
from cartwheel.sources.storage import fresh_location

WINDOW, GRAM = 50, 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
BLOCK_WORDS = 1 << 20


class Passages:
    """Hashes of any passage of a run of words, each from two sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = lambda base: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)
        self.back = powers(_INVERSE)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values.view(np.uint64) * powers(_FACTOR)[:n], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        raw = (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]
        return mix(raw + np.uint64(1) * np.asarray(lengths).astype(np.uint64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def blocks(values: np.ndarray, bounds: np.ndarray) -> tuple[Passages, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of the documents in ``values``: first window, number of windows, anchor and content hash."""
    passages, n = Passages(values), len(values)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return passages, none, none, none.view(np.uint64), none.view(np.uint64)
    lowest = _sliding_min(passages.hashes(np.arange(n - GRAM + 1), GRAM), WINDOW - GRAM + 1)
    end = np.repeat(bounds[1:], np.diff(bounds))[:len(lowest)]
    inside = np.arange(len(lowest)) + WINDOW <= end
    # Documents are kept apart by the windows that would cross from one to the next.
    edge = np.flatnonzero(np.diff(np.where(inside, lowest, 0)) | (np.diff(inside.astype(np.int8)) != 0)) + 1
    first = np.concatenate([[0], edge])
    count = np.diff(np.concatenate([first, [len(lowest)]]))
    first, count = first[inside[first]], count[inside[first]]
    return passages, first, count, lowest[first], passages.hashes(first, count + WINDOW - 1)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    values, bounds = lists(batch.column("words"))
    for a, b in row_blocks(np.diff(bounds), BLOCK_WORDS):
        yield a, values[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, text = (batch.column(c).to_numpy() for c in ("doc", "text_hash"))
        for a, values, bounds in _parts(batch):
            _, first, count, anchor, content = blocks(values, bounds)
            row = np.searchsorted(bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (doc[a + row], text[a + row], first - bounds[row], count, anchor.view(np.int64),
                                 content.view(np.int64)))], ["doc", "text_hash", "start", "windows", "anchor", "content"])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows in the blocks that a document was asked for."""
    for batch in batches:
        doc, text = (batch.column(c).to_numpy() for c in ("doc", "text_hash"))
        asked, ask = lists(batch.column("asked"))
        for a, values, bounds in _parts(batch):
            passages, first, count, _, content = blocks(values, bounds)
            wanted = np.isin(content.view(np.int64), asked[ask[a]:ask[a + len(bounds) - 1]])
            at = gather(first[wanted], count[wanted])
            row = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (doc[a + row], text[a + row], at - bounds[row],
                                 passages.hashes(at, WINDOW).view(np.int64)))], ["doc", "text_hash", "start", "window"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc`` orders documents, null ids last; with ``text_hash`` it tells apart rows that repeat an id."""
    return docs.select("*", F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("doc"),
                       F.xxhash64("text").alias("text_hash"))


def _stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written and read back: Spark knows its size and can split its hot keys in a join."""
    location = fresh_location(table.sparkSession, label)
    table.write.parquet(location)
    return table.sparkSession.read.parquet(location)


def factorise(row: np.ndarray, start: np.ndarray, end: np.ndarray, source: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Factors of each row, from the pieces ``start`` to ``end`` that ``source`` holds from its word ``at`` on.

    Returns row, start, end, source and position there, one column per factor. Of pieces that start together the
    longest counts. The next piece that reaches further continues the factor if the source goes on in the same
    way, and otherwise begins a factor of its own where the last one ended.
    """
    order = np.lexsort((-end, start, row))
    row, start, end, source, at = (x[order] for x in (row, start, end, source, at))
    if not len(row):
        return np.zeros((5, 0), np.int64)
    # Rows are laid out one after the other, so that one running maximum tells how far each is parsed.
    base = row * (int(end.max()) + 1)
    reached = np.concatenate([[-1], np.maximum.accumulate(base + end)[:-1]])
    further = base + end > reached
    row, start, end, source, at, reached = (x[further] for x in (row, start, end, source, at, reached - base))
    goes_on = np.concatenate([[False], (np.diff(row) == 0) & (np.diff(source) == 0) & (np.diff(at - start) == 0)])
    first = np.flatnonzero(~(goes_on & (start <= reached)))
    last = np.concatenate([first[1:], [len(row)]]) - 1
    begin = np.maximum(start, reached)[first]
    return np.stack([row[first], begin, end[last], source[first], at[first] + begin - start[first]])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column("pieces")
        bounds = pieces.offsets.to_numpy()
        fields = [x.to_numpy() for x in pieces.flatten().flatten()]
        found = factorise(np.repeat(np.arange(len(batch)), np.diff(bounds)), *fields)
        factors = pa.StructArray.from_arrays([pa.array(x) for x in found[1:]], ["start", "end", "source", "at"])
        offsets = np.searchsorted(found[0], np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text_hash"), pa.ListArray.from_arrays(pa.array(offsets), factors)],
            ["doc", "text_hash", "factors"])


def duplicate_factors(docs: DataFrame) -> DataFrame:
    """``doc``, ``text_hash`` and ``factors`` of each document that repeats an earlier one, in order.

    A factor says that the words from ``start`` up to ``end`` stand in document ``source`` from word ``at`` on.
    """
    keyed = _keyed(docs.select("doc_id", "text")).drop("doc_id")
    hashed = lambda rows: rows.withColumn("words", word_hashes(F.col("text"))).drop("text")
    parsed = _stored(hashed(keyed).mapInArrow(
        releasing(_index), "doc long, text_hash long, start long, windows long, anchor long, content long"), "blocks")

    # Most anchors occur in one document alone, and their blocks share no window with another.
    shared = _stored(parsed.groupBy("anchor").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where(
        "lo < hi").select("anchor"), "shared-anchors")
    known = _stored(parsed.join(shared, "anchor"), "shared-blocks")
    held = _stored(known.groupBy("content").agg(
        F.min(F.struct("doc", "start")).alias("held"), F.max("doc").alias("last"), F.min("anchor").alias("anchor")).select(
        "content", "anchor", "last", F.col("held.doc").alias("source"), F.col("held.start").alias("at")), "reference-blocks")
    full = known.join(held.where("source < last").select("content", "source", "at"), "content").where("source < doc").select(
        "doc", "text_hash", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"), "source", "at")

    # An anchor with several contents may share windows between them. The first holder of a
    # content stands for all its holders.
    several = _stored(held.groupBy("anchor").agg(F.min("content").alias("lo"), F.max("content").alias("hi")).where(
        "lo <> hi").select("anchor"), "open-anchors")
    asked = held.join(several, "anchor").groupBy(F.col("source").alias("doc")).agg(F.collect_list("content").alias("asked"))
    # Texts are shuffled and then hashed: they compress, and hashes do not.
    windows = _stored(hashed(keyed.join(asked, "doc")).mapInArrow(
        releasing(_open_windows), "doc long, text_hash long, start long, window long"), "open-windows")
    earliest = _stored(windows.groupBy("window").agg(
        F.min(F.struct("doc", "start")).alias("held"), F.max("doc").alias("last")).where("held.doc < last").select(
        "window", F.col("held.doc").alias("source"), F.col("held.start").alias("at")), "reference-windows")
    part = windows.join(earliest, "window").where("source < doc").select(
        "doc", "text_hash", "start", (F.col("start") + WINDOW).alias("end"), "source", "at")

    # Rows that repeat both id and text bring the same pieces.
    pieces = full.unionByName(part).groupBy("doc", "text_hash").agg(
        F.collect_list(F.struct("start", "end", "source", "at")).alias("pieces"))
    return pieces.mapInArrow(_parse, "doc long, text_hash long, "
                             "factors array<struct<start: long, end: long, source: long, at: long>>")


def _without(tokens: Column, spans: Column) -> Column:
    """The words between ``spans``, which are in order and apart."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(tokens).cast("long")))
    between = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.flatten(F.transform(between, lambda g: F.slice(
        tokens, (g["a"] + 1).cast("int"), (g["b"] - g["a"]).cast("int"))))


def _edited(docs: DataFrame) -> DataFrame:
    """``row``, the whole row of ``docs``, with its new ``text``, and ``n_words`` and ``n_removed``."""
    rows = _keyed(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "text"))
    found = rows.drop("doc_id", "text").join(duplicate_factors(docs), ["doc", "text_hash"], "left").withColumns(
        {"text": F.col("row.text"), "words": words(F.col("row.text"))})
    removed = F.coalesce(F.aggregate("factors", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]),
                         F.lit(0).cast("long"))
    text = F.when(F.col("factors").isNull(), F.col("text")).otherwise(
        F.array_join(_without(F.col("words"), F.col("factors")), " "))
    return found.select("row", text.alias("text"), F.size("words").cast("long").alias("n_words"),
                        removed.alias("n_removed"))


def remove_repeats(docs: DataFrame, length: str | None = None) -> DataFrame:
    """``docs`` without the words that a window of an earlier document covers.

    Every column stays, whatever its name; ``length`` names one that holds the
    text's number of characters and follows it. An edited
    text has its kept words joined by one space; others, null texts included,
    stay as they are. Only a document with a smaller ``doc_id`` counts as
    earlier, so repeated rows keep their words alike; null ids come last.
    """
    new = {"text": F.col("text")}
    if length:
        size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row")[length])
        new[length] = size.cast(docs.schema[length].dataType)
    return _edited(docs).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the SHA-256 of the kept words joined by one space."""
    return _edited(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))
