"""Ranked lexical search for many items at once, with shared partial scores.

Items often share terms. Before any document is scored, the sets of terms that
several items share are mined: the pair of terms, or of sets found before, that
most items still hold together becomes a set of its own, until no two items
share a pair. What a shared set adds to a document's score is then computed
once, and every item's score is summed from the sets and terms that are left
for it. Sets are built from sets, so the plan is a directed acyclic graph.

Texts are read once per block of items into postings of the items' terms alone.
Scores are computed for blocks of documents where the postings lie, and every
task passes on only the best documents of each item.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.arrow import list_column, lists, releasing, row_blocks
from cartwheel.llm.tokens import slices, text_array
from cartwheel.sources.storage import fresh_location

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, so bytes tell them apart.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SATURATION, LENGTH_PERCENT = 12, 25
NO_ID = 2**63 - 1
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]  # item, doc_id and score of each
HITS = "item int, doc_id bigint, score bigint"


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, one after the other, and each text's number of them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    folded = memoryview(data or b"")[at[0]:at[-1]].tobytes().translate(_FOLD) if len(texts) else b""
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((at - at[0]).tobytes()), pa.py_buffer(folded))
    split = pc.ascii_split_whitespace(plain)
    words, bounds = split.flatten(), split.offsets.to_numpy()
    real = pc.not_equal(words, "")
    upto = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), np.diff(upto[bounds - bounds[0]])


@dataclass(frozen=True)
class Plan:
    """How to score the items: first the single terms, then each shared set, then every item.

    ``terms`` are (term, how often an item repeats it); ``sets`` are pairs of
    earlier nodes; ``items`` lists each item's nodes. Nodes are numbered in that order.
    """

    terms: list[tuple[int, int]]
    sets: list[tuple[int, int]]
    items: list[list[int]]


def share_terms(items: list[Counter]) -> Plan:
    """Mine the sets of terms that items share. ``items`` count their terms."""
    terms = sorted({pair for item in items for pair in item.items()})
    number = {pair: i for i, pair in enumerate(terms)}
    left = [{number[pair] for pair in item.items()} for item in items]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i, nodes in enumerate(left):
        for pair in combinations(sorted(nodes), 2):
            holders[pair].add(i)
    queue = [(-len(found), pair) for pair, found in holders.items() if len(found) > 1]
    heapq.heapify(queue)
    sets: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        found = holders[pair]
        if len(found) != -count:  # fewer items hold the pair since it was queued
            if len(found) > 1:
                heapq.heappush(queue, (-len(found), pair))
            continue
        new = len(terms) + len(sets)
        sets.append(pair)
        partners = set()
        for i in list(found):
            left[i] -= set(pair)
            for other in left[i]:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(i)
                holders[other, new].add(i)
                partners.add(other)
            left[i].add(new)
        found.clear()
        for other in partners:
            if len(holders[other, new]) > 1:
                heapq.heappush(queue, (-len(holders[other, new]), (other, new)))
    return Plan(terms, sets, [sorted(nodes) for nodes in left])


def _postings(docs: DataFrame, vocabulary: pa.Array, location: str) -> DataFrame:
    """Per document its number of terms, and which of ``vocabulary`` it holds how often; stored."""
    words = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found, counts = text_terms(text_array(batch.column("text")))
                term = pc.fill_null(pc.index_in(found, value_set=words.value), -1).to_numpy()
                key = (np.repeat(np.arange(len(counts)), counts) * len(words.value) + term)[term >= 0]
                key, times = np.unique(key, return_counts=True)
                held = np.bincount(key // len(words.value), minlength=len(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts), list_column((key % len(words.value)).astype(np.int32), held),
                     list_column(times.astype(np.int32), held)], ["doc_id", "n", "terms", "times"])

    docs.select("doc_id", "text").mapInArrow(
        releasing(scan), "doc_id bigint, n bigint, terms array<int>, times array<int>").write.parquet(location)
    return docs.sparkSession.read.parquet(location)


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term. Every task counts its own before the counts are summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(lists(batch.column("terms"))[0], minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(range(n_terms), pa.int32()), pa.array(total)], ["term", "n"])

    held = np.zeros(n_terms, np.int64)
    for row in postings.select("terms").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    return held


def _best(found: list[Hits], top: int) -> Hits:
    """Each item's ``top`` hits, items in order: higher scores first, then smaller ids."""
    item, doc_id, score = map(np.concatenate, zip(*found))
    order = np.lexsort((doc_id, -score, item))
    ranked = item[order]
    keep = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]
    return item[keep], doc_id[keep], score[keep]


def _scored(postings: DataFrame, plan: Plan, weights: np.ndarray, n_docs: int, all_terms: int, top: int,
            block_cells: int = 2_000_000) -> DataFrame:
    """The best hits of every item in each task."""
    shared = postings.sparkSession.sparkContext.broadcast((plan, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        term, repeats = np.array(plan.terms, np.int64).T
        n_nodes = len(plan.terms) + len(plan.sets)
        hits: Hits = (np.zeros(0, np.int64),) * 3
        least = np.ones(len(plan.items), np.int64)  # below it, no document can be among an item's best
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            n = batch.column("n").to_numpy()
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // max(all_terms, 1)
            terms, bounds = lists(batch.column("terms"))
            times = lists(batch.column("times"))[0].astype(np.int64)
            for a, b in row_blocks(np.full(len(ids), n_nodes), block_cells):
                part = slice(bounds[a], bounds[b])
                doc = np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1]))
                single = np.zeros((len(weights), b - a), np.int64)
                single[terms[part], doc] = weights[terms[part]] * (
                    1_000_000_000 * times[part] // (1000 * times[part] + SATURATION * length[a:b][doc]))
                nodes = np.empty((n_nodes, b - a), np.int64)
                np.multiply(single[term], repeats[:, None], out=nodes[:len(term)])
                for at, (x, y) in enumerate(plan.sets, len(term)):
                    np.add(nodes[x], nodes[y], out=nodes[at])
                found = [hits]
                for i, own in enumerate(plan.items):
                    total = nodes[own].sum(axis=0)
                    near = np.flatnonzero(total >= least[i])
                    found.append((np.full(len(near), i), ids[a:b][near], total[near]))
                hits = _best(found, top)
                full = np.flatnonzero(np.bincount(hits[0], minlength=len(least)) == top)
                least[full] = hits[2][np.searchsorted(hits[0], full, side="right") - 1]
        ids = pa.array(hits[1], pa.int64(), mask=hits[1] == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(hits[0].astype(np.int32)), ids, pa.array(hits[2])],
                                         ["item", "doc_id", "score"])

    return postings.where("n > 0").mapInArrow(releasing(score), HITS)


def _search(items: list, docs: DataFrame, top: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for a block of items, in one pass over the texts."""
    spark = docs.sparkSession
    found, counts = text_terms(pa.array([i.text or "" for i in items], pa.large_string()))
    coded = found.dictionary_encode()
    ends = np.cumsum(counts)
    codes = coded.indices.to_numpy()
    plan = share_terms([Counter(codes[end - n:end].tolist()) for end, n in zip(ends, counts)])

    postings = _postings(docs, coded.dictionary, fresh_location(spark, "postings"))
    n_docs, all_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1)))
                        for n in _holders(postings, len(coded.dictionary))], np.int64)
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    names = spark.createDataFrame([(k, i.item_id) for k, i in enumerate(items)], "item int, item_id bigint")
    return _scored(postings, plan, weights, n_docs, all_terms, top).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 20, block_items: int = 500) -> DataFrame:
    """The ``top`` best documents for the text of every item, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Only ASCII capitals are folded. A document's
    score sums over the item's terms, repeats included, the term's weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times a saturating function of how
    often the document holds it, in whole numbers. Equal scores go to the smaller
    id, null ids last. Documents that share no term with an item are never
    listed, so null and empty texts give nothing on either side. Rows that repeat a document are ranked one by
    one; equal items count once.

    Items are taken in blocks of ``block_items``, one pass over the documents each.
    """
    wanted = items.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")
    blocks: Iterable = batched(wanted.toLocalIterator(), block_items)
    result = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in blocks:
        result = result.unionByName(_search(list(block), docs, top))
    return result
