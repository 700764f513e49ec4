"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised with a codebook of their own, so two
codebooks of k centroids divide the space into k x k cells. A query visits
cells in order of the summed distance of their two centroids, drawn from a
heap, until they hold enough vectors, and those are ranked by exact distance.

Equal vectors share one entry that lists their smallest ids, which is all that
a top list can show. Cells are dealt to parts whose entries are stored in
blocks of bounded size, and queries meet them block by block, so a cell may
hold any share of the data.

How many vectors a query has to rank depends on the data. Directions spread
evenly in 64 dimensions, the worst case, need about a third of all vectors for
nine in ten true neighbours; clustered data need far fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.storage import shared_dir

BLOCK = 4096


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(points: np.ndarray, k: int, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """``k`` centroids (fewer if there are fewer distinct points) by Lloyd's method."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``enough`` entries.

    ``sizes[i, j]`` is the number of entries; a cell's number is ``i * width + j``.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        n = int(sizes[a[i], b[j]])
        if n:
            cells.append(int(a[i]) * sizes.shape[1] + int(b[j]))
            found += n
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def _merge_equal(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector with its ``keep`` smallest ids."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = batch["v"].map(lambda v: (np.asarray(v, np.float32) + 0).tobytes())
            batch = batch.assign(key=key).drop_duplicates(["key", "vec_id"]).sort_values("vec_id")
            groups = batch.groupby("key", sort=False)
            yield pd.DataFrame({"v": groups["v"].first(), "ids": groups["vec_id"].apply(lambda s: s.tolist()[:keep])})

    few = vectors.mapInPandas(combine, "v array<float>, ids array<long>")
    return few.groupBy("v").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, keep).alias("ids"))


def nearest(vectors: DataFrame, queries: Column, top: int = 10, share: float = 0.4, candidates: int = 4000, sample: int = 20_000,
            max_centroids: int = 128) -> DataFrame:
    """The ``top`` nearest other vectors of every row of ``vectors`` that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id. Vectors that are null, zero, hold a
    null or non-finite component, or lack the most frequent length (the smaller of
    equally frequent ones) take no part, nor do null ids. Rows that repeat an id and its vector count once, and a query
    never finds its own id. Per query, at least ``candidates`` distinct vectors
    and ``share`` of them all are ranked; the codebooks are fitted on at most ``sample`` vectors.
    """
    shared_dir(vectors.sparkSession)
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("v"), queries.alias("asks"))
    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    usable = usable.where(F.size("v") == length)
    entries = _merge_equal(usable.select("vec_id", "v"), top + 1).checkpoint()
    n = entries.count()
    if n == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    chosen = entries.select("v").orderBy(F.xxhash64("v")).limit(sample).toPandas()["v"]
    points, half = np.stack(chosen.to_list()).astype(float), max(length // 2, 1)
    k = int(min(max_centroids, max(1, round(n**0.5))))
    books = codebook(points[:, :half], k), codebook(points[:, half:], k)

    def distances(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        x = np.stack(values.to_list()).astype(float)
        return _squared(x[:, :half], books[0]), _squared(x[:, half:], books[1])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = distances(batch["v"])
                yield batch.assign(cell=a.argmin(1) * len(books[1]) + b.argmin(1))

    placed = entries.mapInPandas(place, "v array<float>, ids array<long>, cell long").checkpoint()
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most one row per cell
        sizes.flat[row["cell"]] = row["count"]

    parts, enough = n // BLOCK + 1, max(candidates, int(share * n))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for v, q, a, b in zip(batch["v"], batch["q"], *distances(batch["v"]) if len(batch) else ([], [])):
                cells = np.array(visit(a, b, sizes, enough))
                by_part = pd.Series(cells).groupby(cells % parts).apply(np.array)
                yield pd.DataFrame({"part": by_part.index, "q": q, "v": [v] * len(by_part), "cells": by_part.to_list()})

    asked = usable.where("asks").select(F.col("vec_id").alias("query_id"), "v").distinct()
    distinct = asked.groupBy("v").agg(F.min("query_id").alias("q"))
    # Rows of a part are spread over so many blocks that even its fullest cell leaves them small.
    spread = F.pmod(F.xxhash64("v"), F.lit(int(sizes.max()) // BLOCK + 1))
    blocked = lambda df, fields, name: df.groupBy("part", spread.alias("block")).agg(
        F.collect_list(F.struct(*fields)).alias(name)).drop("block")
    # Few queries take long to place, so the number of tasks is set here.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asks = distinct.repartition(tasks, "q").mapInPandas(probe, "part long, q long, v array<float>, cells array<long>")
    # Every query has a copy in each part that it visits. Spark takes these rows of arrays for small ones, and would
    # gather them all on the driver to broadcast them.
    meetings = blocked(asks, ["q", "v", "cells"], "queries").hint("merge").join(
        blocked(placed.withColumn("part", F.col("cell") % parts), ["v", "ids", "cell"], "entries"), "part")

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asks, block in zip(batch["queries"], batch["entries"]):
                points, cell = np.stack([e["v"] for e in block]).astype(float), np.array([e["cell"] for e in block])
                out = []
                for ask in asks:
                    near = np.flatnonzero(np.isin(cell, ask["cells"]))
                    gaps = np.sqrt(((points[near] - np.asarray(ask["v"], float)) ** 2).sum(axis=1))
                    limit = np.partition(gaps, top)[top] if len(gaps) > top + 1 else np.inf
                    found = sorted((gaps[i], int(x)) for i in np.flatnonzero(gaps <= limit) for x in block[near[i]]["ids"])
                    out += [(ask["q"], x, gap) for gap, x in found[:top + 1]]
                yield pd.DataFrame(out, columns=["q", "vec_id", "score"])

    best = meetings.mapInPandas(rank, "q long, vec_id long, score double").groupBy("q").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, top + 1).alias("found"))
    # Queries with equal vectors share a search and differ only in the id they leave out.
    result = asked.join(distinct, "v").join(best, "q").select("query_id", F.posexplode(F.slice(
        F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, top)).alias("i", "x"))
    return result.select("query_id", (F.col("i") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")
