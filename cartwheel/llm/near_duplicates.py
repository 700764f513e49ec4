"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct five-word shingles. Two small collections of
MinHash bands are computed per document, and every pair of a band from the one
and a band from the other keys a table: 2 x 10 bands of 3 hashes give 100 tables
of 6 hashes from 60 hash functions instead of 600. Documents that meet in a
table are candidates, and links are confirmed on the full shingle sets.

A table's bucket may hold any number of documents, so its pairs are never
listed. Its most typical member is compared with the others; what that joins
is one component, and only documents still outside it are compared with the
rest of the bucket. Documents whose own shingles, found in no other candidate,
already rule out the wanted similarity are left out before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrow import list_column, lists, mix, releasing, row_blocks
from cartwheel.llm.text import WORD, lower_ascii, word_hashes
from cartwheel.operators.mining import connected_components
from cartwheel.sources.storage import shared_dir

SHINGLE = 5
BANDS, ROWS = 10, 3
_ODD = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_WORDS = 1 << 20


def shingle_sets(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, one document after the other, and their numbers.

    ``words`` are word hashes. A document of fewer words than a shingle has its
    whole sequence as one; one without words has none.
    """
    words = words.view(np.uint64)
    n = max(len(words) - SHINGLE + 1, 0)
    full = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        full += words[k:k + n] * _ODD[k]
    full = mix(full)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(full[a:b - SHINGLE + 1]))
        elif b > a:
            short = (words[a:b] * _ODD[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), counts


def _per_set(values: np.ndarray, counts: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over each set; empty sets give 0."""
    out = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        out[some] = reduce.reduceat(values, (np.cumsum(counts) - counts)[some])
    return out


def _digest(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit numbers that identify each set."""
    return [_per_set(mix(values * _ODD[60 + k]), counts, np.add).view(np.int64) for k in range(2)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = lists(batch.column("words"))
        for a, b in row_blocks(np.diff(bounds), BLOCK_WORDS):
            values, counts = shingle_sets(words[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            bands = []
            for k in range(2 * BANDS):
                band = np.zeros(b - a, np.uint64)
                for r in range(ROWS):
                    lowest = _per_set(values * _ODD[k * ROWS + r], counts, np.minimum)
                    band = mix(band * np.uint64(31) + lowest)
                bands.append(band.view(np.int64))
            half = lambda part: list_column(np.stack(part, axis=1).ravel(), np.full(b - a, BANDS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(a, b - a) for c in ("doc_id", "text_hash")), pa.array(counts), *map(pa.array, _digest(values, counts)),
                 half(bands[:BANDS]), half(bands[BANDS:])],
                ["doc_id", "text_hash", "n", "set_a", "set_b", "left", "right"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = lists(batch.column("words"))
        for a, b in row_blocks(np.diff(bounds), BLOCK_WORDS):
            values, counts = shingle_sets(words[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, _digest(values, counts)), list_column(values.view(np.int64), counts)],
                ["set_a", "set_b", "shingles"])


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return shared * 100 >= (n + m - shared) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose full sets are similar enough."""
    side = lambda x: sets.select(F.col("row").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = pairs.join(side("a"), "a").withColumn("n", F.size("a_set")).join(side("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    return both.where(_similar(shared, F.col("n"), F.size("b_set"), percent)).select("a", "b")


def _links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between distinct shingle sets that hold every component together."""
    tables = classes.select("row", F.posexplode("left").alias("i", "x"), "right").select(
        "row", "i", "x", F.posexplode("right").alias("j", "y")).select(
        "row", F.xxhash64("i", "x", "j", "y").alias("key"))
    met = tables.groupBy("key").agg(F.min("row").alias("lo"), F.max("row").alias("hi")).where("lo <> hi")
    members = tables.join(met.select("key"), "key").checkpoint()

    # Shingle sets of the candidates alone, computed again from their texts.
    found = classes.join(members.select("row").distinct(), "row").select("row", "first_doc", "set_a", "set_b")
    texts = docs.select(F.struct("doc_id").alias("key"), "text").join(
        found.select(F.struct(F.col("first_doc").alias("doc_id")).alias("key")).distinct(), "key", "left_semi")
    shingles = texts.select(word_hashes(lower_ascii(F.col("text"))).alias("words")).mapInArrow(
        releasing(_sets), "set_a long, set_b long, shingles array<long>")
    sets = found.join(shingles, ["set_a", "set_b"]).select("row", "shingles").dropDuplicates(["row"]).checkpoint()

    # Shingles of one candidate alone cannot be shared, which bounds its similarity to any other.
    own = sets.select("row", F.explode("shingles").alias("s")).groupBy("s").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row")).where("n = 1").groupBy("row").agg(
        F.count(F.lit(1)).alias("own"))
    usable = sets.select("row", F.size("shingles").cast("long").alias("n")).join(own, "row", "left").select(
        "row", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("c")).where(F.col("c") * 100 >= F.col("n") * percent)
    members = members.join(usable, "row").checkpoint()
    possible = _similar(F.least("c", "c2"), F.col("n"), F.col("n2"), percent)

    typical = members.groupBy("key").agg(
        F.min(F.struct((1 - F.col("c") / F.col("n")).alias("own"), "row", "n", "c")).alias("t")).select(
        "key", F.col("t.row").alias("b"), F.col("t.n").alias("n2"), F.col("t.c").alias("c2"))
    star = members.join(typical, "key").where((F.col("row") != F.col("b")) & possible).select(
        F.col("row").alias("a"), "b").distinct()
    links = _verified(star, sets, percent).checkpoint()

    labels = connected_components(links, "a", "b")
    labelled = members.join(labels.withColumnRenamed("vertex", "row"), "row", "left").withColumn(
        "label", F.coalesce("component", "row")).drop("component").checkpoint()
    labelled = labelled.join(classes.select("row", "left", "right"), "row")
    centre = labelled.join(typical.select("key", F.col("b").alias("row")), ["key", "row"]).select(
        "key", F.col("row").alias("centre"), F.col("label").alias("main"))
    placed = labelled.join(centre, "key")
    outside = placed.where("label <> main").select("key", F.col("row").alias("a"), "n", "c", F.col("label").alias("la"),
                                                  F.col("left").alias("left_a"), F.col("right").alias("right_a"))
    rest = placed.where("row <> centre").select(
        "key", F.col("row").alias("b"), F.col("n").alias("n2"), F.col("c").alias("c2"), F.col("label").alias("lb"),
        (F.col("label") == F.col("main")).alias("inside"), F.col("left").alias("left_b"), F.col("right").alias("right_b"))
    # A pair may meet in many tables; the first bands that it shares name the one where it counts.
    first = lambda x: F.array_position(F.zip_with(f"{x}_a", f"{x}_b", lambda p, q: p == q), True).cast("int") - 1
    own_table = F.col("key") == F.xxhash64(
        first("left"), F.get("left_a", first("left")), first("right"), F.get("right_a", first("right")))
    late = outside.join(rest, "key").where(
        (F.col("la") != F.col("lb")) & (F.col("inside") | (F.col("a") < F.col("b"))) & possible & own_table).select(
        "a", "b").distinct()
    return links.unionByName(_verified(late, sets, percent))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n``, ``component`` and ``component_id`` of every row.

    Rows of one component are near copies of each other, whatever their ids; ``component_id`` is their smallest
    ``doc_id``. Rows without words have null components and their own ids.
    """
    shared_dir(docs.sparkSession)
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(lower_ascii(F.col("text"))).alias("words")).mapInArrow(
        releasing(_sign), "doc_id long, text_hash long, n long, set_a long, set_b long, left array<long>, right array<long>").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()

    groups = signed.where("n > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("smallest"))
    classes = groups.join(signed.select("row", F.col("doc_id").alias("first_doc"), "left", "right"), "row").checkpoint()
    components = connected_components(_links(classes, docs, percent), "a", "b")
    named = classes.select("row", "set_a", "set_b", "smallest").join(
        components.withColumnRenamed("vertex", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row")).checkpoint()
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_a", "set_b", "component", "component_id")
    columns = ["doc_id", "text_hash", "n", "component", "component_id"]
    alone = signed.where("n = 0").select("doc_id", "text_hash", "n", F.lit(None).cast("long").alias("component"),
                                         F.col("doc_id").alias("component_id"))
    return signed.where("n > 0").join(by_set, ["set_a", "set_b"]).select(*columns).unionByName(alone)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Rows are linked when their shingle sets overlap by ``percent`` of their
    union; A-Z count as lower case. ``component_id`` is the smallest ``doc_id``
    reachable over links, and that document is kept. Null, empty and blank
    texts are linked with nothing. Rows that repeat an id are judged by their
    own texts; null ids never become a component's id unless it has no other.
    """
    return _grouped(docs, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for every component of near copies, and every row without words.

    The row with the smallest ``doc_id`` stays, null ids last. Rows that share an id are judged one by one, by their
    texts. All columns are kept, whatever their names.
    """
    same = ["doc_id", "text_hash"]
    counted = _grouped(docs, percent).where(F.col("component").isNotNull()).groupBy("component", *same).agg(
        F.count(F.lit(1)).alias("times"))
    chosen = counted.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), *same, "times")).alias("c")).select(
        F.struct("c.doc_id", "c.text_hash").alias("key"), "c.times").checkpoint()

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
                       F.coalesce(F.col("text").rlike(WORD), F.lit(False)).alias("worded"))
    kept = [rows.where("not worded").select("doc.*"),
            rows.where("worded").join(chosen.where("times = 1"), "key").select("doc.*")]
    repeated = chosen.where("times > 1")
    if not repeated.isEmpty():
        kept.append(rows.where("worded").join(repeated, "key").dropDuplicates(["key"]).select("doc.*"))
    return reduce(DataFrame.unionByName, kept)
