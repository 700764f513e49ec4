"""Mixing sources to target weights by Pareto order sampling.

Every document of a source gets its certain whole copies, and the rest of the
source's target is drawn as a fixed-size sample: documents are ranked by the
odds of a random draw divided by the odds of their inclusion, and the lowest
ranks are taken until the words run out. Within a source, the odds of inclusion
grow with a document's size, so that long documents, which fill the target with
fewer cuts between contexts, are preferred. Only built-in functions are used, and
a source may hold any share of the rows: the cut in its ranking is found from
a histogram, not by sorting the source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.joins import sent_if_small
from cartwheel.llm.text import word_count
from cartwheel.operators.ordered import dense_index
from cartwheel.sources.storage import shared_dir

WEIGHTS = (3.0, 1.0, 2.0)


def _draw(doc_id: Column, seed: int) -> Column:
    """A uniform number in (0, 1) that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(2**53)


def _rank(doc_id: Column, seed: int, odds: Column, size: Column) -> Column:
    """Pareto rank, mapped from odds to (0, 1] so that it can be binned.

    ``odds`` are those of including a document of one word; an empty document comes last.
    """
    u = _draw(doc_id, seed)
    drawn = u / (1 - u)
    return drawn / (drawn + odds * size)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   max_copies: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh ``weights`` in turn and share ``total_share`` times all words. A
    target stops at ``max_copies`` times its source, and the excess goes to the
    others by weight, until no target is above its limit.
    """
    shared_dir(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")).checkpoint()
    position = dense_index(totals, "source", "_position")
    last = totals.where(F.col("source").isNotNull()).count()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.join(position, "source", "left").select(
        "source", "source_size", "mean_size", (F.col("source_size") * float(max_copies)).alias("_limit"),
        F.get(cycle, F.coalesce("_position", F.lit(last)) % len(weights)).alias("_weight")).checkpoint()

    wanted = total_share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, limited = 0.0, -1
    while True:
        # The level only rises, and every pass but the last limits another source.
        at_limit = F.col("_weight") * level >= F.col("_limit")
        n, fixed, free = weighted.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, F.col("_limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("_weight"))), F.lit(0.0))).first()
        if n == limited or free == 0:
            break
        limited, level = n, (wanted - fixed) / free
    target = F.col("_limit") if free == 0 else F.least(F.col("_weight") * level, F.col("_limit"))
    return weighted.select("source", "source_size", "mean_size", target.alias("target"))


def plan_mix(sized: DataFrame, targets: DataFrame, seed: int = 7, bins: int = 65536) -> DataFrame:
    """For each source, how to take its target: ``whole`` copies of every document,
    one more of those ranked up to ``cut``, and one more of the document at ``extra``.

    ``extra`` is the single document that best fills the words left below the
    cut, so a source misses its target by far less than one document.
    """
    source = F.struct("source")  # a struct compares nulls as equal
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(ratio + 1e-12).cast("int")).select(
        "*", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")).alias("_rest"),
        F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), ratio - F.col("whole"))).alias("_share")).select(
        source.alias("key"), "source_size", "target", "whole", "_rest",
        # A document of mean size is included with the odds of the source's share.
        (F.col("_share") / (1 - F.col("_share")) / F.greatest("mean_size", F.lit(1e-9))).alias("odds")).checkpoint()

    ranked = sized.select(source.alias("key"), "doc_id", "size").join(
        sent_if_small(plan.select("key", "odds", "_rest")), "key").select(
        "key", "size", "_rest", _rank(F.col("doc_id"), seed, F.col("odds"), F.col("size")).alias("rank")).withColumn(
        "bin", F.floor(F.col("rank") * bins)).checkpoint()

    # At most `bins` rows of a source meet in this window, whatever its size.
    by_bin = Window.partitionBy("key").orderBy("bin")
    filled = ranked.groupBy("key", "bin", "_rest").agg(F.sum("size").alias("n")).withColumn(
        "upto", F.sum("n").over(by_bin)).where(F.col("upto") > F.col("_rest"))
    edge = filled.groupBy("key").agg(F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("before"))).alias("e"))
    edge = edge.select("key", F.col("e.bin").alias("edge"), F.col("e.before").alias("before")).checkpoint()

    edge = sent_if_small(edge)
    inside = ranked.join(edge, (ranked.key == edge.key) & (ranked.bin == edge.edge)).select(
        ranked.key, "rank", "size", "_rest", "before")
    by_rank = Window.partitionBy("key").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    fits = inside.withColumn("upto", F.col("before") + F.sum("size").over(by_rank)).where(
        F.col("upto") <= F.col("_rest")).groupBy("key").agg(
        F.max("rank").alias("last"), F.max("upto").alias("taken"))
    # Without an edge the whole source fits; without a fit the cut lies just before the edge. A source whose whole
    # copies meet its target takes nothing more, empty documents included.
    cuts = plan.join(edge, "key", "left").join(fits, "key", "left").select(
        "key", "source_size", "target", "whole", "odds", "_rest",
        F.when(F.col("_rest") <= 0, 0.0).otherwise(F.coalesce(
            "last", F.when(F.col("edge").isNotNull(), F.col("edge") / float(bins)), F.lit(1.0))).alias("cut"),
        F.coalesce("taken", "before", F.lit(0)).alias("taken"), F.col("edge").isNotNull().alias("open")).checkpoint()

    left = ranked.select("key", "rank", "size").join(
        sent_if_small(cuts.where("open").select("key", "cut", (F.col("_rest") - F.col("taken")).alias("gap"))), "key").where(
        (F.col("rank") > F.col("cut")) & (F.abs(F.col("gap") - F.col("size")) < F.col("gap")))
    extra = left.groupBy("key").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "rank"))["rank"].alias("extra"))
    return cuts.join(extra, "key", "left").select(
        "key", "source_size", "target", "whole", "odds", "cut", "extra").checkpoint()


def copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs``, which have ``doc_id``, ``source`` and ``size``, with ``source_size``, ``target`` and ``copies``, how often the mix takes each row."""
    keyed = docs.withColumn("_key", F.struct("source"))
    rank = _rank(F.col("doc_id"), seed, F.col("_odds"), F.col("size"))
    settings = plan.select(F.col("key").alias("_key"), F.col("source_size").alias("_source_size"),
                           F.col("target").alias("_target"), F.col("whole").alias("_whole"),
                           F.col("odds").alias("_odds"), F.col("cut").alias("_cut"),
                           F.col("extra").alias("_extra"))
    drawn = (rank <= F.col("_cut")) | F.coalesce(rank == F.col("_extra"), F.lit(False))
    return keyed.join(sent_if_small(settings), "_key").select(
        *[docs[c] for c in docs.columns], F.col("_source_size"), F.col("_target"),
        (F.col("_whole") + drawn.cast("int")).alias("_copies"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored so that texts are read once."""
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
               max_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``source``, ``text``).

    Null and empty texts have size 0. Rows with the same ``doc_id`` share one
    draw. The result depends on the rows and the seed alone.
    """
    sized = mix_sizes(docs)
    plan = plan_mix(sized, source_targets(sized, weights, total_share, max_copies), seed)
    return copies(sized, plan, seed).select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.col("_copies")).cast("long").alias("taken"), F.col("_copies").alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
        max_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, repeated or left out as the mix takes them."""
    sized = mix_sizes(docs)
    plan = plan_mix(sized, source_targets(sized, weights, total_share, max_copies), seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", "source",
                       word_count(F.col("text")).alias("size"))
    taken = copies(rows, plan, seed).where(F.col("_copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")
