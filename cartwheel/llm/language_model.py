"""A hidden Markov language model trained and applied over the whole corpus.

Latent states emit word classes. Frequent words are classes of their own, and
the others share a class with the words that end in the same two letters; a
class emits its words in proportion to their counts. Baum-Welch expected counts
are summed across partitions, and the scaled forward recursion gives the exact
likelihood of every text, however long.

The vocabulary may grow without bound: only its most frequent words travel to
the tasks, and the rare words of the texts meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrow import gather, list_column, lists, row_blocks
from cartwheel.llm.text import lower_ascii, words
from cartwheel.sources.storage import fresh_location

SUFFIXES = 512
BLOCK_TOKENS = 1 << 21


def word_codes(text: Column) -> Column:
    """A 64-bit code per word whose lowest bits tell the word's last two letters."""
    suffix = lambda w: F.xxhash64(F.substring(w, -2, 2)).bitwiseAND(F.lit(SUFFIXES - 1))
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w).bitwiseAND(F.lit(-SUFFIXES)).bitwiseOR(suffix(w)))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their code, and how classes emit words.

    Classes 0 to ``SUFFIXES - 1`` hold words by suffix, the next one the end of
    a text, and the others a frequent word each.
    """

    code: np.ndarray
    count: np.ndarray
    word_class: np.ndarray
    class_tokens: np.ndarray
    class_log: np.ndarray  # log10 of what a word's smoothed count is divided by within its class
    tokens: int
    types: int

    @property
    def base_log(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.types + 1)))


def learn_vocabulary(counts: DataFrame, texts: int, frequent: int = 1 << 18, own_class: int = 1 << 14) -> Vocabulary:
    """``counts``: ``code`` and ``n`` for every word of the training texts."""
    # The least count of a frequent word comes from a histogram with a few hundred bins.
    size_bin = F.floor(F.log2("n") * 8)
    upto, least = 0, 0
    for row in sorted(counts.groupBy(size_bin.alias("bin")).count().collect(), reverse=True):
        upto += row["count"]
        if upto > frequent:
            least = row["bin"] + 1
            break
    top = counts.where(size_bin >= least).toPandas()
    code, count = top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    suffix = counts.groupBy(F.col("code").bitwiseAND(F.lit(SUFFIXES - 1)).alias("s")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("types")).toPandas()
    tokens, types = np.zeros(SUFFIXES, np.int64), np.zeros(SUFFIXES, np.int64)
    tokens[suffix["s"]], types[suffix["s"]] = suffix["tokens"], suffix["types"]
    n_tokens, n_types = int(tokens.sum()) + texts, int(types.sum()) + (texts > 0)

    word_class = code & (SUFFIXES - 1)
    own = np.lexsort((code, -count))[:own_class]
    np.subtract.at(tokens, word_class[own], count[own])
    np.subtract.at(types, word_class[own], 1)
    word_class[own] = SUFFIXES + 1 + np.arange(len(own))
    by_code = np.argsort(code)
    alone = np.concatenate([[texts], count[own]])
    return Vocabulary(
        code[by_code], count[by_code], word_class[by_code], np.concatenate([tokens, alone]),
        np.concatenate([np.log10(tokens + 0.5 * (types + 1)), np.log10(alone + 0.5)]), n_tokens, n_types)


@dataclass(frozen=True)
class States:
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (classes, states)


def first_states(vocabulary: Vocabulary, states: int = 8, seed: int = 11) -> States:
    """States that stay as they are and each favour a random part of the classes."""
    rng = np.random.default_rng(seed)
    share = (vocabulary.class_tokens + 0.5)[:, None] * np.exp(rng.normal(0, 1, (len(vocabulary.class_tokens), states)))
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9)
    return States(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), share / share.sum(axis=0))


def _by_time(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts side by side, longest first: their order, texts left at each step, and the classes step by step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    left = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    at = np.concatenate([[0], np.cumsum(left)])[:-1]
    token = gather(bounds[:-1][order], lengths[order])
    step = gather(np.zeros(len(order), np.int64), lengths[order])
    side_by_side = np.empty(len(token), classes.dtype)
    side_by_side[at[step] + np.repeat(np.arange(len(order)), lengths[order])] = classes[token]
    return order, left, side_by_side


def log_likelihood(classes: np.ndarray, bounds: np.ndarray, model: States) -> np.ndarray:
    """log10 probability of each text's classes by the scaled forward recursion."""
    order, left, seen = _by_time(classes, bounds)
    total, state, at = np.zeros(len(order)), np.tile(model.start, (len(order), 1)), 0
    for t, n in enumerate(left):
        state = (state[:n] @ model.move if t else state) * model.emit[seen[at:at + n]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
        at += n
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(classes: np.ndarray, bounds: np.ndarray, model: States) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the states over some texts."""
    _, left, seen = _by_time(classes, bounds)
    at = np.concatenate([[0], np.cumsum(left)])
    state, scales = np.empty((len(seen), len(model.start))), np.empty(len(seen))
    for t, n in enumerate(left):
        now = slice(at[t], at[t + 1])
        before = state[at[t - 1]:at[t - 1] + n] @ model.move if t else model.start
        fresh = before * model.emit[seen[now]]
        scales[now] = fresh.sum(axis=1)
        state[now] = fresh / scales[now, None]
    moves, later = np.zeros_like(model.move), np.ones((left[-1], len(model.start)))
    for t in range(len(left) - 1, 0, -1):
        now, n = slice(at[t], at[t + 1]), left[t]
        ahead = model.emit[seen[now]] * later / scales[now, None]
        state[now] *= later
        moves += state[at[t - 1]:at[t - 1] + n].T @ ahead
        later = np.ones((left[t - 1], len(model.start)))
        later[:n] = ahead @ model.move.T
    state[:left[0]] *= later
    emissions = np.stack([np.bincount(seen, state[:, k], len(model.emit)) for k in range(state.shape[1])], axis=1)
    return state[:left[0]].sum(axis=0), moves * model.move, emissions


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    classes, bounds = lists(batch.column("classes"))
    for a, b in row_blocks(np.diff(bounds), BLOCK_TOKENS):
        yield a, b, classes[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = 4, states: int = 8) -> States:
    """``rounds`` passes of Baum-Welch over the ``classes`` of every row of ``encoded``."""
    model = first_states(vocabulary, states)
    context = encoded.sparkSession.sparkContext
    size = len(model.emit)
    share = (vocabulary.class_tokens + 0.5) / (vocabulary.class_tokens + 0.5).sum()
    for _ in range(rounds):
        shared = context.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Classes come first, then a row per state for its moves, then one for the starts.
            total = np.zeros((size + states + 1, states))
            for batch in batches:
                for _, _, classes, bounds in _blocks(batch):
                    start, moves, emissions = expected_counts(classes, bounds, shared.value)
                    total += np.concatenate([emissions, moves, start[None]])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *(pa.array(total[used, k]) for k in range(states))], ["item", *names])

        names = [f"s{k}" for k in range(states)]
        sums = encoded.select("classes").mapInArrow(count, "item long, " + ", ".join(f"{n} double" for n in names)).groupBy(
            "item").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        found = np.zeros((size + states + 1, states))
        found[sums["item"]] = sums[names]
        emit = found[:size] + 10 * share[:, None]
        move, start = found[size:-1] + 0.1, found[-1] + 0.1
        model = States(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
        shared.unpersist()
    return model


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Classes of every text, its end included, with the parts of its scores that frequent words give
    and the codes of its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            codes, bounds = lists(batch.column("codes"))
            for a, b in row_blocks(np.diff(bounds), BLOCK_TOKENS):
                part, ends = codes[bounds[a]:bounds[b]], bounds[a + 1:b + 1] - bounds[a]
                where = np.searchsorted(v.code, part)
                where[where == len(v.code)] = 0
                frequent = v.code[where] == part if len(v.code) else np.zeros(len(part), bool)
                classes = part & (SUFFIXES - 1)
                classes[frequent] = v.word_class[where[frequent]]
                logs = np.zeros(len(part))
                logs[frequent] = np.log10(v.count[where[frequent]] + 0.5)
                starts = np.concatenate([[0], ends[:-1]])
                over = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])])
                n = ends - starts
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(a, b - a) for c in ("doc_id", "held_out")), pa.array(n + 1),
                    list_column(np.insert(classes, ends, SUFFIXES).astype(np.int32), n + 1),
                    pa.array(over(logs) + np.log10(v.class_tokens[SUFFIXES] + 0.5)),
                    pa.array(over(frequent.astype(np.int64)) + int(v.class_tokens[SUFFIXES] > 0)),
                    pa.array(-over(v.class_log[classes]) - v.class_log[SUFFIXES]),
                    list_column(part[~frequent], over((~frequent).astype(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "classes", "count_log", "n_known", "class_log", "rare"])

    return docs.mapInArrow(convert, "doc_id long, held_out boolean, n_tokens long, classes array<int>, "
                                    "count_log double, n_known long, class_log double, rare array<long>")


def language_scores(docs: DataFrame, held_out: Column, rounds: int = 4, states: int = 8) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with models of the rows that ``held_out`` leaves.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (by the hidden Markov model). Tokens are words, A-Z in lower case, and one
    end per text; null and empty texts have the end alone.
    """
    spark = docs.sparkSession
    location = fresh_location(spark, "language-model")
    coded = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), word_codes(F.col("text")).alias("codes"))
    learning = coded.where(~F.col("held_out"))
    learning.select(F.explode("codes").alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n")).write.parquet(f"{location}/counts")
    counts = spark.read.parquet(f"{location}/counts")
    vocabulary = learn_vocabulary(counts, docs.where(~F.coalesce(held_out, F.lit(False))).count())
    encode(coded, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{location}/encoded")
    encoded = spark.read.parquet(f"{location}/encoded")
    model = spark.sparkContext.broadcast(train(encoded.where(~F.col("held_out")), vocabulary, rounds, states))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, classes, bounds in _blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in kept), pa.array(log_likelihood(classes, bounds, model.value))],
                    [*kept, "state_log"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "count_log", "n_known", "class_log"]
    scored = encoded.select(*kept, "classes").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, count_log double, n_known long, "
               "class_log double, state_log double")
    rare = encoded.select("row", F.explode("rare").alias("code")).join(counts, "code", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    logs = F.col("count_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * vocabulary.base_log).alias("base_score"),
        (F.col("state_log") + logs + F.col("class_log")).alias("score"))
