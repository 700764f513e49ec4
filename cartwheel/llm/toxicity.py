"""Toxicity scores from averaged subword embeddings.

A text is the bag of the character n-grams of its words, hashed to buckets.
The buckets' embeddings are averaged and fed to a linear softmax; embeddings
and softmax are trained together in numpy. A misspelt word still shares most
n-grams with the word it hides, so words never seen in training are scored too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrow import mix, release_memory, releasing, row_blocks
from cartwheel.llm.tokens import slices, text_array

BUCKETS = 1 << 16
SIZES = (3, 4, 5, 6)


@dataclass(frozen=True)
class Model:
    """What each bucket adds to the log odds of being toxic, its weight in the average, and the bias."""

    value: np.ndarray
    weight: np.ndarray
    bias: float


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the marked words ``<word>``, and the word it comes from."""
    marked = pc.binary_join_element_wise(
        *(pa.scalar(x, words.type) if isinstance(x, str) else x for x in ("<", pc.ascii_lower(words), ">", ""))).cast(pa.large_binary())
    ends = pc.cumulative_sum(pc.binary_length(marked).cast(pa.int64())).to_numpy(zero_copy_only=False)
    text = np.frombuffer(b"".join(marked.to_pylist()), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
    buckets, owners = [], []
    code = np.zeros(len(text), np.uint64)
    for n in range(1, max(SIZES) + 1):
        if len(text) < n:
            break
        code = code[:len(text) - n + 1] * np.uint64(257) + text[n - 1:] + np.uint64(1)
        if n in SIZES:
            inside = np.flatnonzero(np.arange(len(code)) + n <= ends[word[:len(code)]])
            buckets.append((mix(code[inside]) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(word[inside])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


def _coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a batch, every text's words as positions among them, and the texts' bounds."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]


def _packed(buckets: np.ndarray, times: np.ndarray) -> bytes:
    """A bag in a few bytes a bucket, so that thousands of them take little of the driver's memory."""
    return pa.compress(np.diff(buckets, prepend=0).astype("<u2").tobytes() + times.astype("<f4").tobytes(), "zstd", asbytes=True)


def _unpacked(bag: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    content = pa.decompress(bag, 6 * size, "zstd", asbytes=True) if size else b""
    return (np.cumsum(np.frombuffer(content, "<u2", size), dtype=np.int32),
            np.frombuffer(content, "<f4", size, 2 * size) if size else np.zeros(0, np.float32))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its buckets and how often each occurs."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words, at, bounds = _coded_words(text_array(batch.column("text")))
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                own, times = np.unique(at[a:b], return_counts=True)
                buckets, owners = subwords(words.take(pa.array(own)))
                n = np.bincount(buckets, times[owners], BUCKETS) if len(buckets) else np.zeros(BUCKETS)
                used = np.flatnonzero(n)
                rows.append((_packed(used, n[used]), len(used)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int32()),
                 batch.column("toxic")], ["bag", "size", "toxic"])


def train(bags: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, steps: int = 400, batch: int = 64,
          rate: float = 0.02, decay: float = 1e-3, seed: int = 3) -> Model:
    """Fit embeddings of ``size`` numbers and a softmax over two classes by Adam."""
    if len({label for _, _, label in bags}) < 2:
        share = float(np.mean([label for _, _, label in bags])) if bags else 0.0
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return Model(np.zeros(BUCKETS), np.ones(BUCKETS), odds)
    found = np.zeros(BUCKETS)
    for buckets, _, _ in bags:
        found[buckets] += 1
    # Buckets that most texts have say little and would drown the others in the average.
    weight = np.log((len(bags) + 1) / (found + 1)) + 0.05
    rows = []
    for buckets, times, label in bags:
        share = times * weight[buckets]
        rows.append((buckets, (share / max(share.sum(), 1e-9)).astype(np.float32), label))

    rng = np.random.default_rng(seed)
    scale = 100.0  # averages over thousands of n-grams are small
    params = [rng.normal(0, 0.01, (BUCKETS, size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        some = [rows[i] for i in rng.integers(0, len(rows), batch)]
        buckets = np.concatenate([r[0] for r in some])
        share = np.concatenate([r[1] for r in some]) * scale
        row = np.repeat(np.arange(batch), [len(r[0]) for r in some])
        embed, soft, bias = params
        parts = embed[buckets] * share[:, None]
        mean = np.stack([np.bincount(row, parts[:, k], batch) for k in range(size)], axis=1)
        logits = mean @ soft + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(batch), [r[2] for r in some]] -= 1
        p /= batch
        back = (p @ soft.T)[row] * share[:, None]
        grads = [np.stack([np.bincount(buckets, back[:, k], BUCKETS) for k in range(size)], axis=1) + decay * embed,
                 mean.T @ p + decay * soft, p.sum(axis=0)]
        for value, grad, (m, v) in zip(params, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            value -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    embed, soft, bias = params
    toward = soft[:, 1] - soft[:, 0]
    return Model(embed @ toward * scale, weight, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 2500) -> Model:
    """Train on the ``text`` of ``docs`` and the ``toxic`` mark (0 or 1) that ``labels`` gives their ``doc_id``.

    At most ``max_documents`` labels are used, chosen by a hash of the id; a
    document labelled more than once is toxic if any label says so. Only the
    texts' bags, bounded by the number of buckets, reach the driver.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    bags = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(
        releasing(_bags), "bag binary, size int, toxic int").toArrow()
    model = train([(*_unpacked(row["bag"], row["size"]), row["toxic"]) for row in bags.to_pylist()])
    del bags
    release_memory()
    return model


def score_texts(model: Model, texts: pa.Array, block_bytes: int = 2 << 20) -> np.ndarray:
    """Probability of being toxic for each text; an empty text has the bias alone."""
    blocks = row_blocks(pc.binary_length(texts).to_numpy(zero_copy_only=False), block_bytes)
    return np.concatenate([np.zeros(0), *(_score_block(model, texts.slice(a, b - a)) for a, b in blocks)])


def _score_block(model: Model, texts: pa.Array) -> np.ndarray:
    words, at, bounds = _coded_words(texts)
    buckets, owners = subwords(words)
    total = np.bincount(owners, model.weight[buckets] * model.value[buckets], len(words) + 1)
    weight = np.bincount(owners, model.weight[buckets], len(words) + 1)
    upto = lambda x: np.concatenate([[0.0], np.cumsum(x[at] if len(at) else np.zeros(0))])
    sums, weights = (np.diff(upto(x)[bounds]) for x in (total, weight))
    return 1 / (1 + np.exp(-(sums / np.maximum(weights, 1e-9) + model.bias)))


def add_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``score``, from 0 to 1. Null texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two numbers per bucket

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(score_texts(shared.value, text_array(batch.column("text"))))],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(releasing(score), "doc_id long, score double")


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    max_documents: int = 2500) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Labels of held-out documents are never used.
    """
    scored = add_scores(docs, fit(docs, labels.where(~held_out(F.col("doc_id"))), max_documents))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_documents: int = 2500) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``threshold``, with all their columns."""
    learned = fit(docs, labels.where(~held_out(F.col("doc_id"))), max_documents)
    model = docs.sparkSession.sparkContext.broadcast(learned)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        scores = [score_texts(model.value, text_array(part.column("text"))) for part in parts]
        release_memory()
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return docs.where(score("text") < threshold)
