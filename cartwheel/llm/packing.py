"""Packing token sequences by the dot-product heuristic for vector bins.

Every training sequence has room for so many tokens, segments and loss-bearing
tokens. Documents go where their needs point the same way as the room that is
left; a document that fits nowhere whole is cut. Each task packs the documents
it reads, block by block, so nothing is shuffled and no task holds more than a
block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrow import releasing
from cartwheel.llm.tokens import slices, text_array, word_encoder

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, loss_tokens bigint")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


@dataclass(frozen=True)
class Limits:
    """Room in one sequence. ``tokens`` must be a power of two."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Pool(NamedTuple):
    """Ids in each waiting document, and how many of its first ids bear no loss."""

    total: np.ndarray
    prompt: np.ndarray


def _fit(start: int, total: int, prompt: int, tokens: int, loss: int) -> int:
    """The most ids from ``start`` on that fit; the first ``prompt`` ids bear no loss."""
    return min(total - start, tokens, max(prompt - start, 0) + loss)


def pack_block(pool: Pool, limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document index, start, length) that hold every id of ``pool`` once."""
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    start = np.zeros(len(pool.total), np.int64)
    sequences: list[list[tuple[int, int, int]]] = []
    # What is longer than a sequence fills sequences of its own first.
    for d in np.flatnonzero(pool.total - start >= limits.tokens):
        while pool.total[d] - start[d] >= limits.tokens:
            n = _fit(start[d], pool.total[d], pool.prompt[d], limits.tokens, limits.loss_tokens)
            if n < limits.tokens:
                break
            sequences.append([(int(d), int(start[d]), int(n))])
            start[d] += n
    needs = np.stack([pool.total - start, np.ones(len(start), np.int64),
                      pool.total - np.maximum(start, pool.prompt)]).astype(float)
    weight = 1 / (size * size)[:, None]
    scaled = needs * weight
    waiting = np.flatnonzero(needs[0] > 0)
    needs, scaled = needs[:, waiting], scaled[:, waiting]
    while len(waiting):
        room, pieces = size.copy(), []
        open_ = np.ones(len(waiting), bool)
        while room[0] > 0 and room[1] > 0 and open_.any():
            score = room @ scaled
            whole = np.where(open_ & (needs <= room[:, None]).all(axis=0), score, -1.0)
            best = int(whole.argmax())
            if whole[best] < 0:
                best = int(np.where(open_, score, -1.0).argmax())
            d = waiting[best]
            n = _fit(start[d], pool.total[d], pool.prompt[d], int(room[0]), int(room[2]))
            if n <= 0:
                break
            pieces.append((int(d), int(start[d]), int(n)))
            loss = max(0, start[d] + n - max(start[d], pool.prompt[d]))
            start[d] += n
            room -= (n, 1, loss)
            needs[0, best] -= n
            needs[2, best] -= loss
            scaled[:, best] = needs[:, best] * weight[:, 0]
            open_[best] = False
        sequences.append(pieces)
        left = needs[0] > 0
        if not left.all():
            waiting, needs, scaled = waiting[left], needs[:, left], scaled[:, left]
    return sequences


def _halves(pieces: list[tuple[int, int, int]], tokens: int) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a sequence into sequences whose lengths are powers of two, longest first; a full one stays whole."""
    left, todo = sum(n for _, _, n in pieces), list(reversed(pieces))
    while left:
        size = min(tokens, 1 << (left.bit_length() - 1))
        left -= size
        part = []
        while size:
            d, s, n = todo.pop()
            if n > size:
                todo.append((d, s + size, n - size))
                n = size
            part.append((d, s, n))
            size -= n
        yield part


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None,
                   block_tokens: int = 4_000_000, block_docs: int = 4096) -> DataFrame:
    """Pack the whole ``text`` of every row of ``docs`` into sequences; one row per piece.

    ``prompt`` names a text column that precedes ``text`` and bears no loss, as
    in instruction data. Null texts are empty and have the end id alone.
    A sequence that cannot be filled, because a block ends or another limit is
    met, is cut into sequences of power-of-two length. Rows with
    equal or null ids are packed one by one. ``sequence_id`` is unique across
    tasks, and a task that runs again packs its rows the same way.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        waiting = 0
        texts: list[bytes] = []
        rows: list[tuple[int, int]] = []  # ids in all, ids of the prompt
        ids_of: list[int | None] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            out: list[tuple] = []
            for pieces in pack_block(Pool(*np.array(rows, np.int64).T), limits):
                for part in _halves(pieces, limits.tokens):
                    offset = 0
                    for d, s, n in part:
                        total, bare = rows[d]
                        crc = zlib.crc32(texts[d][4 * s:4 * (s + n)])
                        out.append((ids_of[d], s, n, crc, total, next_id, offset, max(0, s + n - max(s, bare))))
                        offset += n
                    next_id += 1
            for block in (texts, rows, ids_of):
                block.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], COLUMNS)

        for whole in batches:
            for batch in slices(whole, "text"):
                ids, counts = encoder.encode(text_array(batch.column("text")))
                data, at = ids.tobytes(), np.concatenate([[0], np.cumsum(counts)]) * 4
                before = [b""] * batch.num_rows
                if prompt:
                    lead, n = encoder.encode(text_array(batch.column("prompt")))
                    edge = np.concatenate([[0], np.cumsum(n)]) * 4
                    before = [lead[a // 4:b // 4 - 1].tobytes() for a, b in zip(edge, edge[1:])]
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    text = before[i] + data[at[i]:at[i + 1]]
                    texts.append(text)
                    rows.append((len(text) // 4, len(before[i]) // 4))
                    ids_of.append(doc_id)
                    waiting += len(text) // 4
                    if len(rows) >= block_docs or waiting >= block_tokens:
                        yield flush()
                        waiting = 0
        if rows:
            yield flush()

    columns = ["doc_id", "text"] + ([F.col(prompt).alias("prompt")] if prompt else [])
    return docs.select(*columns).mapInArrow(releasing(pack), SCHEMA)
