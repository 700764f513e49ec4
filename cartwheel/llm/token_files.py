"""Token ids in seekable compressed files.

A file is a run of independent zstandard frames followed by the seek table of
the zstandard seekable format, which gives every frame's sizes and a checksum
of its content. A frame holds whole documents: their number, ids and lengths,
then their token ids as little-endian unsigned 32-bit integers. A reader
fetches and decompresses only the frames that hold the documents it wants.

Files go below a folder that all executors share. Its URI must be one that
Arrow's file systems open (``file:``, ``s3:``, ``gs:``, ``hdfs:``).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.llm.tokens import slices, text_array, word_encoder

SKIPPABLE_FRAME, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80

FRAME_FIELDS = pa.schema([
    pa.field(name, pa.string() if name == "path" else pa.int64())
    for name in ("file", "path", "frame", "first_doc", "last_doc", "docs", "tokens", "tokens_before")])


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def pack_frame(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    known = np.array([d is not None for d in doc_ids], "u1")
    keys = np.array([d or 0 for d in doc_ids], "<i8")
    return b"".join([struct.pack("<I", len(keys)), known.tobytes(), keys.tobytes(), counts.astype("<u4").tobytes(),
                     ids.astype("<u4", copy=False).tobytes()])


def unpack_frame(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    (n,) = struct.unpack_from("<I", content)
    known = np.frombuffer(content, "u1", n, 4)
    keys = np.frombuffer(content, "<i8", n, 4 + n)
    counts = np.frombuffer(content, "<u4", n, 4 + 9 * n)
    ids = np.frombuffer(content, "<u4", offset=4 + 13 * n)
    return [int(k) if ok else None for k, ok in zip(keys, known)], counts, ids


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """``frames``: compressed size, content size and checksum of each."""
    entries = b"".join(struct.pack("<III", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer


def read_seek_table(source) -> list[tuple[int, int, int, int]]:
    """Position, compressed size, content size and checksum of each frame of an open file."""
    end = source.size()
    source.seek(end - 9)
    n, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable token file")
    source.seek(end - 9 - 12 * n)
    frames, at = [], 0
    for packed, size, check in struct.iter_unpack("<III", source.read(12 * n)):
        frames.append((at, packed, size, check))
        at += packed
    return frames


def read_frame(source, frame: tuple[int, int, int, int]) -> bytes:
    at, packed, size, check = frame
    source.seek(at)
    content = zstandard.ZstdDecompressor().decompress(source.read(packed), max_output_size=size)
    if checksum(content) != check:
        raise ValueError(f"the frame at byte {at} does not match its checksum")
    return content


def write_token_files(docs: DataFrame, tokenizer: str, location: str, frame_bytes: int = 4 << 20) -> DataFrame:
    """Encode every whole ``text`` of ``docs`` and write the ids in ascending ``doc_id`` order.

    Returns the stored list of frames. Null texts are empty and null ids come
    first; rows with equal ids follow each other in the order of their texts' hashes. Every attempt
    of a task writes a file of its own, and only the attempt that Spark accepts
    is listed, so a lost executor leaves the result right.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = TaskContext.get().partitionId()
        encoder, compressor = word_encoder(tokenizer), zstandard.ZstdCompressor()
        path = f"{location}/ids/{file:06d}-{uuid.uuid4().hex}.zst"
        store, local = fs.FileSystem.from_uri(path)
        rows, frames, before, out = [], [], 0, None
        for whole in batches:
            for batch in slices(whole, "text", frame_bytes):
                if out is None:
                    store.create_dir(local.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(local, compression=None)
                ids, counts = encoder.encode(text_array(batch.column("text")))
                keys = batch.column("doc_id").to_pylist()
                content = pack_frame(keys, counts, ids)
                packed = compressor.compress(content)
                out.write(packed)
                rows.append((file, path, len(frames), keys[0], keys[-1], len(keys), len(ids), before))
                frames.append((len(packed), len(content), checksum(content)))
                before += len(ids)
        if out is not None:
            out.write(seek_table(frames))
            out.close()
            yield pa.RecordBatch.from_pylist([dict(zip(FRAME_FIELDS.names, row)) for row in rows], FRAME_FIELDS)

    ordered.mapInArrow(write, from_arrow_schema(FRAME_FIELDS)).write.parquet(f"{location}/frames")
    return read_frames(docs.sparkSession, location)


def read_frames(spark: SparkSession, location: str) -> DataFrame:
    """The stored list of frames, with ``start``: how many ids all earlier frames hold."""
    frames = spark.read.parquet(f"{location}/frames")
    files = frames.groupBy("file").agg(F.sum("tokens").alias("n"))
    # One row per file, so this window stays small.
    upto = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("_start"))
    return frames.join(upto, "file").withColumn("start", F.col("_start") + F.col("tokens_before")).drop("_start")


def read_documents(frames: DataFrame, wanted: tuple[int, int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents from the files, one row each: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, on
    request, ``ids``.

    ``wanted`` limits the result to a closed range of ``doc_id``; frames outside it are never opened.
    """
    if wanted:
        frames = frames.where((F.col("last_doc") >= wanted[0]) & (
            F.coalesce(F.col("first_doc"), F.lit(wanted[0])) <= wanted[1]))
    fields = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, group in batch.groupby("path", sort=False):
                store, local = fs.FileSystem.from_uri(path)
                with store.open_input_file(local) as source:
                    table = read_seek_table(source)
                    for row in group.itertuples():
                        keys, counts, ids = unpack_frame(read_frame(source, table[row.frame]))
                        ends = np.cumsum(counts, dtype=np.int64)
                        parts = np.split(ids, ends[:-1])
                        out = pd.DataFrame({
                            "doc_id": pd.array(keys, "Int64"), "start": row.start + ends - counts,
                            "n_tokens": counts.astype(np.int64), "ids_crc32": [zlib.crc32(p.tobytes()) for p in parts]})
                        if with_ids:
                            out["ids"] = [p.astype(np.int32) for p in parts]
                        yield out if wanted is None else out[out["doc_id"].between(*wanted).fillna(False).astype(bool)]

    # The list of frames is tiny beside their contents, so the number of tasks is set here.
    tasks = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frames.select("path", "frame", "start").repartition(tasks, "path", "frame").mapInPandas(read, fields)
