"""Merkle manifest of a corpus, its nodes stored in van Emde Boas order.

Every document is a leaf. Per language, leaves in ``doc_id`` order form a tree
in which eight nodes share a parent, and the languages' roots form one more
tree of the same kind, whose root stands for the whole corpus.

Trees are stored in blocks, the subtrees of three levels of parents. Inside a
block the upper half of the levels lies first, then each subtree below it, all
of them laid out the same way, so whichever nodes are read together lie close
together at any scale. ``place`` gives a node's address. The roots of a tier of
blocks are the leaves of the next tier, up to a tier of one block.

A block is small and made in one task, so a language may hold any share of the
documents. Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.joins import sent_if_small
from cartwheel.operators.ordered import running_total
from cartwheel.sources.storage import fresh_location

FANOUT, HEIGHT, SIZE = 8, 3, 32  # children of a node, levels of parents in a block, bytes of a digest
BLOCK = FANOUT**HEIGHT
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
Path = list[tuple[str, str]]  # per level, the hex digests of a run's members before and after one of them


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document: each column as ``-`` if null, else its size in bytes, a colon and its text.

    ``changed`` gives columns to use in place of the document's own.
    """
    values = [changed.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def tree_size(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def place(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Addresses of nodes ``index`` of one depth (the root's is 0) in a complete tree of ``levels``."""
    if levels == 1:
        return index * 0
    upper = levels // 2
    if depth < upper:
        return place(depth, index, upper)
    lower, width = levels - upper, FANOUT**(depth - upper)
    return tree_size(upper) + index // width * tree_size(lower) + place(depth - upper, index % width, lower)


def _hash(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _height(width: int) -> int:
    """Levels of parents in a block of a tier that has ``width`` leaves; a lone leaf is its own root."""
    height = 0
    while FANOUT**height < min(width, BLOCK):
        height += 1
    return height


def build_block(leaves: list[bytes], height: int) -> bytes:
    """All nodes above ``leaves``, and the leaves, each at its address; absent nodes are zeros."""
    nodes = np.zeros((tree_size(height + 1), SIZE), np.uint8)
    for depth in range(height, -1, -1):
        nodes[place(depth, np.arange(len(leaves)), height + 1)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, SIZE)
        leaves = [_hash(b"".join(leaves[i:i + FANOUT]).hex()) for i in range(0, len(leaves), FANOUT)] if depth else leaves
    return nodes.tobytes()


def block_paths(nodes: bytes, leaves: int, height: int) -> list[Path]:
    """For each leaf of a block, its siblings and those of the nodes above it, from the leaf up."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, SIZE)
    paths: list[Path] = [[] for _ in range(leaves)]
    count = leaves
    for depth in range(height, 0, -1):
        text = stored[place(depth, np.arange(count), height + 1)].tobytes().hex()
        run = 2 * SIZE * FANOUT
        sides = []
        for i in range(count):
            at, start = 2 * SIZE * i, i // FANOUT * run
            sides.append((text[start:at], text[at + 2 * SIZE:start + run]))
        below = FANOUT**(height - depth)
        for leaf, path in enumerate(paths):
            path.append(sides[leaf // below])
        count = -(-count // FANOUT)
    return paths


def fold(digest: bytes, path: Path) -> bytes:
    """The root that ``digest`` leads to when hashed with the siblings on its way up."""
    for before, after in path:
        digest = _hash(before + digest.hex() + after)
    return digest


def _tier(leaves: DataFrame, location: str, documents: bool) -> DataFrame:
    """Store the blocks over ``leaves`` (``tree``, ``pos``, ``width``, ``digest``) and read them back.

    ``width`` is the number of leaves in the tree. With ``documents`` a block
    keeps its leaves' ids, and the digests of the copies to be verified.
    """
    more = ", doc_ids array<bigint>, received binary" if documents else ""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("pos")
        tree, block, width = (group.column(c)[0].as_py() for c in ("tree", "block", "width"))
        nodes = build_block(group.column("digest").to_pylist(), _height(width))
        row = {"tree": [tree], "block": [block], "width": [width], "nodes": [nodes], "root": [nodes[:SIZE]]}
        types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        if documents:
            row |= {"doc_ids": [group.column("doc_id").to_pylist()], "received": [b"".join(group.column("received").to_pylist())]}
            types += [pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(v, t) for v, t in zip(row.values(), types)], list(row))

    leaves.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "block").applyInArrow(
        build, f"tree string, block bigint, width bigint, nodes binary, root binary{more}").write.parquet(location)
    return leaves.sparkSession.read.parquet(location)


def _forest(leaves: DataFrame, location: str, documents: bool = False) -> list[DataFrame]:
    """The tiers of blocks over all trees, the lowest first; in the last, every tree is one block."""
    tiers = [_tier(leaves, f"{location}/tier-0", documents)]
    widest = tiers[0].agg(F.max("width")).first()[0] or 0
    while widest > BLOCK:
        widest = -(-widest // BLOCK)
        roots = tiers[-1].select("tree", F.col("block").alias("pos"), F.ceil(F.col("width") / BLOCK).alias("width"),
                                 F.col("root").alias("digest"))
        tiers.append(_tier(roots, f"{location}/tier-{len(tiers)}", False))
    return tiers


ABOVE = "tree string, block bigint, path array<struct<before:string,after:string>>, subroot binary, corpus_root binary"


def _leaf_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``above`` for the tier below: the way up to the corpus root from every leaf of ``blocks``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * BLOCK
                leaves = min(BLOCK, row["width"] - first)
                onward = [(p["before"], p["after"]) for p in row["path"]]
                paths = [[{"before": b, "after": a} for b, a in path + onward]
                         for path in block_paths(row["nodes"], leaves, _height(row["width"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * leaves, pa.string()), pa.array(range(first, first + leaves), pa.int64()),
                     pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                     pa.array([row["subroot"]] * leaves, pa.binary()), pa.array([row["corpus_root"]] * leaves, pa.binary())],
                    ["tree", "block", "path", "subroot", "corpus_root"])

    return blocks.drop("root").join(above, ["tree", "block"]).mapInArrow(expand, ABOVE)


def write_manifest(docs: DataFrame, location: str, received: str | None = None) -> None:
    """Store the manifest of ``docs`` in a new folder.

    ``docs`` has the columns of ``LEAF_COLUMNS``; others are ignored. Null ids
    come first in their language, rows with equal ids in the order of their
    digests. ``received`` names a column with every text as a copy of the corpus
    has it; the copy's digests are stored beside the manifest, for ``verify``.
    """
    spark = docs.sparkSession
    # Null and any text, in byte order, null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    text = F.col(received) if received else F.col("text")
    hashed = docs.select(tree.alias("tree"), *LEAF_COLUMNS, text.alias("copy"), leaf_digest().alias("digest"))
    same = F.col("copy").eqNullSafe(F.col("text"))
    hashed.select("tree", "doc_id", "digest", F.when(same, F.col("digest")).otherwise(
        leaf_digest(text=F.col("copy"))).alias("received")).write.parquet(f"{location}/leaves")

    leaves = spark.read.parquet(f"{location}/leaves").withColumn("one", F.lit(1))
    order = [F.col(c).asc() for c in ("tree", "doc_id", "digest")]
    placed = running_total(leaves, order, "one", "upto").checkpoint()
    trees = placed.groupBy("tree").agg(F.min("upto").alias("first"), F.count(F.lit(1)).alias("width")).checkpoint()
    languages = _forest(placed.join(sent_if_small(trees), "tree").select(
        "tree", (F.col("upto") - F.col("first")).alias("pos"), "width", "doc_id", "digest", "received"),
        f"{location}/languages", documents=True)

    subroots = running_total(languages[-1].select("tree", "root", F.lit(1).alias("one")), [F.col("tree").asc()], "one", "upto")
    subroots.select(F.col("tree").alias("name"), (F.col("upto") - 1).alias("pos"), F.col("root").alias("digest")).write.parquet(
        f"{location}/subroots")
    named = spark.read.parquet(f"{location}/subroots")
    _forest(named.select(F.lit("").alias("tree"), "pos", F.lit(named.count()).cast("long").alias("width"), "digest"),
            f"{location}/corpus")


def _stored(spark: SparkSession, location: str) -> list[DataFrame]:
    """The tiers of a stored forest, the lowest first."""
    tiers = [spark.read.parquet(f"{location}/tier-0")]
    widest = tiers[0].agg(F.max("width")).first()[0] or 0
    while widest > BLOCK:
        widest = -(-widest // BLOCK)
        tiers.append(spark.read.parquet(f"{location}/tier-{len(tiers)}"))
    return tiers


def verify(spark: SparkSession, location: str) -> DataFrame:
    """Hash every received document up to the corpus root, with the siblings that the manifest stores.

    Per document: ``doc_id``, its ``leaf``, its language's ``subroot``, the
    ``root``, ``proof_sha256`` (of all siblings on its way up, from left to right
    and from the leaf up), ``folded_root``, to which the received document leads,
    and ``verified``, whether that is the root. Digests are lower-case hex text.
    """
    corpus, languages = _stored(spark, f"{location}/corpus"), _stored(spark, f"{location}/languages")
    above = corpus[-1].select("tree", "block", F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                              F.lit(None).cast("binary").alias("subroot"), F.col("root").alias("corpus_root"))
    for tier in reversed(corpus):
        above = _leaf_paths(tier, above)
    named = spark.read.parquet(f"{location}/subroots")
    above = above.join(named, above["block"] == named["pos"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "corpus_root")
    for tier in reversed(languages[1:]):
        above = _leaf_paths(tier, above)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                doc_ids, root = row["doc_ids"], row["corpus_root"]
                leaves, height = len(doc_ids), _height(row["width"])
                onward = [(p["before"], p["after"]) for p in row["path"]]
                rest = "".join(b + a for b, a in onward)
                stored = np.frombuffer(row["nodes"], np.uint8).reshape(-1, SIZE)
                own = stored[place(height, np.arange(leaves), height + 1)].tobytes().hex()
                proofs, folded = [], []
                for k, path in enumerate(block_paths(row["nodes"], leaves, height)):
                    proofs.append(_hash("".join(b + a for b, a in path) + rest).hex())
                    folded.append(fold(row["received"][SIZE * k:SIZE * (k + 1)], path + onward))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([own[k:k + 2 * SIZE] for k in range(0, len(own), 2 * SIZE)], pa.string()),
                     pa.array([row["subroot"].hex()] * leaves), pa.array([root.hex()] * leaves), pa.array(proofs),
                     pa.array([f.hex() for f in folded]), pa.array([f == root for f in folded])],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return languages[0].drop("root").join(above, ["tree", "block"]).mapInArrow(
        check, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")


def verified_copy(docs: DataFrame, received: str) -> DataFrame:
    """Make the manifest of ``docs`` and verify the copy whose texts the column ``received`` holds; see ``verify``."""
    location = fresh_location(docs.sparkSession, "manifest")
    write_manifest(docs, location, received)
    return verify(docs.sparkSession, location)
