"""Corpus jobs over a folder of Parquet tables.

Each job takes ``(spark, root)`` and applies one operator to a whole table with
production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (archive, best_fit, language_model, mixing, near_duplicates, neighbours, packing, quality,
                           ranked_search, substrings, token_files, toxicity)
from cartwheel.llm.tokens import default_tokenizer, tokenizer_file
from cartwheel.sources.storage import fresh_location


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), default_tokenizer())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    return quality.score_quality(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a content-addressed archive, and read back from it."""
    location = fresh_location(spark, "web-archive")
    archive.write_archive(_table(spark, root, "pages"), location)
    return archive.read_index(spark, location)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to seekable files, and read back from them."""
    frames = token_files.write_token_files(
        _table(spark, root, "documents"), default_tokenizer(), fresh_location(spark, "token-ids"))
    return token_files.read_documents(frames, with_ids=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the sources at target weights takes of every document."""
    return mixing.mix_report(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which one to keep."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and a digest of the others."""
    return substrings.repeat_report(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learnt from part of the labels."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a model that a fifth of them is held out from."""
    return language_model.language_scores(
        _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into as few training sequences of at most 1024 tokens as possible."""
    return best_fit.pack_best_fit(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that rank highest for the text of every benchmark item."""
    return ranked_search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
