"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)`` and
returns a DataFrame; ``run`` stores every result as Parquet in the shared
folder and reads it back for the next step. All but the last keep the columns
of ``documents``. ``root`` also holds ``labels``, which the toxicity model
learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import mixing, near_duplicates, packing, substrings, toxicity
from cartwheel.llm.tokens import default_tokenizer
from cartwheel.sources.storage import fresh_location


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies, which share 80 percent of their shingles or more."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document already has; ``n_chars`` follows the text."""
    return substrings.remove_repeats(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        location = fresh_location(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
