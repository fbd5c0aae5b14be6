"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the stored
tables, and returns a DataFrame.  All but the last return documents, with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.llm import line_templates, mixing, near_dedup, packing, quality
from offerlake.llm.common import read_corpus
from offerlake.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that the quality rules reject."""
    return quality.keep_good(docs, read_corpus(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents; the first document keeps them."""
    return line_templates.without_templates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw from each source up to its target; a document taken twice is there twice."""
    return mixing.mixed_documents(docs, read_corpus(spark, folder, "labels"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place related documents together in sequences of 4,096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
