"""Each corpus operator applied to the stored tables of a folder.

Every function takes ``(spark, folder)`` and covers the whole ``documents``
(or ``pages``) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import (
    exact_dedup,
    gated_lm,
    language_id,
    line_templates,
    mixing,
    near_dedup,
    packing,
    private_data,
    quality,
    token_alignment,
)
from offerlake.llm.common import read_corpus
from offerlake.sources.tables import table_path


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the certified quality rules keep it."""
    judged = quality.judge(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"), ["doc_id"])
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *statistics, "base_failed", "kept")


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many e-mail, IP, card and phone matches each document has, and where all spans lie."""
    base = private_data.KINDS[:4]
    found = private_data.find_private_data(read_corpus(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(private_data.describe(base), 256).alias("base_sha256"),
        private_data.describe(private_data.KINDS).alias("spans"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mixed = mixing.mix(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, ignoring white space."""
    return exact_dedup.deduplicate(spark, table_path(folder, "documents"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_dedup.near_duplicates(read_corpus(spark, folder, "documents"))


def drop_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_templates(read_corpus(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from the documents outside fold 1 of 3."""
    docs = read_corpus(spark, folder, "documents")
    held_out = language_id.fold(F.col("doc_id"), 3) == 1
    model = language_id.train(docs.where(~held_out))
    named = language_id.identify(docs, model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document, learned from the documents outside fold 2 of 7."""
    docs = read_corpus(spark, folder, "documents")
    held_out = language_id.fold(F.col("doc_id"), 7) == 2
    scored = gated_lm.train_and_score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return packing.pack(read_corpus(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' ids correspond in each document, with a digest of the groups."""
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.align(read_corpus(spark, folder, "documents"), groups=groups).withColumnRenamed("groups", "groups_sha256")
