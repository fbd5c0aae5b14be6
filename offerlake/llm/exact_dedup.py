"""Exact deduplication as a stream with lasting keyed state.

Documents arrive as files.  For each digest of a text without white space, the
state keeps how many documents had it, the identifier of the one that stays
and the place of its text (file and row).  The state is a table on shared
storage that never expires: every batch of files adds its own entries, a
replayed batch replaces them, and reading merges them by digest.  Copies are
combined before each shuffle, so a text with millions of copies costs one
entry per task.

A digest alone does not prove equality: every document that shares one is
compared in full with the text found at the kept entry's place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.llm.common import squeezed, text_or_empty
from offerlake.session import materialize, new_work_dir


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rows(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """One row per document: digest, rank (longest original text first, then smallest id) and place."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rank = F.struct((-F.length(text_or_empty(F.col("text")))).alias("shorter"), F.col("doc_id"), place.alias("place"))
    plain = squeezed(F.col("text"))
    return docs.select(digest(plain).alias("digest"), rank.alias("rank"), plain.alias("plain"))


def update_index(spark: SparkSession, pattern: str, state: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Stream all files that match ``pattern`` and are new to ``state``; return the whole index.

    ``state`` is a folder on shared storage that holds the stream's progress
    and its keyed state between runs.  The index has ``digest``, ``copies``
    and ``first`` (the ``rank`` entry of the document that stays).
    """
    schema = spark.read.parquet(pattern).schema
    stream = _rows(spark.readStream.schema(schema).parquet(pattern), digest).select("digest", "rank")

    def add(batch: DataFrame, batch_id: int) -> None:
        entries = batch.groupBy("digest").agg(F.count("*").alias("copies"), F.min("rank").alias("first"))
        entries.write.mode("overwrite").parquet(f"{state}/entries/batch={batch_id}")

    run = stream.writeStream.option("checkpointLocation", f"{state}/progress").foreachBatch(add)
    run.trigger(availableNow=True).start().awaitTermination()
    entries = spark.read.parquet(f"{state}/entries")
    return entries.groupBy("digest").agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))


def deduplicate(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document of a Parquet table.

    Texts are equal if they are identical without white space; null counts as
    empty.  Of equal texts the longest original stays, then the smallest
    ``doc_id``.  Repeated rows are copies like any other: one of them stays.
    ``digest`` may be replaced, even by one that collides: unequal texts with
    the same digest are told apart by their bytes.
    """
    # A pattern that matches this name alone: a stream takes a single file only that way.
    path = path.rstrip("/")
    index = update_index(spark, f"{path[:-1]}[{path[-1]}]", new_work_dir(spark, "exact-state"), digest)
    docs = _rows(spark.read.parquet(path), digest)
    shared = index.where("copies > 1")
    originals = docs.join(
        shared.select(F.col("digest").alias("_d"), "first"),
        (F.col("digest") == F.col("_d")) & (F.col("rank") == F.col("first")),
    ).select(F.col("_d").alias("digest"), F.col("plain").alias("original"))
    unequal = docs.join(originals, "digest").where("plain <> original").select("digest", "rank", F.sha2("plain", 512).alias("bytes"))
    unequal = materialize(unequal, "exact-unequal")
    same = Window.partitionBy("digest", "bytes")
    apart = unequal.select(
        F.col("rank").alias("_rank"), F.count("*").over(same).alias("_copies"), F.min("rank").over(same).alias("_first")
    )
    moved = unequal.groupBy("digest").agg(F.count("*").alias("_moved"))

    index = index.join(moved, "digest", "left").withColumn("copies", F.col("copies") - F.coalesce("_moved", F.lit(0)))
    narrow = docs.select("digest", "rank", F.sha2("plain", 256).alias("text_sha256"))
    out = narrow.join(index, "digest").join(apart, F.col("rank") == F.col("_rank"), "left")
    first = F.coalesce("_first", "first")
    return out.select(
        F.col("rank.doc_id").alias("doc_id"),
        first["doc_id"].alias("keep_id"),
        F.coalesce("_copies", "copies").alias("group_size"),
        (F.col("rank") == first).alias("kept"),
        "text_sha256",
    )
