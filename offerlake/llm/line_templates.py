"""Drop lines that follow a template found in many documents.

Lines are sorted into a tree of fixed depth, as log parsers do: first by
their number of words, then by their first three words, where words with
digits count as variable.  In each leaf,

- lines equal but for variable words share an *exact* template, if enough of
  their words are constant; other lines, such as rows of numbers, count as
  equal only if all their words are;
- lines with the same frequent words at the same places share a *general*
  template, if those constants make up most of the line.  What is frequent is
  judged at several levels, since a name that stands in many lines is still a
  variable in a template that stands in many more.  A leaf may hold any number
  of general templates beside ordinary lines.

A template found in ``min_docs`` documents or more is boilerplate, and so is a
long line whose exact template is found in two.  The
document with the smallest id keeps it, so no content leaves the corpus
altogether; the line goes from all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import unused
from offerlake.llm.hashing import DIGITS, mix, release_memory, sequence_hashes, slices, word_hashes
from offerlake.session import materialize, ship_package

MIN_DOCS = 3
MIN_WORDS = 3
#: Lines of so many words do not recur by chance: two documents are enough.
LONG_WORDS = 50
LEADING = 3
#: The share of a line's words that must be constants of its template.
CONSTANT_SHARE = 0.7
#: A line whose words with digits count as variable has so many others at least, and CONSTANT_SHARE of them.
MIN_CONSTANT = 3
#: So many words of a line may vary at most: long lines that differ in more say different things.
MAX_VARIABLE = 5


def _line_batches(batches: Iterator[pa.RecordBatch], with_tokens: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            texts = pc.fill_null(batch.column(1).slice(start, stop - start), "").cast(pa.large_string())
            lines = pc.split_pattern(texts, "\n")
            bounds = np.asarray(lines.offsets, dtype=np.int64)
            hashes, first = word_hashes(lines.values, merge_digits=True)
            n = np.diff(first)
            upto = np.concatenate([[0], np.cumsum(hashes != DIGITS)])
            constant = upto[first[1:]] - upto[first[:-1]]
            literal = (constant < MIN_CONSTANT) | (constant < CONSTANT_SHARE * n) | (n - constant > MAX_VARIABLE)
            hashes[np.repeat(literal, n)] = word_hashes(lines.values.filter(pa.array(literal)))[0]
            exact = sequence_hashes(hashes, first)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            place = np.arange(len(n)) - bounds[:-1][owner]
            leaf = n.astype(np.uint64)
            for j in range(LEADING):
                leading = hashes[np.minimum(first[:-1] + j, max(len(hashes) - 1, 0))] if len(hashes) else leaf
                leaf = mix(leaf * np.uint64(0x9E3779B97F4A7C15) + leading)
            leaf = np.where(literal, exact, leaf)  # a leaf of its own, so no general template covers it
            enough = pa.array(n >= MIN_WORDS)
            columns = [
                batch.column(0).slice(start, stop - start).take(pa.array(owner)),
                pa.array(place.astype(np.int32)),
                pa.array(n.astype(np.int32)),
                pa.array(leaf.view(np.int64)),
                pa.array(exact.view(np.int64)),
            ]
            names = ["doc_id", "place", "n", "leaf", "exact"]
            if with_tokens:
                columns.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64))))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(enough)
    release_memory()


def _lines(docs: DataFrame, with_tokens: bool = False) -> DataFrame:
    """``doc_id``, ``place``, ``n`` (words), ``leaf``, ``exact`` and perhaps ``tokens`` (word hashes) of every line with enough words."""
    schema = "doc_id long, place int, n int, leaf long, exact long" + ", tokens array<long>" * with_tokens
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _line_batches(batches, with_tokens), schema)


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id`` and ``place`` (from 0) of every line to drop."""
    ship_package(docs.sparkSession)
    lines = materialize(_lines(docs), "template-lines")
    per_doc = lines.select("leaf", "exact", "n", "doc_id").distinct()
    exact = per_doc.groupBy("leaf", "exact").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"), F.min("n").alias("n"))
    exact = materialize(exact, "template-exact")

    mixed = exact.groupBy("leaf").agg(F.count("*").alias("kinds"), F.sum("docs").alias("docs"))
    mixed = materialize(mixed.where((F.col("kinds") > 1) & (F.col("docs") >= min_docs)).select("leaf"), "template-leaves")
    variants = _lines(docs, with_tokens=True).drop("n").join(mixed, "leaf")
    variants = materialize(variants.dropDuplicates(["leaf", "exact"]), "template-variants").join(
        exact.select("leaf", "exact", F.col("docs").alias("weight"), "first"), ["leaf", "exact"]
    )
    tokens = variants.select("leaf", "exact", "weight", "first", F.size("tokens").alias("n"), F.posexplode("tokens").alias("at", "token"))
    tokens = tokens.where(F.col("token") != DIGITS)
    seen = tokens.groupBy("leaf", "at", "token").agg(F.sum("weight").alias("seen")).where(F.col("seen") >= min_docs)
    # The level doubles: among a template's lines, few words but its constants reach the level of their number.
    seen = materialize(seen.select("leaf", "at", "token", F.length(F.bin("seen")).alias("level")), "template-constants")
    frequent = tokens.join(seen, ["leaf", "at", "token"]).groupBy("leaf", "exact").agg(
        F.sort_array(F.collect_list(F.struct("at", "token", "level"))).alias("pairs"),
        *[F.min(c).alias(c) for c in ("n", "weight", "first")],
    )
    at_levels = F.transform(F.array_distinct("pairs.level"), lambda v: F.filter("pairs", lambda p: p["level"] >= v))
    constants = F.filter(at_levels, lambda c: (F.size(c) > LEADING) & (F.size(c) >= CONSTANT_SHARE * F.col("n")) & (F.col("n") - F.size(c) <= MAX_VARIABLE))
    general = F.explode(F.transform(constants, lambda c: F.xxhash64(c))).alias("general")
    near = materialize(frequent.select("leaf", "exact", "weight", "first", general), "template-general")
    groups = near.groupBy("leaf", "general").agg(F.sum("weight").alias("sum"), F.max("weight").alias("most"), F.min("first").alias("first"))
    groups = materialize(groups.where(F.col("sum") >= min_docs), "template-groups")
    # A document may hold several lines of one template, so documents are counted unless one line alone has enough.
    unsure = groups.where(F.col("most") < min_docs).join(near.select("leaf", "general", "exact"), ["leaf", "general"])
    counted = lines.join(unsure.select("leaf", "exact", "general"), ["leaf", "exact"]).groupBy("leaf", "general")
    counted = counted.agg(F.countDistinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs).select("leaf", "general")
    found = groups.where(F.col("most") >= min_docs).select("leaf", "general").unionByName(counted)
    found = found.join(groups.select("leaf", "general", "first"), ["leaf", "general"])
    general_hits = near.select("leaf", "exact", "general").join(found, ["leaf", "general"]).select("leaf", "exact", "first")

    enough = F.when(F.col("n") >= LONG_WORDS, min(min_docs, 2)).otherwise(min_docs)
    hits = exact.where(F.col("docs") >= enough).select("leaf", "exact", "first").unionByName(general_hits)
    hits = materialize(hits.groupBy("leaf", "exact").agg(F.min("first").alias("first")), "template-hits")
    return lines.join(hits, ["leaf", "exact"]).where("doc_id <> first").select("doc_id", "place")


def drop_templates(docs: DataFrame, min_docs: int = MIN_DOCS, count: str = "n_dropped") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and their number as column ``count``.

    Other lines stay as they are and in order.  Null texts stay null.  A
    document may be left with an empty text; ``n_chars``, if there is one,
    follows the new text.  ``docs`` needs ``doc_id`` and ``text``; a column
    called ``count`` is replaced.  Repeated rows are one document: a line that
    only they share stays in each.
    """
    name = unused(docs, "gone")
    places_gone, is_whole = F.col(name), F.col(name).isNull()
    gone = repeated_lines(docs, min_docs).groupBy("doc_id").agg(F.collect_set("place").alias(name))
    gone = materialize(gone, "template-places")
    lines = F.split(F.col("text"), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places_gone)
    left = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    # Places grow with the corpus, so they are never broadcast.
    joined = docs.join(gone.hint("merge"), "doc_id", "left").withColumn("text", F.when(is_whole, F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(is_whole, F.col("n_chars")).otherwise(F.length("text")))
    dropped = F.when(is_whole, F.lit(0)).otherwise(F.size(places_gone)).cast("long")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != count], dropped.alias(count))


def without_templates(docs: DataFrame) -> DataFrame:
    """The documents after :func:`drop_templates`, without those that lost all their text."""
    count = unused(docs, "n_dropped")
    left = drop_templates(docs, count=count).where((F.col(count) == 0) | (F.col("text") != ""))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
