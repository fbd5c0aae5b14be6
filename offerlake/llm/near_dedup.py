"""Near-duplicate documents by fast similarity sketching and exact verification.

A document is the set of its five-word shingles; documents whose sets have a
Jaccard similarity of 0.75 or more are linked, and linked documents form a
class.  The steps:

1. *Sketch.*  Rounds of hashing drop every shingle into one of 128 bins with
   a value that grows by round; each bin keeps its smallest value.  After the
   random rounds, one round per bin fills what is still empty, so every
   coordinate is set even for a document with one shingle, and two sketches
   agree in a share of coordinates that concentrates around the similarity.
2. *Band.*  Documents that agree in one of 32 bands of four coordinates are
   candidates.  A pair at the threshold is missed with a chance of 5 in a
   million.  Equal sets count as one candidate from here on.
3. *Rule out.*  A document that holds more than a quarter of its shingles
   alone among all candidates cannot reach the threshold with anyone.
4. *Verify.*  In each band bucket, all others are compared with the member
   that meets most candidates, the hub.  Members still in another class are
   then compared with those bucket mates that remain possible.  Which parts of
   the hub a set lacks is kept as 256 bits: two sets that lack different parts
   share little of the hub, and outside it they share at most the smaller of
   their parts that are not lone.  So copies of one text that each changed
   elsewhere are told apart without comparing them.  All comparisons use the
   full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.components import connected_components
from offerlake.llm.hashing import mix, release_memory, shingle_sets, slices
from offerlake.session import materialize, ship_package

BINS = 128
BANDS = 32
THRESHOLD = 75  # per cent
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(shingles: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates per set; sets without shingles keep the empty value."""
    n_sets = len(first) - 1
    out = np.full(n_sets * bins, _EMPTY)
    owner = np.repeat(np.arange(n_sets), np.diff(first))
    low = np.uint64((1 << 48) - 1)
    for turn in range(2 * bins):
        if not len(owner):
            break
        hashed = mix(shingles + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        into = (hashed >> np.uint64(48)).astype(np.int64) % bins if turn < bins else turn - bins
        np.minimum.at(out, owner * bins + into, (np.uint64(turn) << np.uint64(48)) | (hashed & low))
        open_sets = (out.reshape(n_sets, bins) == _EMPTY).any(axis=1)
        still = open_sets[owner]
        shingles, owner = shingles[still], owner[still]
    return out.reshape(n_sets, bins)


def band_keys(sketch: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band; different bands never share keys but by chance."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in slices(texts):
            shingles, first = shingle_sets(texts.slice(start, stop - start))
            sizes = np.diff(first)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(11)), dtype=np.uint64)])
            set_id = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            keys = band_keys(sketches(shingles, first)).view(np.int64)
            short = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(start, stop - start),
                    pa.array(set_id),
                    pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(short)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel())),
                ],
                names=["doc_id", "set_id", "n", "shingles", "bands"],
            )
    release_memory()


def _cells(shingles: Column) -> list[Column]:
    """Four numbers whose 256 bits tell which cells the shingles fall into."""
    one = F.lit(1).cast("long")
    bit = lambda s: F.call_function("shiftleft", one, s.bitwiseAND(F.lit(63)))
    word = lambda s: F.call_function("shiftright", s, F.lit(6)).bitwiseAND(F.lit(3))
    in_word = lambda i: F.aggregate(F.filter(shingles, lambda s: word(s) == i), F.lit(0).cast("long"), lambda bits, s: bits.bitwiseOR(bit(s)))
    return [in_word(i).alias(f"lacks{i}") for i in range(4)]


def _only_second(a: Column, b: Column) -> Column:
    """How many cells lack something in ``b`` and nothing in ``a``."""
    return sum((F.bit_count(b[f"lacks{i}"].bitwiseAND(F.bitwise_not(a[f"lacks{i}"]))) for i in range(4)), F.lit(0))


def _compared(pairs: DataFrame, sets: DataFrame, *more: Column) -> DataFrame:
    """``both``, the number of shared shingles, and ``near``, whether the threshold is reached, for pairs ``(a, b)`` of set ids.

    ``more`` are columns made of the sets ``s_a`` and ``s_b``.
    """
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b")).cast("long")
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), both.alias("both"), *more)
    return compared.withColumn("near", 100 * F.col("both") >= THRESHOLD * (F.col("n") - F.col("both"))).drop("n")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` of the class and ``kept``
    marks that document.  Texts without words (null, empty, white space) are
    in a class of their own.  ``docs`` needs ``doc_id`` and ``text``.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, set_id long, n long, shingles array<int>, bands array<long>"
    rows = materialize(docs.select("doc_id", "text").mapInArrow(_sketch_batches, schema), "near-sketches")
    filled = rows.where("n > 0")
    groups = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"))

    banded = filled.select("set_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo <> hi")
    members = materialize(banded.join(shared.select("key"), "key").distinct(), "near-members")
    mates = members.groupBy("key").agg(F.count("*").alias("mates"))
    meets = members.join(mates, "key").groupBy("set_id").agg(F.sum("mates").alias("meets"))

    chosen = groups.join(meets, "set_id").select(F.col("first").alias("doc_id"), "set_id", "meets")
    sets = materialize(filled.join(chosen, ["doc_id", "set_id"]).select("set_id", "n", "shingles", "meets"), "near-sets")
    alone = sets.select("set_id", F.explode("shingles").alias("s")).groupBy("s").agg(
        F.min("set_id").alias("lo"), F.max("set_id").alias("hi")
    )
    alone = alone.where("lo = hi").groupBy(F.col("lo").alias("set_id")).agg(F.count("*").alias("alone"))
    common = F.col("n") - F.coalesce("alone", F.lit(0))
    able = sets.select("set_id", "n", "meets").join(alone, "set_id", "left").withColumn("common", common)
    able = materialize(able.where(f"100 * common >= {THRESHOLD} * n").select("set_id", "n", "common", "meets"), "near-able")
    sets = sets.select("set_id", "n", "shingles")

    members = materialize(members.join(able, "set_id"), "near-members")
    hubs = members.groupBy("key").agg(F.max(F.struct("meets", "set_id"))["set_id"].alias("hub"))
    members = members.join(hubs, "key")
    spokes = members.where("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    spokes = materialize(_compared(spokes, sets, *_cells(F.array_except("s_b", "s_a"))), "near-spokes")
    links = spokes.where("near").select("a", "b")

    linked = connected_components(links)
    own = F.coalesce("component", "set_id")
    members = members.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", own)
    mains = members.where("set_id = hub").select("key", F.col("component").alias("main"))
    inside = spokes.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.col("both").alias("inside"), *[f"lacks{i}" for i in range(4)])
    members = materialize(members.join(inside, ["set_id", "hub"]).join(mains, "key"), "near-spoke-members")
    size_class = lambda n: F.floor(F.log(n.cast("double")) / F.log(F.lit(1.05)))
    most = F.greatest(F.col("n") * 0.75, F.col("common") * (1 + 100 / THRESHOLD) - F.col("n"))
    outside = (F.col("common") - F.col("inside")).alias("outside")
    facts = F.struct("set_id", "n", "inside", outside, "component", *[f"lacks{i}" for i in range(4)])
    apart = members.where("component <> main").select(
        "key",
        F.explode(F.sequence(size_class(F.greatest(F.col("n") * 0.75, F.lit(1.0))), size_class(F.greatest(most, F.lit(1.0))))).alias("class"),
        facts.alias("u"),
    )
    others = members.select("key", size_class(F.col("n")).alias("class"), facts.alias("x"))
    u, x = F.col("u"), F.col("x")
    inside_most = F.least(u["inside"] - _only_second(u, x), x["inside"] - _only_second(x, u))
    shared_most = inside_most + F.least("u.outside", "x.outside")
    possible = 100 * shared_most >= THRESHOLD * (F.col("u.n") + F.col("x.n") - shared_most)
    rest = apart.join(others, ["key", "class"]).where((F.col("u.component") != F.col("x.component")) & possible)
    rest = rest.select(F.least("u.set_id", "x.set_id").alias("a"), F.greatest("u.set_id", "x.set_id").alias("b")).distinct()
    more = materialize(_compared(rest, sets).where("near").select("a", "b"), "near-links")
    if not more.isEmpty():
        linked = connected_components(links.union(more))

    classes = groups.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", own)
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("set_id", "component_id")
    found = rows.select("doc_id", "set_id", "n").join(classes, "set_id", "left")
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), component_id.alias("component_id"), (F.col("doc_id") == component_id).alias("kept")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that :func:`near_duplicates` finds to be copies of an earlier one."""
    copies = materialize(near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
