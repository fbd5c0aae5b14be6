"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  Whole passes over a source come
first; the rest is drawn by the exponential-key method of Efraimidis and
Spirakis: each document gets the key ``-ln(u) / weight`` with ``u`` uniform,
and documents are taken in key order until their words fill what is left.
``u`` is a hash of the document id, so a rerun draws the same documents.

No source is sorted as a whole.  Keys are cut into ranges of about a thousand
documents; sums per range show in which range the budget ends, and only that
range is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.common import unused, words
from offerlake.session import materialize

SOURCE_WEIGHTS = [5, 2, 1]
MAX_EPOCHS = 3
RANGE_ROWS = 1_000
#: Sampling weights: labelled good, without a label, labelled poor.
GOOD, UNKNOWN, POOR = 1.0, 0.5, 0.25


def source_targets(sizes: DataFrame, weights: list[int] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source_size`` and ``target`` per source from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn.  The
    targets share out the words of all sources by weight; no target exceeds
    ``max_epochs`` times its source, and what that leaves over goes to the
    others by weight.  Ordered by how soon a source reaches its limit, the
    full ones come first, so one running sum finds the common level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    totals = totals.withColumn("weight", weight).withColumn("most", max_epochs * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    totals = totals.withColumn("level", left / F.sum("weight").over(rest))
    common = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), common * F.col("weight"))
    return totals.select("source", "n_docs", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _sampling_key(doc_id: Column, weight: Column, least: float, seed: int) -> Column:
    """An exponential key divided by ``weight``, mapped to [0, 1) without changing its order.

    With all weights at ``least`` the mapped keys are uniform.  Larger weights
    crowd them towards 0, by at most the ratio of the weights.
    """
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(2**53)
    return 1 - F.exp(F.log(u) * least / weight)


def draw(docs: DataFrame, weight: Column, least: float, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` to rows of ``doc_id``, ``source`` and ``size`` (in words).

    ``weight`` is a column of ``least``, which is above 0, or more; a larger value
    makes a document likelier to be drawn.  No range holds many more than
    RANGE_ROWS documents times the ratio of the largest weight to ``least``.  ``taken`` is the number of words the mix takes from the
    document: ``size`` times the number of copies.  Documents that would
    overshoot the budget are passed over for later ones that fit, so a source
    misses its target by less than the smallest document left in the last
    range.  Rows with the same ``doc_id`` are drawn together.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    sized = materialize(docs.withColumn("_key", _sampling_key(F.col("doc_id"), weight, least, seed)), "mix-sizes")
    narrow = sized.select("doc_id", "source", "size", "_key")
    targets = materialize(source_targets(narrow), "mix-targets")
    plan = targets.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.ceil(F.col("n_docs") / RANGE_ROWS).alias("_ranges"),
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("_epochs"),
    ).withColumn("_left", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    at = F.floor(F.col("_key") * F.col("_ranges"))

    placed = narrow.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_range", at)
    sums = placed.groupBy("_source", "_left", "_range").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("_source").orderBy("_range"))
    last = (
        sums.withColumn("upto", running)
        .where(F.col("upto") > F.col("_left"))
        .groupBy("_source")
        .agg(F.min(F.struct("_range", (F.col("_left") - F.col("upto") + F.col("words")).alias("room"))).alias("_last"))
    )
    last = materialize(last, "mix-last-range").select(F.col("_source").alias("_s"), "_last")
    inside = placed.join(last, F.col("_source").eqNullSafe(F.col("_s"))).where(F.col("_range") == F.col("_last._range"))

    def fit(acc: Column, doc: Column) -> Column:
        fits = doc["size"] <= acc["room"]
        return F.struct(
            F.when(fits, acc["room"] - doc["size"]).otherwise(acc["room"]).alias("room"),
            F.when(fits, F.concat(acc["ids"], F.array(doc["doc_id"]))).otherwise(acc["ids"]).alias("ids"),
        )

    picks = inside.groupBy("_source").agg(
        F.sort_array(F.collect_list(F.struct("_key", "doc_id", "size"))).alias("rows"), F.min("_last").alias("_last")
    )
    nothing = F.array().cast("array<bigint>")
    start = F.struct(F.col("_last.room").alias("room"), nothing.alias("ids"))
    picks = picks.select(
        F.col("_source").alias("_p"),
        F.col("_last._range").alias("_end"),
        F.aggregate("rows", start, fit, lambda acc: acc["ids"]).alias("_picked"),
    )
    final = materialize(plan.join(picks, F.col("_source").eqNullSafe(F.col("_p")), "left"), "mix-plan")

    drawn = sized.join(final, F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.col("_end").isNull() | (at < F.col("_end")) | ((at == F.col("_end")) & F.array_contains("_picked", F.col("doc_id")))
    copies = F.col("_epochs") + F.when(within & (F.col("_left") > 0), 1).otherwise(0)
    return drawn.select(
        *own, "source_size", "target", copies.cast("int").alias("copies"), (F.col("size") * copies).cast("long").alias("taken")
    )


def mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw from documents, good ones first: weight 1 if labelled good, 1/4 if poor, 1/2 without a label.

    Takes ``doc_id``, ``source`` and ``text`` (null: no words) and returns the
    columns of :func:`draw`.  Only sizes are shuffled, never texts.
    """
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    weight = F.when(F.col("_quality") == 1, GOOD).when(F.col("_quality") == 0, POOR).otherwise(UNKNOWN)
    return draw(sizes.join(known, "doc_id", "left"), weight, POOR).drop("_quality")


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    name = unused(docs, "copies")
    copies = mix(docs, labels).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias(name))
    copies = materialize(copies, "mix-copies")
    own = [F.col(f"`{c}`") for c in docs.columns]
    repeated = docs.join(copies, "doc_id").select(*own, F.explode(F.sequence(F.lit(1), F.col(name))).alias(name))
    return repeated.select(*own)
