"""Quality rules whose cutoffs carry a guarantee on labelled documents.

Each rule rejects a document when one statistic of its text exceeds a cutoff.
Cutoffs are not guessed: labelled documents are held out, and for every rule
and stratum (language) the strictest cutoff is taken that an exact binomial
test certifies.  With ``risk`` split over the rules and ``error`` split over
all rules and strata (Bonferroni), the chance is at most ``error`` that any
stratum loses more than ``risk`` of its good documents.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import text_or_empty, words
from offerlake.session import materialize

#: Rule name -> cutoffs from strict to loose.  Statistics are shares of the
#: document's words or lines, and the mean length of its words.
RULES = {
    "symbols": [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0],
    "repeated_words": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "repeated_lines": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "word_length": [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
}
RISK = 0.02
ERROR = 0.05
MIN_WORDS = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_lines`` and ``n_repeat_words``.

    A null text counts as empty.  ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the text: windows are
    hashed and sorted with their positions, equal neighbours are repeats, and
    each repeat covers up to three words not covered by the next one.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    body = text_or_empty(F.col(f"`{text}`"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\x0c\r", "    "))) > 0)
    step = docs.select(*kept, words(F.col(f"`{text}`")).alias("_w"), lines.alias("_l"), body.alias("_t"))
    w = F.col("_w")
    windows = F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    step = step.select(
        *kept,
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        (F.length("_t") - F.length(F.regexp_replace("_t", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(windows, 1, F.greatest(F.size("_w") - 2, F.lit(0)))).alias("_s"),
    )
    s = F.col("_s")
    same = lambda x, other: F.coalesce(x["h"] == F.get(s, other)["h"], F.lit(False))
    repeats = F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
    step = step.withColumn("_r", F.sort_array(repeats)).drop("_s")
    r = F.col("_r")
    covered = F.aggregate(
        F.transform(r, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(r, i + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    found = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")]
    # A generator, so that a later filter on a statistic does not pull its whole computation into the filter.
    once = F.inline(F.array(F.struct(*found, covered.cast("long").alias("n_repeat_words"))))
    return step.select(*kept, once)


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def scores() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / n,
        "repeated_words": F.col("n_repeat_words") / n,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / n,
    }


def _log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1: Stirling's series at x + 8, stepped back down."""
    y = x + 8.0
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    series = series + 1 / (1260 * F.pow(y, F.lit(5.0))) - 1 / (1680 * F.pow(y, F.lit(7.0)))
    below = x
    for k in range(1, 8):
        below = below * (x + float(k))
    return series - F.log(below)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), or 1 where k is at or above the mean.

    Below the mean the terms shrink from k downwards, so summing them over
    forty standard deviations loses nothing that a double can hold.
    """
    n, k = n.cast("double"), k.cast("double")
    log_term = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    steps = F.least(k, F.ceil(40 * F.sqrt(n * p * (1 - p)) + 40)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        i = k - j + 1
        term = acc["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    down = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(down, start, add, lambda acc: acc["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(log_term) * total)


def certified_cutoffs(
    labelled: DataFrame, rules: dict[str, list[float]] = RULES, risk: float = RISK, error: float = ERROR
) -> DataFrame:
    """One row per stratum, one column per rule: its certified cutoff, or null if none is certified.

    ``labelled`` holds good documents that no cutoff was fitted to, with the
    columns ``stratum`` and the statistics of :func:`with_statistics`.
    Candidates are tested from loose to strict, so one sequence needs no
    correction of its own; rules and strata are corrected for.
    """
    def exceeded(score: Column, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: score > c))

    by_rule = [
        F.struct(F.lit(name).alias("rule"), exceeded(scores()[name], cuts).alias("bin")) for name, cuts in rules.items()
    ]
    counts = materialize(
        labelled.select("stratum", F.explode(F.array(*by_rule)).alias("x")).groupBy("stratum", "x.rule", "x.bin").count(),
        "quality-counts",
    )
    tests = max(1, counts.select("stratum").distinct().count() * len(rules))
    bins = counts.groupBy("stratum", "rule").agg(
        F.collect_list(F.struct("bin", "count")).alias("bins"), F.sum("count").alias("n")
    )
    grid = F.create_map(*[x for name, cuts in rules.items() for x in (F.lit(name), F.array(*[F.lit(float(c)) for c in cuts]))])

    def rejected(j: Column) -> Column:
        over = F.filter("bins", lambda b: b["bin"] > j)
        return F.aggregate(over, F.lit(0).cast("long"), lambda total, b: total + b["count"])

    tested = F.transform(grid[F.col("rule")], lambda c, j: F.struct(c.alias("cutoff"), rejected(j).alias("k")))
    candidates = materialize(
        bins.select("stratum", "rule", "n", F.inline(tested)).select("stratum", "rule", "n", "cutoff", "k"), "quality-candidates"
    )
    certified = binomial_tail(F.col("n"), F.col("k"), risk / len(rules)) <= error / tests
    return (
        candidates.groupBy("stratum").pivot("rule", list(rules)).agg(F.min(F.when(certified, F.col("cutoff"))))
    )


def stratum(docs: DataFrame, column: str = "lang") -> Column:
    """The stratum of a document; null and empty values share one."""
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def _judged(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of every document as one struct ``row``, its statistics, ``base_failed`` and ``kept``.

    The struct keeps columns of any name apart from those computed here.  The
    statistics are written once.  All good labels are joined to them, so no
    text is shuffled to find the labelled documents.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    measured = with_statistics(docs.select("doc_id", "text", stratum(docs).alias("stratum"), row))
    measured = materialize(measured.select("doc_id", "stratum", "row", *STATISTICS), "quality-statistics")
    good = labels.where("quality = 1").select("doc_id").distinct()
    labelled = measured.where(~base_failed()).select("doc_id", "stratum", *STATISTICS)
    cuts = materialize(certified_cutoffs(labelled.join(good, "doc_id", "left_semi")), "quality-cutoffs")
    judged = measured.join(cuts.select("stratum", *[F.col(r).alias(f"cut_{r}") for r in RULES]), "stratum", "left")
    passes = F.lit(True)
    for name, score in scores().items():
        passes = passes & F.coalesce(score <= F.col(f"cut_{name}"), F.lit(True))
    return judged.select("row", *STATISTICS, base_failed().alias("base_failed"), (~base_failed() & passes).alias("kept"))


def judge(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the text statistics, ``base_failed`` and ``kept`` to every document.

    A document is kept if it passes the fixed rules and exceeds no certified
    cutoff of its stratum.  Strata without enough labelled documents have no
    certified cutoff and lose nothing beyond the fixed rules.  Null and empty
    texts have no words and fail.  ``docs`` needs ``doc_id``, ``text`` and
    ``lang``; an empty table gives an empty result.  ``columns`` names the
    columns of ``docs`` to return; the default is all.  One that is called like
    a column added here gives way to it.  Repeated rows are judged alike, each.
    """
    added = [*STATISTICS, "base_failed", "kept"]
    own = [c for c in columns or docs.columns if c.lower() not in added]
    return _judged(docs, labels, own).select("row.*", *added)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns only."""
    return _judged(docs, labels, docs.columns).where("kept").select("row.*")
