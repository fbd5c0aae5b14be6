"""Find personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Masking those is not always enough: if a word hardly occurs in texts without
one particular address, it still points to the person.  Each distinct value is
a protected entity.  Over the whole corpus, a word of its texts discloses

    pmi(entity, word) / information(entity)
      = log(p(entity | word) / p(entity)) / -log p(entity)

of the entity's identity.  Words at or above the disclosure threshold are
found as well, wherever they stand, also in texts without the entity, and can
be replaced by a general term.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import text_or_empty, unused
from offerlake.session import materialize

KINDS = ["email", "ip", "card", "phone", "term"]
#: What stands in a sanitised text for private data of each kind.
GENERAL = {kind: f"[{kind}]" for kind in KINDS}
#: Different texts in which a word must accompany the entity.
MIN_SUPPORT = 3
DISCLOSURE = 0.9

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive, and started only where a run of their characters starts or the last match ended: that finds the same
#: matches as the plain patterns, in linear time on long runs.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text may hold a match at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: A word is a run of letters with their marks; terms have three characters or more.
_NO_LETTER = r"[^\p{L}\p{M}]"
MIN_LETTERS = 3
_SPANS = "array<struct<value:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, 9 taken off above 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    total = F.aggregate(each, F.lit(0), lambda acc, d: acc + F.coalesce(F.when(d > 9, d - 9).otherwise(d), F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when((n >= 13) & (n <= 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return (n >= 9) & (n <= 15)
    return F.lit(True)


def _matches(pattern: Column, text: Column) -> Column:
    """All matches with their place in code points, from the text's pieces between the matches."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, 0)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["0"])
        end = begin + F.length(x["1"])
        span = F.struct(x["1"].alias("value"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.transform(found, lambda m, i: F.struct(F.get(between, i).alias("0"), m.alias("1")))
    return F.aggregate(pairs, start, add, lambda acc: acc["spans"])


def spans_of(kind: str, text: Column) -> Column:
    """All valid matches of one pattern."""
    spans = F.filter(_matches(F.lit(PATTERNS[kind]), text), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPANS))


def _with_context(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``context``, a hash of the text."""
    return docs.select("doc_id", text_or_empty(F.col("text")).alias("text")).withColumn("context", F.xxhash64("text"))


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``context`` (a hash of the text) and one array of spans per pattern; a null text counts as empty."""
    return _with_context(docs).select("doc_id", "context", *[spans_of(kind, F.col("text")).alias(kind) for kind in PATTERNS])


def _terms(text: Column) -> Column:
    """The distinct words of a text, lower-cased, without those inside e-mail addresses."""
    text = text_or_empty(text)
    open_text = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.split(F.lower(open_text), _NO_LETTER + "+"))


def disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float = DISCLOSURE, support: int = MIN_SUPPORT) -> DataFrame:
    """``term``: every word that discloses an entity.

    Words that share fewer than ``support`` different texts with an entity
    prove nothing, however often those texts were copied.
    """
    values = F.array_distinct(F.concat(*[F.col(f"{kind}.value") for kind in PATTERNS]))
    mentions = found.select("doc_id", "context", F.explode(values).alias("value"))
    rows = mentions.groupBy(F.xxhash64("value").alias("entity"), "context", "doc_id").agg(F.count("*").alias("rows"))
    # One document stands for all copies of its text; its own repeated rows share the weight.
    texts = rows.groupBy("entity", "context").agg(F.sum("rows").alias("copies"), F.min(F.struct("doc_id", "rows")).alias("d"))
    texts = texts.select("entity", "context", "copies", "d.*")
    texts = materialize(texts, "private-texts")
    alone = texts.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("entities")).where(F.col("texts") >= support)
    alone = materialize(alone.select("entity", "entities"), "private-known")
    share = F.struct("entity", (1 / F.col("rows")).alias("text"), (F.col("copies") / F.col("rows")).alias("copies"))
    known = texts.join(alone, "entity").groupBy("doc_id", "context").agg(F.collect_list(share).alias("known"))
    known = materialize(known, "private-contexts")
    near = _with_context(docs).join(known, ["doc_id", "context"]).select("known", F.explode(_terms(F.col("text"))).alias("term"))
    near = near.where(F.length("term") >= MIN_LETTERS).select("term", F.inline("known"))
    joint = near.groupBy("entity", "term").agg(F.round(F.sum("text")).alias("texts"), F.round(F.sum("copies")).alias("both"))
    joint = materialize(joint.where(F.col("texts") >= support).select("entity", "term", "both"), "private-pairs")
    if joint.isEmpty():
        return joint.select("term")
    spoken = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("spoken"))
    total = float(max(docs.count(), 2))
    given = F.least(F.col("both") / F.col("spoken"), F.lit(1.0))
    prior = F.least(F.col("entities") / total, F.lit(0.5))
    told = joint.join(alone, "entity").join(spoken, "term").where(F.log(given / prior) / -F.log(prior) >= threshold)
    return materialize(told.select("term").distinct(), "private-told")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``context`` and ``term``, the spans of all occurrences of the terms; repeated rows once."""
    spoken = docs.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
    spoken = materialize(spoken.groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "private-spoken")
    one_of = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{M}])"))
    found = _with_context(docs).join(spoken, "doc_id").select("doc_id", "context", _matches(one_of, F.col("text")).alias("term"))
    return found.dropDuplicates(["doc_id", "context"])


def _found(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``context`` and the spans of each kind; terms inside other private data are not listed again."""
    found = materialize(find_entities(docs), "private-entities")
    terms = disclosing_terms(found, docs)
    if terms.isEmpty():
        return found.select("doc_id", "context", *PATTERNS, F.array().cast(_SPANS).alias("term"))
    found = found.join(materialize(term_spans(docs, terms), "private-terms"), ["doc_id", "context"], "left")
    others = F.concat(*PATTERNS)
    apart = F.filter("term", lambda t: ~F.exists(others, lambda o: (t["start"] < o["end"]) & (o["start"] < t["end"])))
    return found.select("doc_id", "context", *PATTERNS, F.coalesce(apart, F.array().cast(_SPANS)).alias("term"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, per kind of KINDS, an array of spans (value, start, end) in order of their start.

    A null text counts as empty.  Repeated rows stay, each with its spans.
    """
    return _found(docs).drop("context")


def describe(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans of the kinds, comma-joined."""
    return F.concat_ws(",", *[_described(kind) for kind in kinds])


def _described(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span (start, end, word), sorted by start, replaced by its word; of overlapping spans the first names the word."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], before, s["word"])).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, add, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def _named(kind: str, word: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(word).alias("word")))


def sanitise(docs: DataFrame, general: dict[str, str] = GENERAL) -> DataFrame:
    """``docs`` with all private data and disclosing terms in ``text`` replaced by the general word of their kind.

    One word stands for all terms, so it tells nothing about a single entity.
    Null texts stay null, and repeated rows stay.
    """
    context, spans = unused(docs, "context"), unused(docs, "spans")
    named = F.concat(*[_named(kind, general[kind]) for kind in KINDS])
    found = _found(docs).select("doc_id", F.col("context").alias(context), F.array_sort(named).alias(spans))
    found = materialize(found.where(F.size(spans) > 0).dropDuplicates(["doc_id", context]), "private-spans")
    rows = docs.withColumn(context, F.xxhash64(text_or_empty(F.col("text")))).join(found, ["doc_id", context], "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col(spans)))
    return rows.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
