r"""Format conversations as training windows with a loss mask.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside roles and texts get
a backslash after their first character (``<\|end|>``; one more where there are some already), so no text can
end a turn, and reading back takes it out again.

Long conversations are cut into windows of whole turns.  Running sums of the
turns' tokens choose the cuts.  Each window starts with the system turn, if the
conversation opens with one, and with the last turns of the window before, as
far as they fit a limit.  The loss mask covers the texts of assistant turns;
repeated ones are left out, so each text is learned once.

A conversation is handled in segments of 1,024 turn numbers, which tasks
process apart, so none has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What a chat template or tokenizer may take for a mark, besides the three above.
FOREIGN = ["<s>", "</s>", "[INST]", "[/INST]"]
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: Tokens that a turn's marks and role take.
MARK_TOKENS = 5
SEGMENT = 1024

_RESTS = "|".join(r"\Q" + s[1:] + r"\E" for s in [TURN, TEXT, END, *FOREIGN])


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_RESTS})", "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Words, digits and other marks: about what subword tokenizers make of common text."""
    return F.regexp_count(text, F.lit(r"\p{L}+|[^\p{L}\x20\x09-\x0D]"))


def _with_system_turns(turns: DataFrame) -> DataFrame:
    """``turns``, and the opening system turn once more (``again``) for every later segment of its conversation."""
    later = turns.where("segment > 0").select("conv_id", F.col("segment").alias("later")).distinct()
    opening = turns.join(later.select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id")
    opening = opening.agg(F.min(F.struct("turn", "role", "text", "segment")).alias("t")).where("t.role = 'system'")
    more = later.join(opening, "conv_id").where("later > t.segment").select("conv_id", "t.turn", "t.role", "t.text", F.col("later").alias("segment"))
    return turns.withColumn("again", F.lit(False)).unionByName(more.withColumn("again", F.lit(True)))


def format_conversations(
    turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS, tokens: Column | None = None
) -> DataFrame:
    """One row per window: ``conv_id``, ``segment`` and ``window`` (their order), ``text``, ``loss`` and ``n_repeated``.

    ``loss`` lists the spans to learn, ``start`` and ``length`` in code points
    of ``text``; ``n_repeated`` is the number of leading turns that an earlier window has too.
    ``tokens`` counts the tokens of the column ``text``; by default they are estimated.
    A window has at most ``window_tokens`` unless a single turn is too long to fit.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn
    comes first, null roles and texts count as empty, and turns with the same
    number are ordered by role and text.  Repeated rows are turns of their own.
    """
    segment = F.floor(F.coalesce("turn", F.lit(0)) / SEGMENT)
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = _with_system_turns(turns.select("conv_id", "turn", *filled, F.greatest(segment, F.lit(0)).alias("segment")))

    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    by_turn = Window.partitionBy("conv_id", "segment").orderBy(F.desc("again"), "turn", "role", "text")
    counted = turns.select(
        "conv_id",
        "segment",
        "again",
        "role",
        F.row_number().over(by_turn).alias("place"),
        F.concat(head, escaped(F.col("text")), F.lit(END)).alias("piece"),
        F.length(head).alias("start"),
        ((estimated_tokens(F.col("text")) if tokens is None else tokens) + MARK_TOKENS).alias("tokens"),
    )
    by_place = Window.partitionBy("conv_id", "segment").orderBy("place")
    system = (F.col("place") == 1) & (F.col("role") == "system")
    counted = counted.withColumn("upto", F.sum("tokens").over(by_place)).withColumn("system", F.first(F.when(system, F.col("tokens")).otherwise(0)).over(by_place))
    # Turns that end in the same stretch of this length take at most two stretches; longer turns stand alone.
    stretch = F.greatest(F.floor((window_tokens - history_tokens - F.col("system")) / 2), F.lit(1))
    at = F.when(system, 0).otherwise(F.floor((F.col("upto") - F.col("system") - 1) / stretch))
    counted = counted.withColumn("at", at).withColumn("long", ~system & (F.col("tokens") > stretch))
    new = F.col("long") | F.lag("long", 1, False).over(by_place) | (F.col("at") != F.lag("at", 1, -1).over(by_place))
    counted = counted.withColumn("window", F.sum(new.cast("int")).over(by_place))

    learned = (F.col("role") == "assistant") & ~F.col("again")
    turn = F.struct("place", "piece", "start", learned.alias("learned"), "again", "tokens", "upto", system.alias("system"))
    windows = counted.groupBy("conv_id", "segment", "window").agg(F.sort_array(F.collect_list(turn)).alias("own"))
    by_window = Window.partitionBy("conv_id", "segment").orderBy("window")
    opening = F.first(F.filter(F.slice("own", 1, 1), lambda t: t["system"])).over(by_window)
    windows = windows.select("*", F.lag("own").over(by_window).alias("before"), opening.alias("opening"))
    recent = F.filter("before", lambda t: ~t["system"] & (F.element_at("before", -1)["upto"] - t["upto"] + t["tokens"] <= history_tokens))
    repeated = F.when(F.col("before").isNull(), F.filter("own", lambda t: t["again"])).otherwise(F.concat("opening", recent))
    windows = windows.withColumn("repeated", F.transform(repeated, lambda t: t.withField("learned", F.lit(False))))
    windows = windows.withColumn("turns", F.concat("repeated", F.filter("own", lambda t: ~t["again"])))
    length_before = lambda i: F.aggregate(F.slice("turns", 1, i), F.lit(0), lambda n, t: n + F.length(t["piece"]))
    text_length = lambda t: F.length(t["piece"]) - t["start"] - len(END)
    spans = F.transform("turns", lambda t, i: F.struct((length_before(i) + t["start"]).alias("start"), text_length(t).alias("length"), t["learned"].alias("learned")))
    loss = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"]))
    return windows.select("conv_id", "segment", "window", F.array_join("turns.piece", "").alias("text"), loss.alias("loss"), F.size("repeated").alias("n_repeated"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of ``role`` and ``text`` as they were before formatting."""
    pieces = F.filter(F.split(text, r"\Q" + TURN + r"\E"), lambda p: p != "")
    role = lambda p: F.substring_index(p, TEXT, 1)
    rest = lambda p: F.substr(p, F.length(role(p)) + len(TEXT) + 1, F.length(p) - F.length(role(p)) - len(TEXT) - len(END))
    return F.transform(pieces, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(rest(p)).alias("text")))


def read_learned(text: Column, loss: Column) -> Column:
    """The texts under the loss mask as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"])))


def describe(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all text under the loss mask, in order.  A conversation's
    text comes together in one row here, unlike in :func:`format_conversations`.
    """
    windows = format_conversations(turns)
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.lit(2**31 - 1))
    windows = windows.select("conv_id", "segment", "window", new.alias("new"), read_learned(F.col("text"), F.col("loss")).alias("learned"), F.length("text").alias("chars"))
    said = F.array_join(F.transform("new", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("segment", "window", said.alias("said"), F.array_join("learned", "").alias("learned"))
    whole = windows.groupBy("conv_id").agg(
        F.sum(F.size("new")).alias("n_turns"), F.sort_array(F.collect_list(part)).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
