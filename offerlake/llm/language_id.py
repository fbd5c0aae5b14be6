"""Label the languages of a text, span by span.

Every word gets a score per language from its character trigrams.  The script
of its first letter narrows the candidates: languages that do not use that
script are out.  A Viterbi search over the words then finds the best sequence
of languages, where each switch costs a penalty, so single odd words do not
break a span but a foreign passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.hashing import slices
from offerlake.session import ship_package

#: Documents to learn from, at most about so many, chosen by a hash of their id.
SAMPLE_DOCS = 8_000
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 15
BATCH_BYTES = 8 << 20
UNKNOWN = "und"
#: First code points of Unicode ranges and the script that starts there; "" holds no letters of interest.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other Asian"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3130, "Hangul"), (0x3190, "Kana"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_CODES = np.array([_NAMES.index(name) for _, name in SCRIPTS])


def _vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words, the code of every word in order, and each text's first word."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    coded = split.values.dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices, dtype=np.int64), np.asarray(split.offsets, dtype=np.int64)


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram of the space-padded words, and each word's first one."""
    # Two spaces at the end, so that even an empty word has a trigram.
    space, spaces, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", "  ", ""))
    padded = pc.binary_join_element_wise(space, words, spaces, nothing)
    bounds = np.frombuffer(padded.buffers()[1], np.int64)[: len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[: bounds[-1]].astype(np.uint32)
    hashed = (data[:-2] * np.uint32(961) + data[1:-1]) * np.uint32(2654435761) + data[2:] * np.uint32(40503 * 977)
    # The last two places of a word would reach into the next one.
    inside = np.ones(len(data), dtype=bool)
    inside[bounds[1:] - 1] = inside[bounds[1:] - 2] = False
    return (hashed >> np.uint32(17))[inside[: len(hashed)]].astype(np.int64), bounds[:-1] - 2 * np.arange(len(words))


def _scripts(words: pa.Array) -> np.ndarray:
    """Script of each word's first letter, -1 for words without letters."""
    letters = pc.replace_substring_regex(words, r"[^\p{L}]+", "")
    first = pc.utf8_slice_codeunits(letters, 0, 1).to_pylist()
    codes = np.fromiter((ord(c) if c else -1 for c in first), np.int64, len(first))
    return np.where(codes < 0, -1, _CODES[np.searchsorted(_STARTS, codes, "right") - 1])


@dataclass
class LanguageModel:
    languages: list[str]
    log_p: np.ndarray  # buckets x languages
    uses: np.ndarray  # scripts x languages

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-likelihood of each word per language, 0 for the best one; all 0 for words without letters."""
        if not len(words):
            return np.zeros((0, len(self.languages)), np.float32)
        buckets, first = _trigrams(words)
        scores = np.add.reduceat(self.log_p[buckets], first, axis=0)
        script = _scripts(words)
        scores = np.where(self.uses[script] | ~self.uses[script].any(axis=1, keepdims=True), scores, -1e4)
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -1e4)
        scores[script < 0] = 0
        return scores.astype(np.float32)


def train(docs: DataFrame, sample: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of documents; None without any labelled text."""
    ship_package(docs.sparkSession)
    known = docs.where("text is not null and lang is not null")
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(1)).to_pylist():
                words, codes, _ = _vocabulary(batch.column(0).filter(pc.equal(batch.column(1), lang)))
                if not len(words):
                    continue
                times = np.bincount(codes, minlength=len(words))
                buckets, first = _trigrams(words)
                each = np.repeat(times, np.diff(np.append(first, len(buckets))))
                script = _scripts(words)
                seen = np.bincount(buckets, each, BUCKETS), np.bincount(script[script >= 0], times[script >= 0], len(_NAMES))
                for kind, counts in enumerate(seen):
                    at = np.flatnonzero(counts)
                    columns = [[lang] * len(at), [kind] * len(at), at, counts[at].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "kind", "at", "n"])

    counts = known.select("text", "lang").mapInArrow(count, "lang string, kind long, at long, n long")
    rows = counts.groupBy("lang", "kind", "at").agg(F.sum("n").alias("n")).toPandas()  # buckets x languages at most
    languages = sorted(rows["lang"].unique())
    if not languages:
        return None
    grams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(_NAMES) + 1, len(languages)))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        for kind, into in ((0, grams), (1, scripts)):
            part = own[own["kind"] == kind]
            into[part["at"], i] = part["n"]
    log_p = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
    return LanguageModel(languages, log_p, scripts > 0.01 * scripts.sum(axis=0))


def best_languages(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word; ``scores`` holds one row per word, ``first`` each text's first word.

    All texts advance together, longest first, so each step is one operation
    on those that still have words.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts longer than the step
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    came_from = np.zeros(len(scores), np.int16)  # the best language so far, for those who switch
    stayed = np.ones(scores.shape, dtype=bool)
    for i in range(steps):
        k = active[i]
        at, now = starts[:k] + i, total[:k]
        if i:
            best = now.argmax(axis=1)
            switched = now[np.arange(k), best][:, None] - penalty
            came_from[at], stayed[at] = best, now >= switched
            now = np.maximum(now, switched)
        now = now + scores[at]
        total[:k] = now - now.max(axis=1, keepdims=True)
    out = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for i in range(steps - 1, -1, -1):
        at = starts[: active[i]] + i
        own = state[: active[i]]
        out[at] = own
        state[: active[i]] = np.where(stayed[at, own], own, came_from[at])
    return out


SPANS = "doc_id long, lang string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` for every document.

    ``lang`` is the language with the most words that hold letters, and
    ``score`` its share of them.  Null texts and texts without letters are
    ``und`` with score 0 and no spans, and so is every text without a model.
    """
    ship_package(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), BATCH_BYTES):
                words, codes, first = _vocabulary(batch.column(1).slice(start, stop - start))
                letters = (_scripts(words) >= 0)[codes] if len(words) else np.zeros(0, dtype=bool)
                n = stop - start
                if model is None:
                    letters[:] = False
                    path, names = np.zeros(len(codes), np.int16), [UNKNOWN]
                else:
                    path, names = best_languages(model.word_scores(words)[codes], first), model.languages
                owner = np.repeat(np.arange(n), np.diff(first))
                votes = np.bincount(owner[letters] * len(names) + path[letters], minlength=n * len(names)).reshape(n, -1)
                total = votes.sum(axis=1)
                lang = np.where(total > 0, np.array(names, dtype=object)[votes.argmax(axis=1)], UNKNOWN)
                new = np.ones(len(path), dtype=bool)
                new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
                new &= (total > 0)[owner]
                at = np.flatnonzero(new)
                ends = np.minimum(np.append(at[1:], len(path)), first[1:][owner[at]])
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(np.array(names, dtype=object)[path[at]], pa.string()),
                        pa.array((at - first[:-1][owner[at]]).astype(np.int32)),
                        pa.array((ends - at).astype(np.int32)),
                    ],
                    names=["lang", "first_word", "n_words"],
                )
                bounds = np.searchsorted(owner[at], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, n),
                        pa.array(lang, pa.string()),
                        pa.array(votes.max(axis=1) / np.maximum(total, 1)),
                        pa.ListArray.from_arrays(pa.array(bounds), spans),
                    ],
                    names=["doc_id", "lang", "score", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(label, SPANS)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
