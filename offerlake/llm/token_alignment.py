"""How two tokenizers cut the same texts, and which of their tokens correspond.

Both token sequences of a text cover the same bytes, so places where tokens of
both end cut them into groups, and tokens whose bytes overlap are linked.  How
many documents link two ids tells which counterpart an id usually has.

1. Documents are shuffled by their full text, and each distinct text is
   tokenized and aligned once, however many documents hold it.
2. The links of a text count once for each of those documents.
3. Each text's links are compared with the counts of the whole corpus: those
   of the commonest pairs travel to every task, those of all others are joined.
4. The results return to the documents by a digest of the text.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library that
splits words by ``WORDS`` and numbers its tokens in the order of their merges;
the second is a ``sentencepiece`` model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.hashing import slices
from offerlake.session import materialize, ship_package

#: Pairs whose counts every task holds; a pair takes 16 bytes.
COMMON_PAIRS = 1_000_000
SLICE_BYTES = 1 << 19
#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Below this character both libraries agree on what is a letter, a digit and white space.
SAME_CLASSES = "\u3000"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """The bytes of every id, side by side."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.endings = {end: [f"{i}{end}" for i in range(len(pieces))] for end in ",|;"}

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


class Aligner:
    """Tokenizes texts with both tokenizers and finds groups and links."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings inside texts are ordinary text
        self.b = SentencePieceProcessor(model_file=path_b)
        byte = byte_of_character()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.vocabulary_a = Vocabulary([bytes(map(byte.get, n)) if all(c in byte for c in n) else n.encode() for n in names])
        self.vocabulary_b = Vocabulary([self._piece(i) for i in range(self.b.get_piece_size())])
        special = set(self.a.get_added_tokens_decoder())
        ranks = {piece: i for i, piece in enumerate(self.vocabulary_a.pieces) if i not in special}
        self.fast_a = Encoding("merges", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, text: str) -> np.ndarray:
        """Ids of the first tokenizer, by the faster of two libraries where both give the same."""
        if not text or max(text) < SAME_CLASSES:
            return self.fast_a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        return np.asarray(self.a.encode(text, add_special_tokens=False).ids, np.int64)

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> list[pa.Array]:
        """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times`` of each text.

        A text that one of the tokenizers does not reproduce byte for byte has no tokens.
        """
        full = [(" " + t).encode() for t in texts]
        ids_a, ids_b = [self.encode_a(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        for i, text in enumerate(full):
            if self.vocabulary_a.sizes[ids_a[i]].sum() != len(text) or self.vocabulary_b.joined(ids_b[i]) != text:
                ids_a[i], ids_b[i], full[i] = ids_a[i][:0], [], b""
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a), np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.vocabulary_a.sizes[a]), np.cumsum(self.vocabulary_b.sizes[b])
        text_ends = np.cumsum(np.fromiter(map(len, full), np.int64, len(full)))
        # Between two neighbouring ends exactly one token of each side goes on, so each stretch is one link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)] if len(ends) else ends
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        both = (ends_a[at_a] == ends) & (ends_b[at_b] == ends) if len(ends) else ends.astype(bool)
        owner = np.searchsorted(text_ends, ends)
        n_links, n_groups = np.bincount(owner, minlength=len(texts)), np.bincount(owner[both], minlength=len(texts))
        size_b = len(self.vocabulary_b.pieces)
        pairs, times = np.unique(owner * (len(self.vocabulary_a.pieces) * size_b) + a[at_a] * size_b + b[at_b], return_counts=True)
        pair_owner, pairs = np.divmod(pairs, len(self.vocabulary_a.pieces) * size_b)
        offsets = pa.array(np.searchsorted(pair_owner, np.arange(len(texts) + 1)).astype(np.int32))
        return [
            *(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups, n_links)),
            pa.array(self._describe(a, b, at_a[both], at_b[both], n_a, n_b), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        ]

    def _describe(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        strings = [*self.vocabulary_a.endings[","], *self.vocabulary_a.endings["|"], *self.vocabulary_b.endings[","], *self.vocabulary_b.endings[";"]]
        code_a, code_b = a.copy(), b + 2 * len(self.vocabulary_a.pieces)
        code_a[last_a] += len(self.vocabulary_a.pieces)
        code_b[last_b] += len(self.vocabulary_b.pieces)
        # A group's first tokens come before its second ones and after all earlier groups.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        merged = np.empty(len(a) + len(b), np.int64)
        merged[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = code_a
        merged[np.arange(len(b)) + (last_a + 1)[group_b]] = code_b
        bounds, codes = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist(), merged.tolist()
        return ["".join(map(strings.__getitem__, codes[i:j]))[:-1] for i, j in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One pair of tokenizers for all tasks of a Python worker."""
    return Aligner(path_a, path_b)


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups string"
_ALIGNED = f"k1 long, k2 long, copies long, {_MEASURES}, pairs array<long>, times array<int>"


def _digest(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit("text"), text).alias("k2")]


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (one number for two ids) and ``n``, how many documents link them."""
    counts = aligned.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("n"))
    return materialize(counts, "alignment-counts")


def align(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, groups: Column | None = None) -> DataFrame:
    """How each document's two token sequences correspond, one row per row of ``docs``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups and ``n_links``
    the links; ``groups`` lists the ids of each group.  ``count_sum`` adds up,
    over the links, how many documents link the same two ids, and ``n_best``
    counts the links to an id's commonest counterpart, ties included.

    Null and empty texts, and texts that one of the tokenizers changes, have
    no tokens and zeros.  Repeated rows are documents of their own.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.  The tokenizer files
    default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.  ``groups`` is an expression over the column
    ``groups``, applied before it is stored: a digest saves much space.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def tokenizers() -> Aligner:
        folder = os.environ.get("TOKENIZER_DIR", "")
        return aligner(path_a or os.path.join(folder, "byte_bpe_50k.json"), path_b or os.path.join(folder, "piece_bpe_32k.model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(3), SLICE_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *tokenizers().align(part.column(3).to_pylist())], names=_names(_ALIGNED))

    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = distinct.select(*_digest(F.col("text")), "copies", "text").mapInArrow(run, _ALIGNED)
    aligned = materialize(aligned.withColumn("groups", F.col("groups") if groups is None else groups), "alignment-texts")

    counts = pair_counts(aligned)
    size_b = _second_size(path_b)
    first_id = F.floor(F.col("pair") / size_b)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("most"))  # a row per id of the first vocabulary
    counts = counts.withColumn("a", first_id).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    counts = materialize(counts, "alignment-best")
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    pair, n, best = (np.asarray(common[c].combine_chunks()) for c in ("pair", "n", "best"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = batch.column(2), batch.num_rows
            pairs, times = np.asarray(lists.flatten()), np.asarray(batch.column(3).flatten(), dtype=np.int64)
            owner = np.asarray(pc.list_parent_indices(lists))
            at = np.minimum(np.searchsorted(pair, pairs), len(pair) - 1)
            known = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
            sums = [np.zeros(rows, np.int64), np.zeros(rows, np.int64)]
            np.add.at(sums[0], owner[known], (times * best[at])[known])
            np.add.at(sums[1], owner[known], (times * n[at])[known])
            rare = pa.StructArray.from_arrays([pa.array(pairs[~known]), pa.array(times[~known])], names=["pair", "times"])
            offsets = pa.array(np.searchsorted(owner[~known], np.arange(rows + 1)).astype(np.int32))
            columns = [batch.column(0), batch.column(1), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(offsets, rare)]
            yield pa.RecordBatch.from_arrays(columns, names=["k1", "k2", "n_best", "count_sum", "rare"])

    schema = "k1 long, k2 long, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"
    measured = materialize(aligned.select("k1", "k2", "pairs", "times").mapInArrow(measure, schema), "alignment-measures")
    rare = measured.select("k1", "k2", F.inline("rare")).join(counts, "pair")
    rare = rare.select("k1", "k2", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = measured.drop("rare").unionByName(rare).groupBy("k1", "k2").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = materialize(aligned.drop("pairs", "times", "copies").join(sums, ["k1", "k2"]), "alignment-results")
    found = docs.select("doc_id", *_digest(F.col("text"))).join(texts, ["k1", "k2"], "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups", F.lit("")).alias("groups"))


def _second_size(path_b: str | None) -> int:
    from sentencepiece import SentencePieceProcessor

    path = path_b or os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path).get_piece_size()
