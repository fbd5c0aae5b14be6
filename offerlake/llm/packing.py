"""Pack documents into fixed-length token sequences, related documents together.

1. *Deal.*  How many documents hold each word is counted over the whole corpus.
   Documents then go to the shard of their rarest word that others have too, so
   related ones meet wherever they are stored.  A word of very many documents
   has several shards.
2. *Fill.*  Each shard is indexed in blocks (a BM25 inverted index each).  A window
   starts with a seed document; the unused documents that score highest
   against it fill the rest.  When no more are related, the next document of
   the shard is a seed in the same window.  A document that does not
   fit is cut, and its remainder starts the next window, so windows are full.
   What is left when a task ends is cut into lengths that are powers of two,
   which need no padding.

Token ids never leave the task that made them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.hashing import mix, release_memory, slices, word_hashes
from offerlake.session import ship_package

WINDOW = 4096
END_ID = 2
BLOCK_BYTES = 12 << 20
#: Words of a larger share of a block's documents tell nothing about which ones are related.
COMMON_SHARE = 0.1
CACHED_WORDS = 600_000
K1, B = 1.2, 0.75
#: Words are counted in so many cells; words that share one count as more common than they are.
CELLS = 1 << 20
#: Documents that one shard takes for one word, about.
SHARD_DOCS = 2_000


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that never joins words across white space.

    Each distinct word is tokenized once and stays in a cache: its 64-bit hash, in
    any ASCII case, and its ids in one flat array.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = np.empty(0, np.uint64)  # sorted hashes
        self.starts, self.sizes, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def word_ids(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words, flat, with the start and number of each word's ids."""
        found, first = word_hashes(vocabulary)
        hashes = np.zeros(len(vocabulary), np.uint64)
        hashes[np.diff(first) > 0] = found
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(vocabulary.take(pa.array(new)).to_pylist(), add_special_tokens=False)]
        new_sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new_flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(new_sizes.sum()))
        flat, new_starts = np.concatenate([self.flat, new_flat]), len(self.flat) + np.cumsum(new_sizes) - new_sizes
        starts, sizes = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        if len(self.known):
            starts, sizes = self.starts[at], self.sizes[at]
        starts[new], sizes[new] = new_starts, new_sizes
        if len(self.known) < CACHED_WORDS:
            known, kept = np.unique(np.concatenate([self.known, hashes[new]]), return_index=True)
            self.starts, self.sizes = np.concatenate([self.starts, new_starts])[kept], np.concatenate([self.sizes, new_sizes])[kept]
            self.known, self.flat = known, flat
        return flat, starts, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the end id after each text, each text's first id, word codes and each text's first word."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = split.values.dictionary_encode()
        first_word = np.asarray(split.offsets, dtype=np.int64)
        codes = np.asarray(coded.indices, dtype=np.int64)
        flat, starts, sizes = self.word_ids(coded.dictionary)
        # One more entry, the end id, follows the words of every text.
        codes_end = np.insert(codes, first_word[1:], len(starts))
        starts, sizes_end, flat = np.append(starts, len(flat)), np.append(sizes, 1), np.append(flat, np.uint32(END_ID))
        out = flat[_ranges(starts[codes_end], sizes_end[codes_end])]
        upto = np.concatenate([[0], np.cumsum(sizes_end[codes_end])])
        return out, upto[first_word + np.arange(len(first_word))], codes, first_word


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, and one cache, for all tasks of a Python worker."""
    return WordTokenizer(path)


class Shard:
    """A BM25 inverted index over one block of documents."""

    def __init__(self, codes: np.ndarray, first_word: np.ndarray):
        self.n_docs = len(first_word) - 1
        lengths = np.diff(first_word)
        pairs, tf = np.unique(codes * self.n_docs + np.repeat(np.arange(self.n_docs), lengths), return_counts=True)
        term, self.doc = np.divmod(pairs, max(self.n_docs, 1))
        n_terms = int(codes.max()) + 1 if len(codes) else 0
        df = np.bincount(term, minlength=n_terms)
        self.start = np.cumsum(df) - df
        self.df = df
        idf = np.log1p((self.n_docs - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1.0)) if self.n_docs else lengths
        self.weight = idf[term] * tf * (K1 + 1) / (tf + norm[self.doc])
        order = np.argsort(self.doc, kind="stable")
        spread = df[term[order]]
        shared = order[(spread > 1) & (spread <= max(2, COMMON_SHARE * self.n_docs))]  # a word of one document finds no neighbour
        self.terms, self.first_term = term[shared], np.searchsorted(self.doc[shared], np.arange(self.n_docs + 1))

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share a telling word with the seed, best first."""
        terms = self.terms[self.first_term[seed] : self.first_term[seed + 1]]
        at = _ranges(self.start[terms], self.df[terms])
        score = np.bincount(self.doc[at], self.weight[at], self.n_docs) * free
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


class Packer:
    """Places documents into windows and yields one row per piece."""

    def __init__(self, first_sequence: int, window: int = WINDOW):
        self.sequence, self.window, self.room = first_sequence, window, window
        self.rows: list[tuple] = []
        self.tail: list[tuple] = []  # pieces of the open window

    def place(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.room]
            self.tail.append((doc_id, start, part, len(ids)))
            self.room -= len(part)
            start += len(part)
            if not self.room:
                self._close(self.tail)
                self.tail, self.room = [], self.window

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Cut the open window into sequences whose lengths are powers of two."""
        left = self.window - self.room
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            taken = []
            while size:
                doc_id, start, ids, total = self.tail.pop(0)
                if len(ids) > size:
                    self.tail.insert(0, (doc_id, start + size, ids[size:], total))
                taken.append((doc_id, start, ids[:size], total))
                size -= len(taken[-1][2])
            self._close(taken)
        self.room = self.window


def pack_block(packer: Packer, doc_ids: list, texts: pa.Array, tokenizer: WordTokenizer) -> None:
    ids, first, codes, first_word = tokenizer.encode(texts)
    shard = Shard(codes, first_word)
    free = np.ones(len(doc_ids), dtype=bool)
    for seed in range(len(doc_ids)):
        if not free[seed]:
            continue
        free[seed] = False
        packer.place(doc_ids[seed], ids[first[seed] : first[seed + 1]])
        if packer.room == packer.window:
            continue
        window = packer.sequence
        for other in shard.neighbours(seed, free):
            free[other] = False
            packer.place(doc_ids[other], ids[first[other] : first[other + 1]])
            if packer.sequence != window:
                break


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, pa.Array]]:
    """Ids and texts of about BLOCK_BYTES at a time, however the rows are batched."""
    ids, texts, held = [], [], 0
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64)
        start = 0
        while start < len(sizes):
            ends = held + np.cumsum(sizes[start:])
            stop = start + max(int(np.searchsorted(ends, BLOCK_BYTES, "right")), 0 if held else 1)
            ids += batch.column(0).slice(start, stop - start).to_pylist()
            texts.append(batch.column(1).slice(start, stop - start).cast(pa.large_string()))
            if stop < len(sizes):
                yield ids, pa.concat_arrays(texts)
                ids, texts, held = [], [], 0
            elif stop > start:
                held = int(ends[stop - start - 1])
            start = stop
    if ids:
        yield ids, pa.concat_arrays(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of this task hold a word of each cell."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for start, stop in slices(batch.column(0)):
            hashes, first = word_hashes(batch.column(0).slice(start, stop - start))
            cells = (hashes % np.uint64(CELLS)).astype(np.int64) + np.repeat(np.arange(len(first) - 1) * CELLS, np.diff(first))
            cells.sort()
            counts += np.bincount(cells[np.append(cells[1:] != cells[:-1], True)] % CELLS if len(cells) else cells, minlength=CELLS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


def deal_by_topic(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with documents that share a rare word side by side."""
    counted = docs.select("text").mapInArrow(_count_words, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # CELLS rows at most
    n_docs = np.zeros(CELLS, np.int64)
    n_docs[np.asarray(found["cell"])] = np.asarray(found["n"])
    n_docs = np.minimum(n_docs, (1 << 31) - 1).astype(np.int32)

    def name_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = []
            for start, stop in slices(batch.column(1)):
                hashes, first = word_hashes(batch.column(1).slice(start, stop - start))
                n = n_docs[(hashes % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
                # The rarest word first, then the smallest hash; words of one document lead nowhere.
                rank = np.where(n > 1, n << np.uint64(32) | hashes >> np.uint64(32), np.uint64(1 << 63))
                rank = np.append(rank, np.uint64(1 << 63))
                best = np.minimum.reduceat(rank, first[:-1]) if len(first) > 1 else rank[:0]
                topics.append(np.where(np.diff(first) > 0, best, np.uint64(1 << 63)))
            topic = np.concatenate(topics) if topics else np.empty(0, np.uint64)
            own = mix(np.asarray(batch.column(0).fill_null(0)).astype(np.int64).view(np.uint64))
            shards = (topic >> np.uint64(32)) // np.uint64(SHARD_DOCS) + np.uint64(1)
            topic = np.where(topic == np.uint64(1 << 63), own, mix(topic) + own % shards)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topic.view(np.int64))], names=["doc_id", "text", "topic"])

    named = docs.mapInArrow(name_topics, "doc_id long, text string, topic long")
    return named.repartition("topic").sortWithinPartitions("topic", "doc_id").drop("topic")


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    ``start`` and ``length`` count the document's ids (its text's tokens and
    an end id); ``ids_crc32`` checks them.  Null and empty texts have only
    the end id.  Repeated rows are packed as often as they occur.  ``docs``
    needs ``doc_id`` and ``text``.  The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        tokenizer = word_tokenizer(path)
        packer = Packer(TaskContext.get().partitionId() << 36)

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.rows)
            names = [c.split()[0] for c in PIECES.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
            packer.rows = []
            return out

        for ids, texts in _blocks(batches):
            pack_block(packer, ids, texts, tokenizer)
            if packer.rows:
                yield rows()
        packer.finish()
        if packer.rows:
            yield rows()
        release_memory()

    return deal_by_topic(docs.select("doc_id", "text")).mapInArrow(run, PIECES)
