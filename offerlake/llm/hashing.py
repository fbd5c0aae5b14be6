"""Vectorised hashing of words and word shingles for Arrow string columns, and memory care for the tasks that do it."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: The hash of every word with a digit, where those are merged.
DIGITS = 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, p, p^2, ... modulo 2^64 for an odd p."""
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text gets a range of its own."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64))
    start, done = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def word_hashes(texts: pa.Array, merge_digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, A-Z lower-cased, and each text's first word (one more entry at the end).

    With ``merge_digits``, all words that hold a digit get the same hash.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    opens = np.empty(len(data), dtype=bool)
    opens[0] = True
    opens[1:] = space[:-1]
    opens[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    parts = _BYTE[data[starts[0] :]] * powers(int(place.max()) + 1)[place]
    hashes = mix(np.add.reduceat(parts, starts - starts[0]))
    if merge_digits:
        digit = (data[starts[0] :] >= ord("0")) & (data[starts[0] :] <= ord("9"))
        hashes[np.logical_or.reduceat(digit, starts - starts[0])] = DIGITS
    return hashes, np.searchsorted(starts, bounds)


def sequence_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each text's whole word sequence; 0 for a text without words."""
    counts = np.diff(first)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    out = np.zeros(len(counts), np.uint64)
    if len(hashes):
        parts = hashes * powers(int(place.max()) + 1)[place]
        out[counts > 0] = mix(np.add.reduceat(parts, first[:-1][counts > 0]))
    return out


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words per text, sorted, and each text's first one.

    A text with fewer words has its whole word sequence as its one shingle.
    """
    hashes, first = word_hashes(texts)
    n_texts, counts = len(first) - 1, np.diff(first)
    factors = powers(size + 1)[1:]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    owner = np.repeat(np.arange(n_texts), counts)
    left = first[1:][owner] - np.arange(len(hashes))  # words from here to the text's end
    total = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        total += np.where(left > j, padded[j : j + len(hashes)], np.uint64(0)) * factors[j]
    whole = (left >= size) | ((counts[owner] < size) & (left == counts[owner]))
    shingles, owner = mix(total[whole]), owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(n_texts + 1))


def release_memory() -> None:
    """Give freed memory back: a Python worker outlives its tasks, beside the JVM of its executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
