"""Score documents with a gated recurrent language model.

The model is a small GRU over word tokens.  Its output is factored: first the
class of the next word, then the word within its class.  The most frequent
words have places of their own; all others share one, and their chance within
it follows their count in the whole corpus, so every text has a probability.

The network is trained in numpy by truncated backpropagation on all training
documents, in rounds: every task trains from the shared weights on its own
documents, and the results are averaged.  Word counts decide the vocabulary,
the output's starting point and the rare words' share.
When scoring, the state is carried from window to window until a document
ends, so each word is predicted from the whole text before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.hashing import release_memory, slices, word_hashes
from offerlake.session import materialize, ship_package

#: Each round trains on its share of the documents, chosen by a hash of the text.
ROUNDS = 3
CLASSES, PER_CLASS, HIDDEN = 48, 48, 16
#: Words whose counts every task holds; the counts of rarer words are joined.
COMMON_WORDS = 200_000
WINDOW = 24
#: Parallel streams of text: as many as leave UPDATES steps of learning, within these bounds.
STREAMS, UPDATES = (32, 1024), 60
#: Tokens that a task trains on at once.
TRAIN_TOKENS = 2_000_000
RATE = 0.02
#: Parts in which weights are averaged, each by one task.
WEIGHT_PARTS = 16
#: The hash that stands for a text's end.
END = np.uint64(2)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and each text's first token."""
    parts, firsts, done = [], [np.zeros(1, np.int64)], 0
    for start, stop in slices(texts):
        hashes, first = word_hashes(texts.slice(start, stop - start))
        parts.append(np.insert(hashes, first[1:], END))
        firsts.append(done + first[1:] + np.arange(1, len(first)))
        done += len(parts[-1])
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.concatenate(firsts)


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (its hash) and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, n = np.unique(token_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n.astype(np.int64))], names=["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -15, 15)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Chances of each column's entries, in place of ``logits``."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


@dataclass
class GatedModel:
    """GRU weights; word ids are places in the vocabulary, and a word's class is its id modulo CLASSES."""

    log_counts: np.ndarray
    rng: np.random.Generator = field(default_factory=lambda: np.random.default_rng(3))
    seen: dict = field(default_factory=dict)  # squared gradients so far

    def __post_init__(self) -> None:
        h, n = HIDDEN, CLASSES * PER_CLASS
        draw = lambda *shape: self.rng.normal(0, 0.1, shape).astype(np.float32)
        mass = np.exp(self.log_counts).reshape(PER_CLASS, CLASSES)
        self.p = {
            "x": draw(n, 3 * h),  # what a word adds to the update, reset and candidate gates
            "u": draw(h, 3 * h),
            "wc": draw(h, CLASSES),
            "bc": np.log(mass.sum(axis=0)).astype(np.float32),
            "ww": draw(CLASSES, h, PER_CLASS),
            "bw": np.ascontiguousarray(np.log(mass).T).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def load(self, weights: np.ndarray) -> None:
        bounds = np.cumsum([v.size for v in self.p.values()])[:-1]
        self.p = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(weights, bounds))}

    def step(self, word: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        h, x = HIDDEN, self.p["x"][word]
        gates = _sigmoid(x[:, : 2 * h] + state @ self.p["u"][:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        held = reset * state
        new = np.tanh(x[:, 2 * h :] + held @ self.p["u"][:, 2 * h :])
        return state + update * (new - state), (word, state, update, reset, held, new)

    def output(self, state: np.ndarray, target: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Natural log of each target's probability; with ``learn`` also the gradients of the mean loss."""
        n = len(target)
        order = np.argsort((target % CLASSES).astype(np.uint8), kind="stable")
        own, place, at = target[order] % CLASSES, target[order] // CLASSES, np.arange(n)
        bounds = np.searchsorted(own, np.arange(CLASSES + 1))
        # One column per word, by class: sums over classes and places then run along whole rows.
        columns = np.ascontiguousarray(state[order].T)
        chance = _softmax(self.p["wc"].T @ columns + self.p["bc"][:, None])
        log_p = np.log(chance[own, at])
        back, grad = None, {}
        if learn:
            chance[own, at] -= 1
            back = self.p["wc"] @ chance
            grad = {"wc": columns @ chance.T, "bc": chance.sum(axis=1), "ww": np.zeros_like(self.p["ww"]), "bw": np.zeros_like(self.p["bw"])}
        for c in range(CLASSES):
            rows = slice(bounds[c], bounds[c + 1])
            if rows.start == rows.stop:
                continue
            chance = _softmax(self.p["ww"][c].T @ columns[:, rows] + self.p["bw"][c][:, None])
            target_at = place[rows], at[: rows.stop - rows.start]
            log_p[rows] += np.log(chance[target_at])
            if learn:
                chance[target_at] -= 1
                back[:, rows] += self.p["ww"][c] @ chance
                grad["ww"][c], grad["bw"][c] = columns[:, rows] @ chance.T, chance.sum(axis=1)
        result = np.empty_like(log_p)
        result[order] = log_p
        if learn:
            by_class, back = back.T, np.empty_like(state)
            back[order] = by_class
        return result, back, grad

    def train(self, words: np.ndarray, rate: float = RATE) -> None:
        """One pass of truncated backpropagation over ``words``, cut into parallel streams."""
        n_streams = int(np.clip(len(words) // (WINDOW * UPDATES), *STREAMS))
        steps = -(-len(words) // n_streams)
        streams = np.resize(words, steps * n_streams).reshape(n_streams, steps).T  # the last one ends with words of the first
        state, h = np.zeros((n_streams, HIDDEN), np.float32), HIDDEN
        seen = self.seen = self.seen or {k: np.full_like(v, 1e-4) for k, v in self.p.items()}
        for start in range(0, steps - 1, WINDOW):
            block = streams[start : start + WINDOW + 1]
            trace, states = [], []
            for word in block[:-1]:
                state, kept = self.step(word, state)
                trace.append(kept)
                states.append(state)
            _, back, grad = self.output(np.concatenate(states), block[1:].ravel(), learn=True)
            back = back.reshape(len(states), n_streams, h)
            grad["u"] = np.zeros_like(self.p["u"])
            from_words = []
            carry = np.zeros_like(state)
            for (word, before, update, reset, held, new), from_output in zip(reversed(trace), reversed(back)):
                carry = carry + from_output
                d_new = carry * update * (1 - new * new)
                d_held = d_new @ self.p["u"][:, 2 * h :].T
                d_gates = np.hstack([carry * (new - before) * update * (1 - update), d_held * before * reset * (1 - reset)])
                from_words.append(np.hstack([d_gates, d_new]))
                grad["u"][:, : 2 * h] += before.T @ d_gates
                grad["u"][:, 2 * h :] += held.T @ d_new
                carry = carry * (1 - update) + d_held * reset + d_gates @ self.p["u"][:, : 2 * h].T
            entries = np.concatenate([word for word, *_ in reversed(trace)])[:, None] * (3 * h) + np.arange(3 * h)
            sums = np.bincount(entries.ravel(), np.concatenate(from_words).ravel(), self.p["x"].size)
            grad["x"] = sums.astype(np.float32).reshape(self.p["x"].shape)
            for k, g in grad.items():
                g = np.clip(g / n_streams, -1, 1)
                seen[k] += g * g
                self.p[k] -= rate * g / np.sqrt(seen[k])

    def log_likelihood(self, words: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """Natural log-probability of each text; the longest texts come first so that active ones stay together."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = first[:-1][order], lengths[order]
        out, state = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        last = np.full(len(order), end)
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(steps), "left")
        states, targets, owners, held = [], [], [], 0
        for i in range(steps):
            k = active[i]
            state, _ = self.step(last[:k], state[:k])
            last = words[starts[:k] + i]
            states.append(state)
            targets.append(last)
            owners.append(k)
            held += k
            if held > 1 << 15 or i == steps - 1:
                log_p = self.output(np.concatenate(states), np.concatenate(targets))[0]
                owner = np.concatenate([np.arange(k) for k in owners])
                out += np.bincount(owner, log_p, len(out))
                states, targets, owners, held = [], [], [], 0
        result = np.empty(len(order))
        result[order] = out
        return result


@dataclass
class Scorer:
    """A trained network with the corpus counts it needs."""

    model: GatedModel
    common: np.ndarray  # hashes, sorted
    common_counts: np.ndarray
    places: np.ndarray  # vocabulary id of each common word; ids of 0 share the place of rare words
    end: int
    total: int
    distinct: int
    rare_total: float  # the denominator of a rare word's share

    def lookup(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the common words) and vocabulary id of each token."""
        at = np.minimum(np.searchsorted(self.common, tokens), len(self.common) - 1)
        hit = self.common[at] == tokens
        return np.where(hit, self.common_counts[at], -1), np.where(hit, self.places[at], 0)


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each part of the weights, by the tokens they were trained on."""
    sums, tokens = {}, {}
    for batch in batches:
        for part, n, value in zip(*(c.to_pylist() for c in batch.columns)):
            sums[part] = sums.get(part, 0) + n * np.frombuffer(value, np.float32).astype(np.float64)
            tokens[part] = tokens.get(part, 0) + n
    values = [(sums[p] / tokens[p]).astype(np.float32).tobytes() for p in sums]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values, pa.binary())], names=["part", "value"])


def train_round(docs: DataFrame, scorer: Scorer) -> None:
    """Train on all of ``docs``, each task from the scorer's weights, and put the average in their place."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, trained = [], 0, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(scorer.lookup(token_hashes(batch.column(0))[0])[1])
                n += len(held[-1])
            if n and (batch is None or n >= TRAIN_TOKENS):
                scorer.model.train(np.concatenate(held))
                held, n, trained = [], 0, trained + n
        if trained:
            parts = [p.astype(np.float32).tobytes() for p in np.array_split(scorer.model.flat(), WEIGHT_PARTS)]
            columns = [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([trained] * WEIGHT_PARTS), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "n", "value"])
        release_memory()

    trained = docs.select("text").mapInArrow(train, "part int, n long, value binary")
    found = trained.repartition(WEIGHT_PARTS, "part").mapInArrow(_averaged, "part int, value binary").collect()
    if found:
        scorer.model.load(np.concatenate([np.frombuffer(r["value"], np.float32) for r in sorted(found, key=lambda r: r["part"])]))


def fit(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> Scorer:
    """Fit the network to ``docs``; ``counts`` holds their :func:`token_counts`."""
    ship_package(docs.sparkSession)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON_WORDS).toPandas()
    hashes, n = top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not (hashes == END).any():
        hashes, n = np.append(hashes, END), np.append(n, 0)
    # Id 0 is for rare words; the end and the most frequent words have the others.
    rank = np.argsort(np.argsort(np.where(hashes == END, -np.inf, -n), kind="stable"), kind="stable")
    places = np.where(rank < CLASSES * PER_CLASS - 1, rank + 1, 0)
    own = np.full(CLASSES * PER_CLASS, 0.5)
    own[places[places > 0]] += n[places > 0]
    rare_n, rare_kinds = total - n[places > 0].sum(), max(distinct - int((n[places > 0] > 0).sum()), 0)
    own[0] += rare_n
    order = np.argsort(hashes)
    scorer = Scorer(
        GatedModel(np.log(own)), hashes[order], n[order], places[order], int(places[hashes == END][0]), total, distinct, float(rare_n + rare_kinds + 1)
    )
    for turn in range(rounds):
        train_round(docs.where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(rounds)) == turn), scorer)
    return scorer


_ROWS = "row long, doc_id long, n_tokens long, n_known long, log_counts double, log_p double, rare array<struct<token:long,n:int>>"


def score(docs: DataFrame, counts: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every document.

    ``base_score`` is the log10-probability under smoothed word counts,
    ``score`` that of the network.  A null text counts as empty: it has only
    its end.  ``docs`` needs ``doc_id`` and ``text``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            tokens, first = token_hashes(batch.column(1))
            c, places = scorer.lookup(tokens)
            n_docs = len(first) - 1
            owner = np.repeat(np.arange(n_docs), np.diff(first))
            log_p = scorer.model.log_likelihood(places, first, scorer.end) / np.log(10)
            known = c >= 0
            logs = np.log10(np.maximum(c, 0) + 1.0)
            log_p += np.bincount(owner, np.where(places == 0, logs - np.log10(scorer.rare_total), 0), n_docs)
            order = np.lexsort((tokens[~known], owner[~known]))
            rare, rare_owner = tokens[~known][order], owner[~known][order]
            new = np.ones(len(rare), dtype=bool)
            new[1:] = (rare[1:] != rare[:-1]) | (rare_owner[1:] != rare_owner[:-1])
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(rare))).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(rare[at].view(np.int64)), pa.array(times)], names=["token", "n"])
            bounds = np.searchsorted(rare_owner[at], np.arange(n_docs + 1)).astype(np.int32)
            columns = [
                pa.array(row + np.arange(n_docs)),
                batch.column(0),
                pa.array(np.diff(first)),
                pa.array(np.bincount(owner, c > 0, n_docs).astype(np.int64)),
                pa.array(np.bincount(owner, logs, n_docs)),
                pa.array(log_p),
                pa.ListArray.from_arrays(pa.array(bounds), structs),
            ]
            row += n_docs
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _ROWS.split(", ")])

    rows = materialize(docs.select("doc_id", "text").mapInArrow(run, _ROWS), "lm-rows")
    rare = rows.select("row", F.inline("rare")).join(counts.select("token", F.col("n").alias("c")), "token")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more"))
    scored = rows.drop("rare").join(rare, "row", "left")
    more = F.coalesce("more", F.lit(0.0))
    floor = float(np.log10(scorer.total + scorer.distinct + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(scorer.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("log_p") + more).alias("score"),
    )


def train_and_score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from ``training`` and score all of ``docs``."""
    ship_package(docs.sparkSession)
    counts = materialize(token_counts(training), "lm-counts")
    return score(docs, counts, fit(training, counts))
