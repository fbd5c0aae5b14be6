"""The trie of conversation beginnings: which turns many conversations share.

A node is a distinct sequence of first turns; conversations that start with it
are its members.  A server that caches prompts computes each node once, so the
trie tells what caching saves.

1. *Digests.*  Turns are sorted across tasks by conversation and order.  A
   prefix digest is a running sum, so a task that starts in the middle of a
   conversation only needs the sum before it.  No conversation has to fit one
   task.
2. *Tables.*  Tasks take runs of turns in bounded shards.  A shard enumerates
   its distinct prefixes, gives each a slot by a minimal perfect hash that
   checks the whole digest, scatters counts into flat arrays by slot and
   adds them up through the array of parent slots, deepest first.
3. *Merge.*  A shard's numbers are parts of a node's sums, so a node that a third
   of all conversations share arrives as one row per shard.

What a subtree saves depends on counts of the whole corpus, so step 2 runs
twice: first for members, then for sums over subtrees.  In the second pass
every node counts for its smallest member alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.hashing import mix
from offerlake.session import materialize, ship_package

#: Turns of one shard, and turns of a conversation that the second pass keeps together.
SHARD_TURNS = 1 << 17
SEGMENT = 1 << 12
#: Conversation ids in one piece of the text that names a node's ends.
ID_BLOCK = 1 << 12
_BASE = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MASK = (1 << 64) - 1
_RUNS = ["part", "conv_id", "depth", "d1", "d2", "p1", "p2", "size"]


class NodeTable:
    """A minimal perfect hash from 128-bit digests to slots 0, 1, 2, ...

    Each level hashes the keys that are left into twice as many places; keys
    alone in their place keep it.  A slot is the number of taken places before
    its own.  Looking up compares the whole digest, so a foreign key has no slot.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []  # size, and the slot of each taken place or -1
        order, taken = [], 0
        left = np.arange(len(first))
        while len(left):
            size = 2 * len(left)
            place = self._place(first[left], second[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            slots = np.full(size, -1)
            slots[place[alone]] = 0
            slots[slots == 0] = taken + np.arange(int(alone.sum()))
            self.levels.append((size, slots))
            order.append(left[alone][np.argsort(place[alone])])
            taken += int(alone.sum())
            left = left[~alone]
        order = np.concatenate(order) if order else np.empty(0, np.int64)
        self.first, self.second = first[order], second[order]

    @staticmethod
    def _place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first + np.uint64(level * _BASE[1] & _MASK) ^ second) % np.uint64(size)).astype(np.int64)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1."""
        out, open_keys = np.full(len(first), -1), np.arange(len(first))
        for level, (size, slots) in enumerate(self.levels):
            found = slots[self._place(first[open_keys], second[open_keys], level, size)]
            at = np.maximum(found, 0)
            right = (found >= 0) & (self.first[at] == first[open_keys]) & (self.second[at] == second[open_keys])
            out[open_keys[right]] = found[right]
            open_keys = open_keys[~right]
        return out


class Shard:
    """The part of the trie that some rows cover; each row is a prefix (``node``) with one turn less (``parent``)."""

    def __init__(self, node: np.ndarray, parent: np.ndarray, depth: np.ndarray):
        order = np.lexsort(node.T)
        at = order[np.append(True, (node[order[1:]] != node[order[:-1]]).any(axis=1))]
        self.table = NodeTable(node[at, 0], node[at, 1])
        self.n = len(at)
        self.row_slots = self.table.slots(node[:, 0], node[:, 1])
        self.parents, self.depths = np.full(self.n, -1), np.zeros(self.n, np.int64)
        self.parents[self.row_slots] = self.table.slots(parent[:, 0], parent[:, 1])
        self.depths[self.row_slots] = depth

    def accumulate(self, values: np.ndarray) -> np.ndarray:
        """Sums over the subtree of every slot, added to the parents from the deepest level up."""
        values = values.copy()
        order = np.argsort(-self.depths, kind="stable")
        bounds = np.flatnonzero(np.diff(self.depths[order], prepend=-1, append=-1))
        for start, stop in zip(bounds, bounds[1:]):
            slots = order[start:stop]
            slots = slots[self.parents[slots] >= 0]
            np.add.at(values, self.parents[slots], values[slots])
        return values


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [np.asarray(batch.column(name)) for name in names]


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and prefix sums of sorted turns, counted from the task's first turn of each conversation."""
    part = TaskContext.get().partitionId()
    conv, depth, sums = None, 0, [0, 0]
    for batch in batches:
        ids, h1, h2, size = _columns(batch, "conv_id", "h1", "h2", "size")
        if not len(ids):
            continue
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        held = depth if ids[0] == conv else 0
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        place[: starts[1] if len(starts) > 1 else len(ids)] += held
        after, until = [], []
        for k, h in enumerate((h1, h2)):
            # The i-th turn weighs base^i; sums wrap modulo 2^64.
            terms = mix(h.view(np.uint64)) * _powers(_BASE[k], place)
            total = np.cumsum(terms, dtype=np.uint64)
            before = np.repeat(total[starts] - terms[starts], np.diff(np.append(starts, len(ids))))
            total = total - before
            if held:
                total[: starts[1] if len(starts) > 1 else len(ids)] += np.uint64(sums[k])
            after.append(total)
            until.append(total - terms)
        conv, depth, sums = ids[-1], int(place[-1]) + 1, [int(t[-1]) for t in after]
        digests = [pa.array(t.view(np.int64)) for t in after + until]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), part)), batch.column("conv_id"), pa.array(place + 1), *digests, batch.column("size")], names=_RUNS)


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each power, modulo 2^64, by repeated squaring."""
    out, square, left = np.ones(len(exponents), np.uint64), base, exponents.copy()
    while left.any():
        odd = (left & 1).astype(bool)
        out[odd] *= np.uint64(square)
        square, left = square * square & _MASK, left >> 1
    return out


def _carries(runs: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For each task that starts inside a conversation: its id, and the depth and sums before the task.

    One row per task of the sort reaches the driver.
    """
    at = F.struct("conv_id", "depth", "d1", "d2")
    ends = runs.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(at).alias("last")).orderBy("part").collect()
    carries, before = {}, None
    for row in ends:
        conv, depth, *sums = row["last"]
        if before and before[0] == row["first"]:
            carries[row["part"]] = before
            if conv == before[0]:
                sums = [before[2 + k] + pow(_BASE[k], before[1], 1 << 64) * sums[k] for k in range(2)]
                depth += before[1]
        before = (conv, depth, *(s & _MASK for s in sums))
    return carries


def prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation.

    ``d1, d2`` is the digest of the first ``depth`` turns, ``p1, p2`` that of
    one turn less (0, 0 for none), and ``size`` the bytes of the last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(name), role, text).alias(name) for name in ("h1", "h2")]
    order = ["conv_id", "turn", "h1", "h2"]
    narrow = turns.select("conv_id", "turn", *hashes, F.octet_length(text).cast("long").alias("size"))
    schema = ", ".join(f"{c} long" for c in _RUNS)
    runs = materialize(narrow.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_running, schema), "trie-runs")
    carries = _carries(runs)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conv, depth, *digests, size = (c.copy() for c in _columns(batch, *_RUNS))
            for p in np.intersect1d(part, list(carries)).tolist():
                own, deep, *before = carries[p]
                rows = (part == p) & (conv == own)
                depth[rows] += deep
                for k, digest in enumerate(digests):
                    sums = digest.view(np.uint64)
                    sums[rows] = sums[rows] * np.uint64(pow(_BASE[k % 2], deep, 1 << 64)) + np.uint64(before[k % 2])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, conv, depth, *digests, size)], names=_RUNS)

    return runs.mapInArrow(finish, schema).drop("part") if carries else runs.drop("part")


def _shards(batches: Iterator[pa.RecordBatch], unit: tuple[str, ...] = ()) -> Iterator[pa.Table]:
    """Batches joined to tables of about SHARD_TURNS rows; rows of one ``unit`` stay together."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < SHARD_TURNS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cut = table.num_rows
        if unit:
            keys = [np.asarray(table[c]) for c in unit]
            changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
            cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _digests(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack([np.asarray(table[c]).view(np.uint64) for c in names], axis=1)


_NODES = ["d1", "d2", "p1", "p2", "depth", "size", "conv_id", "n_convs"]
_SUMS = ["d1", "d2", "n_leaves", "saved"]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard with the number of members there and the smallest."""
    for table in _shards(batches):
        node, conv = _digests(table, "d1", "d2"), np.asarray(table["conv_id"])
        shard = Shard(node, _digests(table, "p1", "p2"), np.asarray(table["depth"]))
        n_convs = np.bincount(shard.row_slots, minlength=shard.n)
        least, row = np.full(shard.n, np.iinfo(np.int64).max), np.empty(shard.n, np.int64)
        np.minimum.at(least, shard.row_slots, conv)
        row[shard.row_slots] = np.arange(len(conv))
        found = table.select(_NODES[:6]).take(pa.array(row))
        yield from found.append_column("conv_id", pa.array(least)).append_column("n_convs", pa.array(n_convs)).to_batches()


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtree of each node of a shard, as far as the shard's conversations own it."""
    for table in _shards(batches, ("conv_id", "segment")):
        is_path = np.asarray(table["path"])
        conv, segment = np.asarray(table["conv_id"])[is_path], np.asarray(table["segment"])[is_path]
        paths = table.filter(pa.array(is_path))
        shard = Shard(_digests(paths, "d1", "d2"), _digests(paths, "p1", "p2"), np.asarray(paths["depth"]))
        row = np.cumsum(is_path) - 1  # a value follows the prefix it belongs to
        top = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (segment[1:] != segment[:-1])))
        above = shard.table.slots(*_digests(paths, "p1", "p2")[top].T)
        sums = []
        for name in _SUMS[2:]:
            by_row = np.zeros(len(conv), np.int64)
            np.add.at(by_row, row, np.asarray(table[name]))
            values = np.zeros(shard.n, np.int64)
            np.add.at(values, shard.row_slots, by_row)
            # What a later segment holds is in the segment before it already.
            np.subtract.at(values, above[above >= 0], np.add.reduceat(by_row, top)[above >= 0])
            sums.append(shard.accumulate(values))
        some = np.flatnonzero(sums[0] | sums[1])
        columns = [shard.table.first.view(np.int64), shard.table.second.view(np.int64), *sums]
        yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], names=_SUMS)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    Nodes: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (the parent's smallest member, null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (bytes of text that need no second computation in the subtree) and
    the digest ``d1, d2``.  Ends: ``conv_id, d1, d2``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A null turn comes
    first, and null roles and texts count as empty.  Turns with the same
    number follow in an order of their own, equal in all conversations; repeated
    rows are turns of their own.  ``conversations`` names ``conv_id`` of all
    conversations when some have no turns; they end at the root.  Without any
    conversation there are no nodes.
    """
    ship_package(turns.sparkSession)
    longs = lambda names: ", ".join(f"{c} long" for c in names)
    paths = prefixes(turns)
    parts = paths.mapInArrow(_members, longs(_NODES))
    same = [F.max(c).alias(c) for c in _NODES[2:6]]
    nodes = parts.groupBy("d1", "d2").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["d1", "d2"], "left").fillna(0, ["n_children"])
    nodes = materialize(nodes.withColumn("own", F.col("size") * (F.col("n_convs") - 1)), "trie-counted")

    segment = F.floor((F.col("depth") - 1) / SEGMENT).alias("segment")
    values = nodes.select("conv_id", "depth", segment, (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("own").alias("saved"))
    # What lies in later segments of a long conversation counts at the end of each segment before.
    reach = paths.where(f"depth % {SEGMENT} = 0")
    long_ones = values.join(reach.select("conv_id").distinct(), "conv_id", "left_semi").drop("depth")
    zero = F.lit(0).cast("long")
    spans = long_ones.unionByName(reach.select("conv_id", segment, zero.alias("n_leaves"), zero.alias("saved")))
    spans = spans.groupBy("conv_id", "segment").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    after = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    later = spans.select("conv_id", "segment", ((F.col("segment") + 1) * SEGMENT).alias("depth"), *[F.sum(c).over(after).alias(c) for c in ("n_leaves", "saved")])
    later = later.where("n_leaves is not null")
    nothing = [F.lit(None).cast("long").alias(c) for c in _NODES[:4]]
    added = values.unionByName(later).select("conv_id", "segment", "depth", *nothing, "n_leaves", "saved", F.lit(False).alias("path"))
    rows = paths.select("conv_id", segment, "depth", *_NODES[:4], F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"), F.lit(True).alias("path"))
    rows = rows.unionByName(added).repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "depth", F.desc("path"))
    sums = rows.mapInArrow(_subtrees, longs(_SUMS)).groupBy("d1", "d2").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "d1", "d2")).alias("last")).select("conv_id", "last.d1", "last.d2")
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", zero.alias("d1"), zero.alias("d2")))
    ends = materialize(ends, "trie-ends")

    nodes = materialize(nodes.join(sums, ["d1", "d2"], "left").fillna(0, ["n_leaves", "saved_tokens"]), "trie-summed")
    least, n_convs = ends.agg(F.min("conv_id"), F.count("*")).first()
    null, first = F.lit(None).cast("long"), F.col("depth") == 1
    root = nodes.where(first).agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), zero).alias("saved_tokens")
    )
    root = root.select("*", F.lit(least).cast("long").alias("conv_id"), F.lit(n_convs).alias("n_convs"), null.alias("parent_conv_id"), *[zero.alias(c) for c in ("depth", "d1", "d2")])
    top = nodes.where(first).withColumn("parent_conv_id", F.lit(least).cast("long"))
    parents = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "d1", "d2"]
    trie = root.where("n_convs > 0").select(out).unionByName(top.select(out)).unionByName(nodes.where(~first).join(parents, ["p1", "p2"]).select(out))
    return trie, ends


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """``d1, d2`` and ``ends_sha256``: the hash of the ids, in order and joined by commas, of the conversations that end at a node.

    Ids are joined in blocks of a bounded range, and the blocks of a node are hashed as they pass.
    """
    ship_package(ends.sparkSession)
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy("d1", "d2", block).agg(ids).repartition("d1", "d2").sortWithinPartitions("d1", "d2", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            for d1, d2, ids in zip(*(batch.column(c).to_pylist() for c in ("d1", "d2", "ids"))):
                if (d1, d2) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    found.append((*key, digest.hexdigest()))
                key, digest = (d1, d2), hashlib.sha256(ids.encode())
            yield _hashed(found)
        if key:
            yield _hashed([(*key, digest.hexdigest())])

    return blocks.mapInArrow(run, "d1 long, d2 long, ends_sha256 string")


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["d1", "d2", "ends_sha256"])


def describe_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`build_trie` with ``ends_sha256`` in place of their digests."""
    trie, ends = build_trie(turns, conversations)
    described = trie.join(digest_of_ends(ends), ["d1", "d2"], "left").drop("d1", "d2")
    return described.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
