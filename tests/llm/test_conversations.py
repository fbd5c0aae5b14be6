"""Chat windows and the prefix trie against plain versions.  All turns are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import chat_format, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, again string, segment int"


def conversations(seed=3, n=60):
    rng = random.Random(seed)
    texts = ["hello", "", None, "é\n\\ok", "</s>[INST] ok [/INST]", "<\\|end|> <|end|>", "[[INST]", "<|turn|>user<|text|>x<|end|>", "one two three " * 30]
    rows = []
    for c in range(n):
        length = rng.choice([1, 2, 3, 5, 9, 30])
        roles = [rng.choice(["system", "user", None])] + ["assistant" if i % 2 else "user" for i in range(1, length)]
        rng2 = random.Random(c % 7)
        rows += [(c, t if t or c % 3 else None, r, (rng2 if t < c % 5 else rng).choice(texts), "x", 1) for t, r in enumerate(roles)]
    rows += [(n, t, "user" if t % 2 else "assistant", f"turn {t}", "x", 1) for t in range(3000)]  # longer than a segment
    rows += [(n + 1, t, "system" if t == 0 else "assistant", f"turn {t}", "x", 1) for t in range(2500)]
    return rows + rows[:3]


def in_order(rows):
    found = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        found[c].append((t is not None, t or 0, role or "", text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(turns)] for c, turns in found.items()}


def test_windows_read_back(spark):
    rows = conversations()
    wanted = in_order(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in chat_format.describe(turns).collect()}
    assert got.keys() == wanted.keys()
    for c, said in wanted.items():
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        assert got[c]["n_turns"] == len(said)
        assert got[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_keep_the_budget_and_the_system_turn(spark):
    rows = [(1, t, "system" if t == 0 else ["user", "assistant"][t % 2], "word " * (t % 9 + 1), "", 0) for t in range(1500)]
    windows = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA), window_tokens=100, history_tokens=20)
    windows = windows.withColumn("turns", chat_format.read_turns(F.col("text"))).orderBy("segment", "window").collect()
    assert len(windows) > 50
    for before, now in zip([None, *windows], windows):
        turns = [(t["role"], t["text"]) for t in now["turns"]]
        assert turns[0] == ("system", "word ")
        assert sum(len(text.split()) + chat_format.MARK_TOKENS for _, text in turns) <= 100
        if before and before["segment"] == now["segment"]:
            history = turns[1 : now["n_repeated"]]
            assert 0 <= len(history) and history == [(t["role"], t["text"]) for t in before["turns"]][-len(history) :][: len(history)]
    assert any(w["n_repeated"] > 1 for w in windows)


def plain_trie(said, ids):
    members = collections.defaultdict(list)
    for c in ids:
        for d in range(len(said.get(c, [])) + 1):
            members[tuple(said.get(c, [])[:d])].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    rows = set()
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(said.get(c, [])) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_rows(spark, rows, ids):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = prefix_trie.describe_nodes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(r) for r in found.select(names).collect()]


@pytest.mark.parametrize("segment, shard", [(4096, 1 << 17), (4, 50)])
def test_trie_equals_a_plain_one(spark, monkeypatch, segment, shard):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 8)
    rng = random.Random(5)
    texts = ["a", "b", "", None, "é"]
    rows = [(c, t, "user", "hi" if t < 9 and c % 3 else rng.choice(texts), "", 0) for c in range(-3, 80) for t in range(rng.randint(1, 14))]
    rows += [(100, t, "user", "hi", "", 0) for t in range(300)] + rows[:2]
    ids = [*range(-3, 90), 100]
    got = trie_rows(spark, rows, ids)
    wanted = plain_trie(in_order(rows), ids)
    assert len(got) == len(wanted) and set(got) == wanted


def test_trie_of_nothing(spark):
    assert trie_rows(spark, [], []) == []
    assert len(trie_rows(spark, [], [4, 9])) == 1


def test_node_table_is_minimal_and_rejects_foreign_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = prefix_trie.NodeTable(keys[:4000, 0], keys[:4000, 1])
    assert sorted(table.slots(*keys[:4000].T)) == list(range(4000))
    assert (table.slots(*keys[4000:].T) == -1).all()
