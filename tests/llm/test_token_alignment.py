"""Token alignment against a plain version.  All texts are made up for the tests."""

import collections
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from offerlake.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def texts():
    rng = random.Random(2)
    words = ["hello", "worlds", "déjà", "don't", "x1y22", "…", "<s>", "<|endoftext|>", "\n\n", "  ", "日本語", "🙂", " ", "12345", "</s>"]
    found = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(25)]
    return [*found, found[0], found[0], None, "", " ", "has ▁ inside", "\x00", "long " * 5000]


def plain(text, a, b, aligner):
    """Groups and links of one text by looking at every pair of tokens."""
    full = (" " + (text or "")).encode()
    ids = [a.encode(full.decode(), add_special_tokens=False).ids, b.encode(text or "")]
    pieces = [aligner.vocabulary_a.pieces, aligner.vocabulary_b.pieces]
    if not text or any(b"".join(p[i] for i in one) != full for one, p in zip(ids, pieces)):
        return [], []
    spans = []
    for one, p in zip(ids, pieces):
        at, found = 0, []
        for i in one:
            found.append((at, at + len(p[i]), i))
            at += len(p[i])
        spans.append(found)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [[[i for s, e, i in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)] if len(cuts) < 300 else None
    starts = collections.defaultdict(list)
    links, j = [], 0
    for s, e, i in spans[0]:
        while spans[1][j][1] <= s:
            j += 1
        k = j
        while k < len(spans[1]) and spans[1][k][0] < e:
            links.append((i, spans[1][k][2]))
            k += 1
    return groups, links


@pytest.mark.parametrize("common", [1_000_000, 5])
def test_alignment_equals_a_plain_one(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rows = [(i // 2, t, 7) for i, t in enumerate(texts())]
    got = token_alignment.align(spark.createDataFrame(rows, "doc_id long, text string, n_a int"), *PATHS).collect()
    aligner = token_alignment.aligner(*PATHS)
    found = [plain(t, aligner.a, aligner.b, aligner) for _, t, _ in rows]
    counts = collections.Counter(pair for _, links in found for pair in set(links))
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    wanted = collections.Counter(
        (i, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links)) for (i, _, _), (_, links) in zip(rows, found)
    )
    assert collections.Counter((r["doc_id"], r["n_links"], r["n_best"], r["count_sum"]) for r in got) == wanted
    described = {";".join("|".join(",".join(map(str, side)) for side in group) for group in groups) for groups, _ in found if groups is not None}
    assert described <= {r["groups"] for r in got}


def test_digest_in_place_of_groups(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    whole, short = (token_alignment.align(docs, *PATHS, groups=g).first()["groups"] for g in (None, F.sha2("groups", 256)))
    assert short == hashlib.sha256(whole.encode()).hexdigest()


def test_empty_table(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_both_libraries_agree_on_characters():
    aligner = token_alignment.aligner(*PATHS)
    characters = [chr(c) for c in range(0x3000)]
    for start in range(0, 0x3000, 256):
        text = "".join(f" a{c} {c}b{c}1 {c}{c}  {c}.{c}\n{c}'s" for c in characters[start : start + 256])
        assert aligner.encode_a(text).tolist() == aligner.a.encode(text, add_special_tokens=False).ids
