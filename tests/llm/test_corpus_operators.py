"""Each corpus operator against a plain version on small rows.  All texts are made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import exact_dedup, gated_lm, language_id, line_templates, mixing, near_dedup, packing, private_data, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed=1, n=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(rng.randint(1, 5))) for _ in range(n)]
    texts += [texts[0], texts[1] + " more", texts[2].replace(" ", "  "), "", None, " \t\n", "one", "a b a b a b a b", "é" * 3000]
    return [(i, t, ["en", None][i % 2], ["s", "t", None][i % 3], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(50)], "doc_id long, quality int, toxic int")


def test_text_statistics(docs, rows):
    got = {r["doc_id"]: r for r in quality.with_statistics(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(10, 0, 0.3), (200, 1, 0.02), (500, 4, 0.02)]
    for n, k, p in cases:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(n), F.lit(k), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_quality_keeps_columns_and_handles_no_rows(docs, labels):
    kept = quality.keep_good(docs.withColumn("stratum", F.lit(1)), labels)
    assert kept.columns == [*docs.columns, "stratum"]
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_a_rare_language_is_judged_by_all_its_labels(spark):
    text = " ".join(f"w{i}" for i in range(60))
    lang = F.when(F.col("id") < 1500, "rare").otherwise("common")
    docs = spark.range(120_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), lang.alias("lang"))
    poor = spark.createDataFrame([(-1, text + " #" * 50, "rare")], docs.schema)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    judged = quality.judge(docs.union(poor), labels)
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [-1]


def test_mix_meets_targets(docs, labels):
    out = mixing.mix(docs, labels).collect()
    assert len(out) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in out)
    total = sum(r["size"] for r in out)
    targets = {r["source"]: r["target"] for r in out}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in out if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)


def test_exact_copies_even_with_a_colliding_digest(spark, docs, rows, tmp_path):
    path = str(tmp_path / "documents.parquet")
    docs.write.parquet(path)
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    for digest in (exact_dedup.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)):
        got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(spark, path, digest).collect()}
        assert got == expected


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_recurring_lines_stay_once(spark):
    own = ["alpha beta gamma delta one", "words of the second text here", "third text has other words", "a fourth and last one stands"]
    texts = [f"{own[i]}\nPage {i + 7} of the big yearly report\n" for i in range(4)] + [None]
    out = line_templates.drop_templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in out.collect()}
    assert got == {0: (texts[0], 0), **{i: (own[i] + "\n", 1) for i in (1, 2, 3)}, 4: (None, 0)}


def lines_left(spark, texts):
    out = line_templates.drop_templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r["text"] for r in out.orderBy("doc_id").collect()]


def test_rows_of_numbers_are_no_template(spark):
    rows = ["12.5 13.1 14.0", "2019 2020 2021", "7 8 9", "Reds 2 Blues 1", "Reds 0 Blues 4", "Reds 3 Blues 3"]
    assert lines_left(spark, rows) == rows
    assert lines_left(spark, ["1 2 3"] * 3) == ["1 2 3", "", ""]
    dated = [f"All rights reserved by the owner {year}" for year in (2019, 2020, 2021)]
    assert lines_left(spark, dated) == [dated[0], "", ""]


def test_long_lines_go_from_the_second_document_on(spark):
    long = " ".join(f"word{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(50))
    short = long.rsplit(" ", 1)[0]
    assert lines_left(spark, [f"{long}\none", f"two\n{long}"]) == [f"{long}\none", "two"]
    assert lines_left(spark, [short, short]) == [short, short]


def test_one_leaf_holds_several_templates_and_ordinary_lines(spark):
    names = ["ada", "bob", "cleo", "dan", "eve", "finn"]
    lines = [f"please write to {n} before the end of this week" for n in names[:3]]
    lines += [f"please write to the desk that {n} left in may" for n in names[3:]]
    odd = [f"please write to {' '.join(f'{w}{n}' for w in 'pqrstuv')}" for n in names]
    assert lines_left(spark, lines + odd) == [lines[0], "", "", lines[3], "", "", *odd]
    # Several lines of one document do not make a template.
    assert lines_left(spark, ["\n".join(lines[:3])]) == ["\n".join(lines[:3])]


def test_private_data_spans(spark):
    text = "é mail a.b@c.de or 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +49 (30) 1234-567"
    found = private_data.find_private_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    got = {r["doc_id"]: {k: [text[s["start"] : s["end"]] for s in r[k]] for k in private_data.KINDS} for r in found.collect()}
    assert got[1] == {"email": ["a.b@c.de"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+49 (30) 1234-567"], "term": []}
    assert not any(got[2].values())


def test_disclosing_terms_are_found_everywhere(spark):
    # The name and the address are made up for this test.
    far = " ".join(["some words between"] * 10)
    texts = [f"Zorblatt, {far} number {w} {far} zorb@mail.example" for w in ("one", "two", "six", "ten")]
    texts += ["Ask (ZORBLATT) for it"] + [f"{far} number {w} one two six ten" for w in "abcdefghij" * 20]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["term"]] for r in found.collect()}
    assert got == {i: ["Zorblatt"] if i < 4 else ["ZORBLATT"] if i == 4 else [] for i in range(len(texts))}


def test_mixed_language_spans(spark):
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    train = [(i, make("abcde" if i % 2 else "vwxyz", 60), "xx" if i % 2 else "yy") for i in range(40)]
    model = language_id.train(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    test = [(1, make("abcde", 20) + " " + make("vwxyz", 30)), (2, None), (3, "12 34")]
    got = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(test, "doc_id long, text string"), model).collect()}
    assert [(s["lang"], s["n_words"]) for s in got[1]["spans"]] == [("xx", 20), ("yy", 30)]
    assert (got[1]["lang"], got[2]["lang"], got[3]["lang"]) == ("yy", "und", "und")


def test_base_score_and_learning(docs, rows):
    got = {r["doc_id"]: r for r in gated_lm.train_and_score(docs, docs).collect()}
    texts = {i: (t or "").encode().lower().split() + [0] for i, t, *_ in rows}
    counts = collections.Counter(w for t in texts.values() for w in t)
    floor = np.log10(sum(counts.values()) + len(counts) + 1)
    for i, tokens in texts.items():
        assert got[i]["base_score"] == pytest.approx(sum(np.log10(counts[w] + 1) - floor for w in tokens))
        assert got[i]["n_known"] == got[i]["n_tokens"] == len(tokens) and got[i]["score"] < 0


def test_packing_is_a_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size <= packing.WINDOW and size & (size - 1) == 0
