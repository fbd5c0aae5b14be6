"""Inputs that once gave wrong results.  All texts are made up for the tests."""

from pyspark.sql import functions as F

from offerlake.llm import exact_dedup, language_id, line_templates, mixing, private_data, quality


def test_a_similarly_named_folder_is_not_read(spark, tmp_path):
    docs = spark.createDataFrame([(1, "same text"), (2, "sametext"), (3, None)], "doc_id long, text string")
    for name in ("documents.parquet", "documents.parquet_old"):
        docs.write.parquet(str(tmp_path / name))
    found = exact_dedup.deduplicate(spark, str(tmp_path / "documents.parquet")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(1, 1, 2), (2, 1, 2), (3, 3, 1)}


def test_two_hundred_languages(spark):
    letters = "abcdefghijklmnopqrst"
    word = lambda i: letters[i % 20] * 3 + letters[i // 20] * 3
    rows = [(i, " ".join([word(i)] * 20), f"l{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert sum(r["lang"] == f"l{r['doc_id']}" for r in found) >= 190


#: Columns that a user's table may have and that operators use for their own work.
EXTRA = ["n_words", "kept", "_own", "_w", "row", "_gone", "gone", "n_dropped", "copies", "_copies", "_copy", "context", "spans"]


def test_extra_columns_of_any_name_are_kept(spark):
    text = "\n".join(" ".join(f"w{i}x{j}" if j else f"start{i}" for j in range(12)) for i in range(9))
    rows = [(i, f"{text}\nmail a{i}@b.example now", "en", "s") for i in range(4)] + [(9, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in EXTRA])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    results = {
        "good": quality.keep_good(docs, labels),
        "lines": line_templates.without_templates(docs),
        "mix": mixing.mixed_documents(docs, labels),
        "private": private_data.sanitise(docs),
    }
    for name, result in results.items():
        assert result.columns == docs.columns, name
        found = result.collect()
        assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in EXTRA), name
    judged = quality.judge(docs, labels).where("doc_id = 1").first()
    assert judged["n_words"] == 9 * 12 + 3 and judged["row"] == "row1"


def test_terms_are_replaced_and_disclose_nothing_afterwards(spark):
    texts = [f"ask Zorblatt, or write to zed@mail.example about item{i}" for i in range(5)]
    texts += ["Zorblatt was here", None, ""] + [f"ask nothing about item{i} or write to us" for i in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string")
    found = private_data.find_private_data(docs)
    assert found.count() == docs.count()
    clean = private_data.sanitise(docs)
    got = [(r["doc_id"], r["text"]) for r in clean.collect()]
    assert len(got) == len(rows) + 2
    assert {t for i, t in got if i == 0} == {"ask [term], or write to [email] about item0"}
    assert {t for i, t in got if i == 5} == {"[term] was here"} and dict(got)[6] is None
    assert private_data.disclosing_terms(private_data.find_entities(clean), clean).isEmpty()


def test_a_text_repeated_as_rows_is_one_text(spark):
    rows = [(0, "Zorblatt zed@mail.example")] * 5 + [(i, f"word{i}") for i in range(1, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert private_data.disclosing_terms(private_data.find_entities(docs), docs).isEmpty()


def test_long_lines_that_differ_in_many_words_stay(spark):
    same = [f"same{chr(97 + i)}" for i in range(24)]
    line = lambda n, k: " ".join(same + [f"{chr(97 + k)}{chr(97 + j)}own" for j in range(n)])
    rows = [(k, f"{line(3, k)}\n{line(8, k)}") for k in range(6)]
    left = line_templates.drop_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {k: line(8, k) if k else rows[0][1] for k in range(6)}


def test_sampling_keys_fill_their_ranges_evenly(spark):
    for weight in (mixing.GOOD, mixing.UNKNOWN, mixing.POOR):
        key = mixing._sampling_key(F.col("id"), F.lit(weight), mixing.POOR, 0)
        ranges = spark.range(100_000).groupBy(F.floor(key * 100)).count()
        assert ranges.agg(F.max("count")).first()[0] < 1.1 * 1000 * weight / mixing.POOR
