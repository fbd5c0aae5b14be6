"""Related documents meet in packing wherever they are stored.  All texts are made up for the tests."""

import random

from offerlake.llm import packing


def placed(docs):
    return {(r["doc_id"], r["start"]): (r["sequence_id"], r["offset"]) for r in packing.pack(docs).collect()}


def related(n_groups, size=10):
    """Documents ``i``, ``i + n_groups``, ... share two words that no other group has."""
    rng = random.Random(4)
    common = [f"common{'abcdefghijklmnopqrst'[i]}" for i in range(20)]
    name = lambda i: "abcdefghij"[i // 10] + "abcdefghij"[i % 10]
    return [(i, " ".join(rng.choices(common, k=80) + [f"one{name(i % n_groups)}", f"two{name(i % n_groups)}"])) for i in range(n_groups * size)]


def test_related_documents_share_a_window(spark):
    n_groups, size = 40, 10
    docs = spark.createDataFrame(related(n_groups, size), "doc_id long, text string").repartition(6, "doc_id")
    windows = {}
    for (doc, _), (window, _) in placed(docs).items():
        windows.setdefault(window, set()).add(doc)
    met = {(i, j) for group in windows.values() for i in group for j in group if i < j}
    related_pairs = sum((j - i) % n_groups == 0 for i, j in met)
    assert related_pairs >= 0.8 * n_groups * size * (size - 1) / 2


def test_windows_do_not_depend_on_the_batch_size(spark):
    docs = spark.createDataFrame([*related(60), (500, None), (501, ""), (502, "é " * 9000)], "doc_id long, text string").repartition(2, "doc_id")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, found = spark.conf.get(key), []
    try:
        for size in (7, 10_000):
            spark.conf.set(key, str(size))
            found.append(placed(docs))
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1]
