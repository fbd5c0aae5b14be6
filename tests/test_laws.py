"""Laws of the catalog load, checked on the stored tables and on rows built here."""

import random
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from offerlake.operators import api, catalog
from offerlake.plans import crawl
from offerlake.sources.tables import Tables


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_steps_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    offers = crawl.all_offers(t.payloads, t.sources, ()).cache()
    results = []
    for n in (1, 5, 13):
        rows = catalog.append_rows(offers.repartition(n), t.stored_offers)
        results.append(bag(catalog.to_catalog_rows(rows)))
    assert results[0] == results[1] == results[2]


def greedy(rows):
    kept, urls, ids = [], set(), set()
    for pos, cid, url in rows:
        if (url is not None and url in urls) or (cid is not None and cid in ids):
            continue
        kept.append(pos)
        urls.add(url)
        ids.add(cid)
    return kept


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("123")), st.one_of(st.none(), st.sampled_from("ABC"))), max_size=8))
def test_category_dedupe_is_a_greedy_fold(spark, pairs):
    rows = [(i, cid, url) for i, (cid, url) in enumerate(pairs)]
    df = spark.createDataFrame(
        [(7, "r", None, pos, cid, "n", url) for pos, cid, url in rows],
        "payload_id long, run_id string, fetched_at timestamp_ntz, position int, category_id string, category string, url string",
    )
    got = [r.position for r in api.dedupe_categories(df).orderBy("position").collect()]
    assert got == greedy(rows)


def test_first_per_url_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randrange(3), f"u{rng.randrange(6)}", rng.randrange(5)) for i in range(60)]
    df = spark.createDataFrame(rows, "payload_id long, tile_pos int, url string, t int").withColumn(
        "fetched_at", F.timestamp_seconds(F.col("t")).cast("timestamp_ntz")
    )
    got = {r.url: (r.payload_id, r.tile_pos) for r in catalog.first_per_url(df).collect()}
    expected = {}
    for pid, pos, url, t in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        expected.setdefault(url, (pid, pos))
    assert got == expected
