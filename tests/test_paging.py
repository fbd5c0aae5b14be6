"""Page selection, category dedupe, offset planning and fetch states."""

from datetime import datetime, timedelta

from payload_rows import payload_rows
from pyspark.sql import functions as F

from offerlake.operators import api, discovery, paging

T0 = datetime(2024, 7, 1, 10, 0, 0)
INFO = "payload_id long, run_id string, source string, layout string, category string, page_no int, url string, status int, fetched_at timestamp_ntz, n_tiles int, has_next boolean"


def info(spark, rows):
    full = [
        (pid, "r1", "s", layout, cat, no, url, 200, T0 + timedelta(seconds=pid), n, nxt)
        for pid, layout, cat, no, url, n, nxt in rows
    ]
    return spark.createDataFrame(full, INFO)


def test_trim_chain_stops_at_empty_page(spark):
    df = info(spark, [(1, "grid", "c", 1, "u1", 48, True), (2, "grid", "c", 2, "u2", 0, True), (3, "grid", "c", 3, "u3", 48, True)])
    assert [r.page_no for r in paging.trim_page_chain(df).collect()] == [1]


def test_trim_chain_keeps_last_page_and_stops_at_gap(spark):
    df = info(
        spark,
        [
            (1, "tiered", "a", 1, "u1", 5, True),
            (2, "tiered", "a", 2, "u2", 5, False),
            (3, "tiered", "a", 3, "u3", 5, True),
            (4, "simple", "b", 1, "v1", 5, True),
            (5, "simple", "b", 3, "v3", 5, True),
            (6, "grid", "z", 2, "w2", 5, True),
        ],
    )
    got = sorted((r.category, r.page_no) for r in paging.trim_page_chain(df).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1)]


def test_final_snapshot(spark):
    repeat = info(spark, [(1, "positional", "c", 1, "a", 5, None), (2, "positional", "c", 2, "b", 5, None), (3, "positional", "c", 3, "b", 5, None)])
    assert [r.page_no for r in paging.final_snapshot(repeat).collect()] == [3]
    none = info(spark, [(1, "positional", "c", 1, "a", 5, None), (2, "positional", "c", 2, "b", 5, None)])
    assert [r.page_no for r in paging.final_snapshot(none).collect()] == [2]


def test_usable_pages_take_latest_capture_of_each_request(spark):
    df = info(spark, [(1, "api", "c", 1, "u", None, None), (2, "api", "c", 1, "u", None, None), (3, "landing", "l", None, "p", 0, None)])
    assert sorted(r.payload_id for r in paging.usable_listing_pages(df).collect()) == [2, 3]


def test_dedupe_categories_is_greedy_on_kept_rows(spark):
    cats = spark.createDataFrame(
        [(1, "r", T0, 0, "1", "A", "uA"), (1, "r", T0, 1, "1", "B", "uB"), (1, "r", T0, 2, "2", "B", "uB2"), (1, "r", T0, 3, "3", "C", "uA")],
        "payload_id long, run_id string, fetched_at timestamp_ntz, position int, category_id string, category string, url string",
    )
    got = [(r.position, r.category_id) for r in api.dedupe_categories(cats).orderBy("position").collect()]
    assert got == [(0, "1"), (2, "2")]


def test_plan_offset_pages(spark, data_dir):
    sources = spark.createDataFrame(
        [("api", "api", "https://b.example", "b.example", "https://a.example/s?category={category}&from={start}&count={size}", 48)],
        "source string, layout string, base_url string, allowed_domain string, url_template string, page_size int",
    )
    bodies = {1: '{"total": 0, "hits": []}', 2: '{"total": 48, "hits": []}', 3: '{"total": 49, "hits": []}', 4: '{"total": "x"}'}
    p = payload_rows(
        spark,
        [
            {"payload_id": k, "source": "api", "layout": "api", "category": f"c{k}", "url": f"https://a.example/s?category=k{k}&from=0", "body": b}
            for k, b in bodies.items()
        ],
    )
    got = sorted((r.category, r.offset, r.url) for r in api.plan_offset_pages(p, sources).collect())
    assert got == [
        ("c2", 0, "https://a.example/s?category=k2&from=0&count=48"),
        ("c3", 0, "https://a.example/s?category=k3&from=0&count=48"),
        ("c3", 48, "https://a.example/s?category=k3&from=48&count=48"),
    ]


def test_classify_fetches(spark):
    rows = []
    pid = 0
    for url, statuses in {"a": [503] * 3, "b": [503] * 4, "c": [404], "d": [503, 200]}.items():
        for i, status in enumerate(statuses, start=1):
            pid += 1
            rows.append({"payload_id": pid, "url": url, "status": status, "attempt": i, "fetched_at": T0 + timedelta(seconds=pid)})
    rows.append(dict(rows[-1]))
    got = {r.url: (r.state, r.attempts) for r in discovery.classify_fetches(payload_rows(spark, rows)).collect()}
    assert got == {"a": ("retry", 3), "b": ("failed", 4), "c": ("failed", 1), "d": ("ok", 2)}


def test_host_allowed(spark):
    df = spark.createDataFrame(
        [("https://shop.example/x",), ("HTTPS://WWW.SHOP.EXAMPLE/y",), ("https://shop.example.evil.example/",), ("https://other.example/",), ("not a url",)],
        "url string",
    )
    got = [r[0] for r in df.select(discovery.host_allowed(F.col("url"), F.lit("shop.example"))).collect()]
    assert got == [True, True, False, False, False]
