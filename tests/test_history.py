"""Imported history, price changes, catalog backfill and crawl coverage against plain Python.  Small rows are made up for the tests."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offerlake import queries as q
from offerlake.operators import history
from offerlake.sources.tables import read_table

NINES = int("9" * 38)


def plain_number(text):
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?(e\+[0-9]+)?", text or "", re.ASCII):
        return None
    return min(int(Decimal(text)), NINES)


def plain_time(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def plain_rows(spark, folder):
    found = []
    for r in read_table(spark, folder, "csv_history").collect():
        d = r.asDict()
        row = {c: d[c] or None for c in ("brand", "category", "code", "name", "spider_name", "url")}
        row |= {c: plain_number(d[c]) for c in ("price", "price_benef", "price_sale")}
        found.append(row | {"line_id": d["line_id"], "timestamp": plain_time(d["timestamp"])})
    return found


def test_written_numbers(spark):
    texts = ["12990.0", "0", "0.0", "007.9", "1.0901090109010901e+19", "1.29e+1", "9.99e+0", "1e+37", "1e+38", "1e+99999999999999999999", "0e+99"]
    texts += ["", None, "-1", "1.", ".5", "1e5", "1e-5", " 1", "1\n", "١٢", "1,5", "9" * 38, "9" * 39, "0" * 50 + "7", "12.5e+1"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", history.written_number(F.col("t")).alias("n")).collect()
    wanted = {t: plain_number(t) if t != "1e+99999999999999999999" else NINES for t in texts}
    assert {r["t"]: None if r["n"] is None else int(r["n"]) for r in got} == wanted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_changes(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [(r["url"], r["timestamp"], (0, r["timestamp"], r["line_id"], 0), r["spider_name"], r["price"], r["price_sale"]) for r in plain_rows(spark, folder)]
    offers = q._offers(spark, folder, ()).collect()
    rows += [(o["url"], o["timestamp"], (1, o["fetched_at"], o["payload_id"], o["tile_pos"]), o["spider_name"], o["price"], o["price_sale"]) for o in offers]
    last = defaultdict(dict)
    for url, stamp, order, *values in sorted((r for r in rows if r[0] and r[1] and r[0] != "No URL"), key=lambda r: r[2]):
        last[url][stamp.date()] = values
    wanted = set()
    for url, days in last.items():
        before = None
        for day in sorted(days):
            if before and before[1:] != days[day][1:]:
                wanted.add((url, day, days[day][0], before[1], days[day][1], before[2], days[day][2]))
            before = days[day]
    got = [tuple(r) for r in q.price_changes(spark, folder).collect()]
    assert len(got) == len(wanted) > 0 and set(got) == wanted


def test_category_of_a_page_url(spark):
    from offerlake.operators.paging import category_token

    template = "https://a.example/{category}?page={page}"
    urls = {"https://a.example/abc?page=12": "abc", "https://a.example/abc?page=x": "", "https://a.example/abc?page=1&b=2": "", "/abc?page=1": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", category_token(F.col("u"), F.lit(template)).alias("c")).collect()
    assert {r["u"]: r["c"] for r in rows} == urls
