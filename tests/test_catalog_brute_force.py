"""The catalog append against a plain-Python version over the same raw offers."""

import re
from decimal import Decimal

import pytest

from offerlake import queries as q
from offerlake.sources.tables import Tables


def clean(value, comma=False):
    if value is None or value == "":
        return None
    if comma:
        value = value.replace(",", ".")
    out = value.strip()[:255]
    return out or None


def price(value):
    if value is None:
        return None
    digits = re.sub(r"[^0-9]", "", value, flags=re.ASCII).lstrip("0")
    return Decimal(min(int(digits), 10**38 - 1)) if digits else Decimal(0)


def normalized(r):
    url = None if r.url in (None, "") else r.url[:255] or None
    return {
        "payload_id": r.payload_id,
        "tile_pos": r.tile_pos,
        "fetched_at": r.fetched_at,
        "name": clean(r.name, comma=True),
        "url": url,
        "category": clean(r.category),
        "brand": clean(r.brand),
        "code": clean(r.code),
        "spider_name": clean(r.source),
        "price": price(r.price),
        "price_sale": price(r.price_sale),
        "price_benef": price(r.price_benef),
        "timestamp": r.fetched_at.replace(microsecond=0),
    }


def valid(o):
    required = ("name", "url", "category", "brand", "timestamp", "spider_name")
    prices = (o["price"], o["price_sale"], o["price_benef"])
    return all(o[c] is not None for c in required) and all(p is None or p <= Decimal("99999999.99") for p in prices)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_append_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    offers = [normalized(r) for r in q.union_sources(spark, folder).collect()]
    stored = Tables(spark, folder).stored_offers.select("id", "url").collect()
    stored_urls = {r.url for r in stored}
    first = {}
    for o in sorted(filter(valid, offers), key=lambda o: (o["fetched_at"], o["payload_id"], o["tile_pos"])):
        first.setdefault(o["url"], o)
    new = sorted(
        (o for url, o in first.items() if url not in stored_urls),
        key=lambda o: (o["fetched_at"], o["payload_id"], o["tile_pos"]),
    )
    start = max((r.id for r in stored), default=0) + 1
    cols = ("name", "url", "category", "price", "price_sale", "brand", "timestamp", "spider_name", "code", "price_benef")
    expected = {
        start + i: tuple(o[c] for c in cols) for i, o in enumerate(new)
    }
    got = {r.id: tuple(r[c] for c in cols) for r in q.assign_ids(spark, folder).collect()}
    assert len(expected) > 100
    assert got == expected
