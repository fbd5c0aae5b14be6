"""Catalog rules, loads and sinks on small offers built here."""

import os
import socket
import subprocess
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from offerlake.operators import catalog
from offerlake.schemas import CATALOG

T0 = datetime(2024, 7, 1, 10, 0, 0)
OFFERS = (
    "payload_id long, tile_pos int, name string, url string, category string, price decimal(38,0), "
    "price_sale decimal(38,0), price_benef decimal(38,0), brand string, code string, timestamp timestamp_ntz, "
    "spider_name string, fetched_at timestamp_ntz, run_id string"
)


def offer(pid, pos, url, price=100, brand="B", name="N", run="r1", seconds=0, spider="s"):
    t = T0 + timedelta(seconds=seconds, microseconds=pid)
    return (pid, pos, name, url, "cat", Decimal(price), Decimal(0), Decimal(0), brand, "c", t.replace(microsecond=0), spider, t, run)


def offers(spark, rows):
    return spark.createDataFrame(rows, OFFERS)


def empty_catalog(spark):
    return spark.createDataFrame([], CATALOG)


def test_validate_price_limit_and_required_fields(spark):
    df = offers(spark, [offer(1, 0, "u1", 99999999), offer(2, 0, "u2", 100000000), offer(3, 0, "u3", brand=None), offer(4, 0, None)])
    got = {r.payload_id: (r.valid, r.reject_reason) for r in catalog.validate_offers(df).collect()}
    assert got == {1: (True, None), 2: (False, "price_too_large"), 3: (False, "null_brand"), 4: (False, "null_url")}


def test_invalid_row_never_claims_its_url(spark):
    df = offers(spark, [offer(1, 0, "u", brand=None, seconds=0), offer(2, 0, "u", price=7, seconds=5)])
    rows = catalog.append_rows(df, empty_catalog(spark)).collect()
    assert [(r.url, r.price) for r in rows] == [("u", Decimal(7))]


def test_first_per_url_by_arrival_order_and_bytes(spark):
    df = offers(
        spark,
        [
            offer(3, 1, "No URL", seconds=9, spider="b"),
            offer(2, 0, "No URL", seconds=1, spider="a"),
            offer(4, 0, "https://x/P", seconds=2),
            offer(5, 0, "https://x/p", seconds=3),
        ],
    )
    got = sorted((r.url, r.payload_id) for r in catalog.first_per_url(df).collect())
    assert got == [("No URL", 2), ("https://x/P", 4), ("https://x/p", 5)]


def test_new_offers_skip_stored_urls_and_keep_null(spark):
    stored = spark.createDataFrame([(9, "N", "u1", "cat", Decimal(1), Decimal(1), "B", T0, "s", "c", Decimal(0))], CATALOG)
    df = offers(spark, [offer(1, 0, "u1", price=500), offer(2, 0, "u2"), offer(3, 0, None)])
    assert sorted((r.url or "") for r in catalog.new_offers(df, stored).collect()) == ["", "u2"]


def test_assign_ids_dense_after_largest_stored_id_in_arrival_order(spark):
    stored = spark.createDataFrame([(41, "N", "s1", "cat", Decimal(1), Decimal(1), "B", T0, "s", "c", Decimal(0))], CATALOG)
    rows = [offer(i, 0, f"u{i}", seconds=37 * i) for i in range(1, 8)]
    got = sorted((r.id, r.payload_id) for r in catalog.assign_ids(offers(spark, rows), stored).collect())
    assert got == [(41 + i, i) for i in range(1, 8)]


def test_audit_adds_up(spark):
    stored = spark.createDataFrame([(1, "N", "old", "cat", Decimal(1), Decimal(1), "B", T0, "s", "c", Decimal(0))], CATALOG)
    df = offers(spark, [offer(1, 0, "old"), offer(2, 0, "new"), offer(3, 0, "new", seconds=5), offer(4, 0, "bad", brand=None)])
    r = catalog.audit_load(df, stored).collect()[0]
    assert (r.offers, r.rejected, r.duplicates, r.already_stored, r.inserted) == (4, 1, 1, 1, 1)
