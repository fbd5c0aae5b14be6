"""Signs that a storefront or the catalog needs a look: selectors that find nothing, products no longer listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import parse_price, strip_text
from offerlake.functions.urls import NO_SKU, NO_URL
from offerlake.schemas import PRICE_COLUMNS

#: What extraction writes where a page has no name or brand.
NO_NAMES = ["No name", "Unknown Product Name"]
NO_BRANDS = ["No brand", "Unknown Brand"]
FALLBACKS = {"url": [NO_URL], "name": NO_NAMES, "brand": NO_BRANDS, "code": [NO_SKU]}


def selector_health(page_info: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run, source and layout: pages, pages without tiles, offers, and offers that lack a field.

    ``page_info`` has one row per status-200 listing capture with ``n_tiles``.
    A layout whose tiles are no longer found keeps its row, with every page
    empty.  A field that a layout never supplies is lacking in every offer.
    """
    key = ["run_id", "source", "layout"]
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    pages = page_info.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pages"), count(F.coalesce("n_tiles", F.lit(0)) == 0, "empty_pages")
    )
    lacking = []
    for field, fallbacks in FALLBACKS.items():
        value = F.coalesce(F.col(field), F.lit(""))
        lacking.append(count((strip_text(value) == "") | value.isin(*fallbacks), f"no_{field}"))
    unpriced = F.lit(True)
    for field in PRICE_COLUMNS:
        unpriced = unpriced & (F.coalesce(parse_price(field), F.lit(0)) == 0)
    offers = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("offers"), *lacking, count(unpriced, "no_price"))
    return pages.join(offers, key, "left").fillna(0).select(
        *key, "pages", "empty_pages", "offers", *[f"no_{field}" for field in FALLBACKS], "no_price"
    )


def latest_crawls(offers: DataFrame) -> DataFrame:
    """``spider_name`` and ``run_id`` of each storefront's latest crawl, the one of its latest capture."""
    last = F.max(F.struct("fetched_at", "run_id")).alias("last")
    return offers.filter(F.col("spider_name").isNotNull()).groupBy("spider_name").agg(last).select("spider_name", "last.run_id")


def stale_catalog(stored: DataFrame, offers: DataFrame, coverage: DataFrame) -> DataFrame:
    """Stored products that their storefront's latest crawl no longer lists, and when they were last seen.

    ``missing_pages`` is the number of listing pages that crawl did not get: a
    product on one of them may still be on sale.  URLs are compared byte for
    byte, as the catalog does.
    """
    latest = latest_crawls(offers)
    listed = offers.join(latest, ["spider_name", "run_id"], "left_semi").select("spider_name", "url").distinct()
    seen = offers.groupBy("url").agg(F.max("timestamp").alias("seen"))
    missing = coverage.select(F.col("source").alias("spider_name"), "run_id", F.col("missing").alias("missing_pages"))
    gone = stored.filter(F.col("url") != NO_URL).join(listed, ["spider_name", "url"], "left_anti")
    return gone.join(latest, "spider_name").join(seen, "url", "left").join(missing, ["spider_name", "run_id"], "left").select(
        "id",
        "url",
        "name",
        "spider_name",
        "run_id",
        F.coalesce("seen", "timestamp").alias("last_seen"),
        F.coalesce("missing_pages", F.lit(0)).cast("long").alias("missing_pages"),
    )
