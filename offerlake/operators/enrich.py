"""Listing tiles enriched from product detail pages.

Collection and landing tiles carry no brand, and some carry no usable sale
price.  Each product's detail page supplies both.  The crawler fetched one
detail page per tile; here every detail page is parsed once, reduced to the
latest capture per run and URL, and joined to the tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.prices import NO_PRICE, NO_SALE_PRICE

NO_BRAND = "No brand"
OUT_OF_STOCK = "Sin Stock"


def latest_details(details: DataFrame) -> DataFrame:
    """The latest detail capture per ``(run_id, url)`` by ``(fetched_at, payload_id)``."""
    best = F.max_by(F.struct("brand", "detail_price"), F.struct("fetched_at", "payload_id"))
    return details.groupBy("run_id", "url").agg(best.alias("d")).select(
        "run_id", F.col("url").alias("_detail_url"), "d.brand", "d.detail_price"
    )


def enrich_from_details(raw: DataFrame, details: DataFrame) -> DataFrame:
    """Brand from the detail page; its price replaces an unusable list price.

    A tile matches the detail page of its own run whose URL equals its URL
    byte for byte.  Without a match (or with a NULL brand) the brand is
    ``No brand``.  When the sale text is ``No sale price`` or contains
    ``Sin Stock``, the list price becomes the detail price, or ``No price``.
    Everything else is unchanged; one row per tile.
    """
    d = latest_details(details).withColumnRenamed("run_id", "_detail_run").withColumnRenamed("brand", "_detail_brand")
    joined = raw.join(
        d, (raw["run_id"] == d["_detail_run"]) & (raw["url"] == d["_detail_url"]), "left"
    )
    unusable = (F.col("price_sale") == F.lit(NO_SALE_PRICE)) | F.col("price_sale").contains(OUT_OF_STOCK)
    price = F.when(F.coalesce(unusable, F.lit(False)), F.coalesce(F.col("detail_price"), F.lit(NO_PRICE))).otherwise(
        F.col("price")
    )
    return joined.withColumn("brand", F.coalesce(F.col("_detail_brand"), F.lit(NO_BRAND))).withColumn(
        "price", price
    ).drop("_detail_run", "_detail_url", "_detail_brand", "detail_price").select(*raw.columns)
