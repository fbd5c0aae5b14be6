"""The price history: lines of earlier CSV files, and how prices changed.

The catalog keeps the first price of a product; every later price is only in
the daily history.  Files that an earlier crawler wrote are imported with the
numbers they write, so that old and new offers form one history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import parse_timestamp_text
from offerlake.functions.urls import NO_URL
from offerlake.schemas import OFFER_PRICE, PRICE_COLUMNS
from offerlake.session import materialize

#: Digits that the history's price columns hold.
PRICE_DIGITS = 38
_NUMBER = r"^([0-9]+)(?:\.([0-9]+))?(?:e\+([0-9]+))?\z"


def written_number(text: Column) -> Column:
    """The whole part of a printed number such as ``12990.0`` or ``1.2990129e+19``, exactly.

    Numbers with more than 38 digits give 38 nines.  Text that is no such
    number, empty text and NULL give NULL.
    """
    part = lambda i: F.regexp_extract(text, _NUMBER, i)
    exponent = F.when(part(3) == "", F.lit(0)).otherwise(F.coalesce(part(3).try_cast("long"), F.lit(10**15)))
    digits = F.regexp_replace(F.concat(part(1), part(2)), "^0+", "")
    leading = F.length(part(1)) + F.length(part(2)) - F.length(digits)
    before_point = F.length(part(1)) - leading + exponent
    whole = F.substr(F.rpad(digits, PRICE_DIGITS, "0"), F.lit(1), before_point.cast("int"))
    value = (
        F.when((digits == "") | (before_point <= 0), F.lit("0"))
        .when(before_point > PRICE_DIGITS, F.lit("9" * PRICE_DIGITS))
        .otherwise(whole)
    )
    return F.when(text.rlike(_NUMBER), value.try_cast(OFFER_PRICE))


def import_history(lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed history rows of stored CSV lines, one per line.

    Texts were cleaned when they were written, so they stay as they are; only
    empty ones become NULL.  Columns named in ``keep`` are carried through.
    """
    texts = ["brand", "category", "code", "name"]
    stamp = parse_timestamp_text(F.col("timestamp"), F.lit(None).cast("timestamp_ntz"))
    filled = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    rows = lines.select(
        "line_id",
        *[filled(c) for c in texts],
        *[written_number(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        filled("spider_name"),
        stamp.alias("timestamp"),
        filled("url"),
        *keep,
    )
    return rows.withColumn("day", F.date_format(F.to_date("timestamp"), "yyyy_MM_dd"))


def in_arrival_order(imported: DataFrame) -> DataFrame:
    """Imported rows with the order columns that catalog loads use: by time, then by line."""
    return imported.select(
        "*", F.col("timestamp").alias("fetched_at"), F.col("line_id").alias("payload_id"), F.lit(0).alias("tile_pos")
    )


def daily_offers(imported: DataFrame, offers: DataFrame) -> DataFrame:
    """The last offer of each product URL and day: storefront and prices.

    ``imported`` come before ``offers`` of the same day.  Offers without URL or
    time are left out.  Partial aggregation finds the last ones, so no task
    sees all offers of a popular product.
    """
    columns = ["url", "timestamp", "spider_name", *PRICE_COLUMNS]
    old = in_arrival_order(imported).withColumn("later", F.lit(False))
    new = offers.withColumn("later", F.lit(True))
    both = [
        rows.select(*columns, F.struct("later", "fetched_at", "payload_id", F.col("tile_pos").cast("int").alias("tile_pos")).alias("order"))
        for rows in (old, new)
    ]
    history = both[0].unionByName(both[1]).filter(F.col("url").isNotNull() & F.col("timestamp").isNotNull() & (F.col("url") != NO_URL))
    last = F.max_by(F.struct("spider_name", *PRICE_COLUMNS), F.col("order"))
    return history.groupBy("url", F.to_date("timestamp").alias("day")).agg(last.alias("now")).select("url", "day", "now.*")


def price_changes(imported: DataFrame, offers: DataFrame) -> DataFrame:
    """The days on which a product's last list or sale price differs from that of its previous day.

    A day counts by its last offer, so a price that returns within the day is no change.
    """
    order = Window.partitionBy("url").orderBy("day")
    before = F.lag(F.struct("price", "price_sale")).over(order)
    changed = daily_offers(imported, offers).withColumn("before", before).filter(
        F.col("before").isNotNull()
        & ~(F.col("price").eqNullSafe(F.col("before.price")) & F.col("price_sale").eqNullSafe(F.col("before.price_sale")))
    )
    return changed.select(
        "url",
        "day",
        "spider_name",
        F.col("before.price").alias("previous_price"),
        "price",
        F.col("before.price_sale").alias("previous_price_sale"),
        "price_sale",
    )


def listing_gaps(imported: DataFrame, offers: DataFrame) -> DataFrame:
    """When a product vanished from its storefront, for how many crawls, and when it came back.

    ``imported`` has the ``file`` and ``offers`` the ``run_id`` of each row: a
    storefront's crawl is one of either with a row of it.  Crawls are numbered by
    their first time, so a gap is a jump between the numbers of two successive
    sightings, and no row is made for the crawls in between.
    """
    columns = ["spider_name", "url", "timestamp"]
    seen = imported.select(*columns, F.col("file").alias("crawl"), F.lit(0).alias("part"))
    seen = seen.unionByName(offers.select(*columns, F.col("run_id").alias("crawl"), F.lit(1).alias("part")))
    seen = seen.filter(F.col("spider_name").isNotNull() & F.col("timestamp").isNotNull())
    crawl = ["spider_name", "part", "crawl"]
    sightings = materialize(seen.groupBy(*crawl, "url").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")), "sightings")
    # One row per storefront and crawl.
    storefront = Window.partitionBy("spider_name")
    crawls = sightings.groupBy(*crawl).agg(F.min("first").alias("began"))
    crawls = crawls.select(
        *crawl,
        F.row_number().over(storefront.orderBy("began", "crawl", "part")).alias("number"),
        F.count(F.lit(1)).over(storefront).alias("crawls"),
    )
    products = sightings.filter(F.col("url").isNotNull() & (F.col("url") != NO_URL)).join(crawls, crawl)
    order = Window.partitionBy("spider_name", "url").orderBy("number")
    after = F.lead(F.struct("number", "first")).over(order)
    missed = F.coalesce(F.col("after.number"), F.col("crawls") + 1) - F.col("number") - 1
    return products.withColumn("after", after).withColumn("crawls_missed", missed.cast("long")).filter("crawls_missed > 0").select(
        "spider_name",
        "url",
        F.col("crawl").alias("last_crawl"),
        F.col("last").alias("last_seen"),
        "crawls_missed",
        F.col("after.first").alias("back_seen"),
    )
