"""Catalog rules: validation, first sighting per URL, insert-only append, ids.

The catalog is unique on URL (compared byte for byte) and insert-only: a
stored product keeps the price and category it was first seen with.  The
steps always run in the order validate, first per URL, new offers, ids, so a
row that fails validation never claims its URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.schemas import CATALOG, CATALOG_PRICE, PRICE_COLUMNS
from offerlake.session import materialize

# Largest price the catalog's decimal(10,2) columns hold.
MAX_CATALOG_PRICE = 99_999_999.99
# Required text columns of a catalog row.
REQUIRED = ["name", "url", "category", "brand", "timestamp", "spider_name"]
# Arrival order of offers.
ORDER = ["fetched_at", "payload_id", "tile_pos"]


def reject_rules() -> list:
    """``(rule, failing condition)`` pairs, in the order reasons are reported."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in REQUIRED]
    too_large = F.lit(False)
    for p in PRICE_COLUMNS:
        too_large = too_large | F.coalesce(F.col(p) > F.lit(MAX_CATALOG_PRICE), F.lit(False))
    rules.append(("price_too_large", too_large))
    return rules


def validate_offers(offers: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reject_reason`` (the first failing rule, else NULL).

    NULL prices and a NULL code are allowed; prices above 99,999,999.99 do not
    fit the catalog and are rejected.  Rejected rows stay in the result: they
    still belong in the history.
    """
    reason = F.lit(None).cast("string")
    for rule, failing in reversed(reject_rules()):
        reason = F.when(failing, F.lit(rule)).otherwise(reason)
    return offers.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def valid_offers(offers: DataFrame) -> DataFrame:
    return validate_offers(offers).filter(F.col("valid")).drop("valid", "reject_reason")


def first_per_url(valid: DataFrame, order: list = ORDER) -> DataFrame:
    """The earliest row per URL by ``order``: ``(fetched_at, payload_id, tile_pos)``.

    A hash aggregate with ``min_by``: partial aggregation collapses hot keys
    (such as every ``No URL`` row) before the shuffle, so no task receives a
    whole hot group.
    """
    cols = [c for c in valid.columns if c != "url"]
    best = F.min_by(F.struct(*cols), F.struct(*order))
    return valid.groupBy("url").agg(best.alias("r")).select("url", *[F.col("r." + c).alias(c) for c in cols]).select(
        *valid.columns
    )


def new_offers(first: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose URL the catalog does not hold yet (byte comparison).

    A NULL URL never matches, so it is kept.  The catalog side is a single
    column; adaptive execution broadcasts it when it is small and falls back
    to a sort-merge anti join when it is not.
    """
    stored = catalog.select(F.col("url").alias("_stored_url")).filter(F.col("_stored_url").isNotNull())
    return first.join(stored, first["url"] == stored["_stored_url"], "left_anti")


def next_id(catalog: DataFrame) -> DataFrame:
    """One row: 1 + the largest stored id (1 for an empty catalog)."""
    return catalog.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("start"))


def assign_ids(new: DataFrame, catalog: DataFrame, order: list = ORDER) -> DataFrame:
    """Dense ids in arrival order (``order``), starting after the largest stored id.

    No global window: rows are sorted in ranges, one per task, and written with
    their place; a range's first id follows from the counts of the ranges
    before it, a table with one row per task.  Ranges are cut by quantiles of
    the whole order, so a minute with most of the rows is spread as well.
    """
    start = next_id(catalog).scalar()
    ranged = new.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id names the task in its upper bits and the place within it in the lower 33.
    placed = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbering")
    task = F.shiftright("_at", 33)
    counts = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", (F.coalesce(F.sum("_n").over(running), F.lit(0)) + start).alias("_base"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    return numbered.withColumn("id", (F.col("_base") + place).cast("long")).drop("_at", "_task", "_base")


def to_catalog_rows(offers: DataFrame) -> DataFrame:
    """Catalog columns and types: prices narrowed to decimal(10,2)."""
    return offers.select(
        *[
            (F.col(f.name).cast(CATALOG_PRICE) if f.name in PRICE_COLUMNS else F.col(f.name)).alias(f.name)
            for f in CATALOG.fields
        ]
    )


def append_rows(offers: DataFrame, catalog: DataFrame, order: list = ORDER) -> DataFrame:
    """The rows an append of ``offers`` adds to ``catalog``, with ids.

    Validate, keep the first row per URL, skip stored URLs, number the rest.
    Order columns (``fetched_at``, ``payload_id``, ``tile_pos``) are kept so
    callers can audit the load.
    """
    first = first_per_url(valid_offers(offers), order)
    return assign_ids(new_offers(first, catalog), catalog, order)


def audit_load(offers: DataFrame, catalog: DataFrame, by: tuple = ("run_id", "spider_name")) -> DataFrame:
    """Reconciles a load: offers = rejected + duplicates + already stored + inserted.

    Every offer is labelled once, so the counts are one aggregation: invalid
    rows are ``rejected``; valid rows that lost to an earlier row of the same
    URL are ``duplicates``; winners whose URL was stored are
    ``already_stored``; the rest are ``inserted``.
    """
    checked = validate_offers(offers)
    valid = checked.filter("valid")
    winners = first_per_url(valid.drop("valid", "reject_reason")).select(
        "payload_id", "tile_pos", F.lit(True).alias("_winner")
    )
    stored = catalog.select(F.col("url").alias("_stored_url")).filter(F.col("_stored_url").isNotNull()).distinct()
    labelled = (
        checked.join(winners, ["payload_id", "tile_pos"], "left")
        .join(stored, F.col("url") == F.col("_stored_url"), "left")
        .select(
            *by,
            F.when(~F.col("valid"), "rejected")
            .when(F.col("_winner").isNull(), "duplicates")
            .when(F.col("_stored_url").isNotNull(), "already_stored")
            .otherwise("inserted")
            .alias("_label"),
        )
    )
    labels = ["rejected", "duplicates", "already_stored", "inserted"]
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("offers"),
        *[F.count(F.when(F.col("_label") == lab, 1)).alias(lab) for lab in labels],
    )


def reject_report(offers: DataFrame) -> DataFrame:
    """Per source: offers, rejected, and the number failing each rule."""
    checked = validate_offers(offers)
    return checked.groupBy("spider_name").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        *[F.count(F.when(failing, 1)).alias(rule) for rule, failing in reject_rules() if rule not in ("null_timestamp", "null_spider_name")],
    )
