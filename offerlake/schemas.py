"""Fixed schemas of the stored inputs and of the tables the jobs produce."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("run_id", StringType()),
    ("source", StringType()),
    ("layout", StringType()),
    ("kind", StringType()),
    ("category", StringType()),
    ("page_no", IntegerType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("attempt", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

SOURCES = _struct(
    ("source", StringType()),
    ("layout", StringType()),
    ("base_url", StringType()),
    ("allowed_domain", StringType()),
    ("url_template", StringType()),
    ("page_size", IntegerType()),
)

SEEDS = _struct(("source", StringType()), ("position", IntegerType()), ("category", StringType()))

FRONTIER = _struct(
    ("run_id", StringType()),
    ("source", StringType()),
    ("layout", StringType()),
    ("category", StringType()),
    ("page_no", IntegerType()),
    ("url", StringType()),
    ("dont_filter", BooleanType()),
)

RUN_EVENTS = _struct(
    ("run_id", StringType()),
    ("source", StringType()),
    ("event", StringType()),
    ("ts", TimestampNTZType()),
    ("exit_code", IntegerType()),
)

#: Lines of daily CSV files as an earlier crawler wrote them.
CSV_HISTORY = _struct(
    ("line_id", LongType()),
    *[(c, StringType()) for c in ["file", "brand", "category", "code", "name", "price", "price_benef", "price_sale", "spider_name", "timestamp", "url"]],
)

CATALOG_PRICE = DecimalType(10, 2)
OFFER_PRICE = DecimalType(38, 0)

CATALOG = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("url", StringType()),
    ("category", StringType()),
    ("price", CATALOG_PRICE),
    ("price_sale", CATALOG_PRICE),
    ("brand", StringType()),
    ("timestamp", TimestampNTZType()),
    ("spider_name", StringType()),
    ("code", StringType()),
    ("price_benef", CATALOG_PRICE),
)

TABLE_SCHEMAS = {
    "payloads": PAYLOADS,
    "sources": SOURCES,
    "seeds": SEEDS,
    "frontier": FRONTIER,
    "run_events": RUN_EVENTS,
    "stored_offers": CATALOG,
    "csv_history": CSV_HISTORY,
}

# Context a tile or hit inherits from its page.
CONTEXT_COLUMNS = ["payload_id", "run_id", "source", "layout", "category", "page_no", "page_url", "fetched_at"]

# Raw offer fields, all text, as extracted from a tile or hit.
RAW_FIELDS = ["brand", "url", "name", "price", "price_sale", "price_benef", "code"]

# Normalized offer columns, in the order the offer-level queries return them.
OFFER_COLUMNS = [
    "payload_id",
    "tile_pos",
    "name",
    "url",
    "category",
    "price",
    "price_sale",
    "price_benef",
    "brand",
    "code",
    "timestamp",
    "spider_name",
]

# The ten stored offer fields, alphabetical, as the daily history writes them.
HISTORY_COLUMNS = [
    "brand",
    "category",
    "code",
    "name",
    "price",
    "price_benef",
    "price_sale",
    "spider_name",
    "timestamp",
    "url",
]

PRICE_COLUMNS = ["price", "price_sale", "price_benef"]
