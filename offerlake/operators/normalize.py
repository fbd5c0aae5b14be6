"""Raw offers to typed offers: one ``select`` of native column expressions.

Every field follows the loader chain of the catalog: blank values become NULL,
text is stripped and clipped, names get commas turned
into periods, URLs are clipped only, and prices keep their digits.  Nothing
is dropped or deduplicated here; arrival order travels as
``(fetched_at, payload_id, tile_pos)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import (
    clean_name,
    clean_text,
    clip_url,
    normalize_timestamp,
    parse_decimal_price,
    parse_price,
)
from offerlake.schemas import PRICE_COLUMNS

# Default chain per offer field, as Column -> Column functions of the raw value.
DEFAULT_RULES: dict = {
    "name": clean_name,
    "url": clip_url,
    "category": clean_text,
    "brand": clean_text,
    "code": clean_text,
    "spider_name": clean_text,
    "price": parse_price,
    "price_sale": parse_price,
    "price_benef": parse_price,
}

# Rules for storefronts that write prices with decimals and names with decimal
# commas: 12990.0 stays 12990, and "Gel 2,5%" keeps its comma.
DECIMAL_RULES: dict = {
    "name": clean_text,
    **{price: parse_decimal_price for price in PRICE_COLUMNS},
}

# Where each offer field comes from in a raw offer with its page context.
FIELD_SOURCES = {
    "name": "name",
    "url": "url",
    "category": "category",
    "brand": "brand",
    "code": "code",
    "spider_name": "source",
    "price": "price",
    "price_sale": "price_sale",
    "price_benef": "price_benef",
}


def normalize_offers(raw: DataFrame, rules: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Typed offers, one per raw offer.

    ``rules`` maps a field to a ``Column -> Column`` function that replaces
    its default chain; this is how a user customizes cleaning.  Columns named
    in ``keep`` are carried through unchanged (for example ``run_id``).
    """
    chain: dict[str, Callable[[Column], Column]] = dict(DEFAULT_RULES)
    chain.update(rules or {})
    fields = {name: chain[name](F.col(src)).alias(name) for name, src in FIELD_SOURCES.items()}
    return raw.select(
        "payload_id",
        "tile_pos",
        fields["name"],
        fields["url"],
        fields["category"],
        *[fields[p] for p in PRICE_COLUMNS],
        fields["brand"],
        fields["code"],
        normalize_timestamp(F.col("fetched_at")).alias("timestamp"),
        fields["spider_name"],
        "fetched_at",
        *keep,
    )
