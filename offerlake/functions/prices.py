"""Price rules of the HTML layouts, on raw text before parsing.

An element holding ``$0`` or ``''`` counts as present; only an absent element
takes the fallback.  Each rule receives ``(present, text)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PRICE = "No price"
NO_SALE_PRICE = "No sale price"
ZERO = "0"


def _or_zero(present: Column, text: Column) -> Column:
    return F.when(present, text).otherwise(F.lit(ZERO))


def resolve_tiered_prices(benefit, secondary, sale, original) -> tuple:
    """Tiered tiles: ``(price, price_sale, price_benef)`` from four optional tiers.

    With a benefit price that is not exactly ``'0'``: sale is the secondary
    price and list the original.  Otherwise sale is the first sale price and
    list the original only when that sale price is not ``'0'``.
    """
    (b_on, b), (s2_on, s2), (s_on, s), (o_on, o) = benefit, secondary, sale, original
    has_benefit = b_on & (b != ZERO)
    plain_sale = _or_zero(s_on, s)
    price_benef = F.when(has_benefit, b).otherwise(F.lit(ZERO))
    price_sale = F.when(has_benefit, _or_zero(s2_on, s2)).otherwise(plain_sale)
    price = F.when(has_benefit | (plain_sale != ZERO), _or_zero(o_on, o)).otherwise(F.lit(ZERO))
    return price, price_sale, price_benef


def resolve_span_prices(n_spans, first, second) -> tuple:
    """Collection tiles: one span is the list price, two are list and sale."""
    price = F.when(n_spans == 1, first).when(n_spans == 2, first).otherwise(F.lit(NO_PRICE))
    price_sale = F.when(n_spans == 2, second).otherwise(F.lit(NO_SALE_PRICE))
    return price, price_sale


def resolve_pair_prices(compare_at, current) -> tuple:
    """Landing tiles: compare-at is list and current is sale, or both sentinels."""
    (c_on, c), (k_on, k) = compare_at, current
    both = c_on & k_on
    return (
        F.when(both, c).otherwise(F.lit(NO_PRICE)),
        F.when(both, k).otherwise(F.lit(NO_SALE_PRICE)),
    )


def fill_out_of_stock_price(price, price_sale, code, out_of_stock) -> tuple:
    """Positional tiles with both prices ``'0'``: the out-of-stock price and no SKU.

    ``out_of_stock`` is ``(present, text)`` of the page's (or tile's) first
    out-of-stock price.
    """
    oos_on, oos = out_of_stock
    unpriced = (price == ZERO) & (price_sale == ZERO)
    new_price = F.when(unpriced, _or_zero(oos_on, oos)).otherwise(price)
    new_code = F.when(unpriced, F.lit("No SKU")).otherwise(code)
    return new_price, price_sale, new_code
