"""Are the prices right, are the reductions real, and where do prices go?

All three questions look at one price per product URL and day, from
:func:`offerlake.operators.history.daily_offers`.  The days of one product are
few (a history of ten years has under 4,000), so they may stand in one array;
nothing else is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.schemas import PRICE_COLUMNS

#: A price so many times the usual one was probably misread.
SUSPECT_FACTOR = 2
#: A reduction is measured against the lowest price of so many days before it.
DAYS_BEFORE = 30


def with_usual_prices(daily: DataFrame) -> DataFrame:
    """Add ``usual_<field>``, the median over all days of the URL, and ``suspect_<field>`` per price field.

    NULL and 0 are no prices.  The median of an even number of prices is the
    mean of the middle two; the comparison with it is exact.
    """
    columns = [c for c in daily.columns if c != "url"]
    days = daily.groupBy("url").agg(F.collect_list(F.struct(*columns)).alias("days"))
    for field in PRICE_COLUMNS:
        prices = F.sort_array(F.filter(F.transform("days", lambda d: d[field]), lambda v: v > 0))
        days = days.withColumn(f"all_{field}", prices)
    half = lambda n: F.floor(n / 2).cast("int")
    middle = []
    for field in PRICE_COLUMNS:
        n = F.size(f"all_{field}")
        middle += [F.get(f"all_{field}", half(n - 1)).alias(f"low_{field}"), F.get(f"all_{field}", half(n)).alias(f"high_{field}")]
    rows = days.select("url", *middle, F.inline("days"))
    added = []
    for field in PRICE_COLUMNS:
        low, high = F.col(f"low_{field}"), F.col(f"high_{field}")
        # Twice the median is low + high; subtracting keeps within 38 digits.
        suspect = (F.col(field) > 0) & (F.col(field) - low >= high)
        added.append(((low.cast("double") + high.cast("double")) / 2).alias(f"usual_{field}"))
        added.append(F.coalesce(suspect, F.lit(False)).alias(f"suspect_{field}"))
    return rows.select("url", *columns, *added)


def suspect_prices(daily: DataFrame) -> DataFrame:
    """Prices at least twice the usual one of their product, one row per URL, day and price field.

    A decimal or a two-pack price whose digits were joined becomes far larger,
    never smaller, so low prices are not listed.
    """
    fields = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            F.col(f"usual_{field}").alias("usual_price"),
            F.col(f"suspect_{field}").alias("suspect"),
        )
        for field in PRICE_COLUMNS
    ]
    rows = with_usual_prices(daily).select("url", "day", "spider_name", F.inline(F.array(*fields)))
    return rows.filter("suspect").select("url", "day", "field", "spider_name", "value", "usual_price")


def real_prices(prices: list[Column]) -> dict[str, Column]:
    """``regular_price`` and ``best_price``: the largest and the smallest of the prices that are neither NULL nor 0."""
    asked = F.filter(F.array(*prices), lambda v: v > 0)
    return {"regular_price": F.array_max(asked), "best_price": F.array_min(asked)}


def trusted_prices(daily: DataFrame) -> DataFrame:
    """``url``, ``day``, ``spider_name``, ``regular_price`` and ``best_price`` of the days with a price that is not suspect."""
    trusted = [F.when(~F.col(f"suspect_{field}"), F.col(field)) for field in PRICE_COLUMNS]
    found = [price.alias(name) for name, price in real_prices(trusted).items()]
    return with_usual_prices(daily).select("url", "day", "spider_name", *found).filter(F.col("best_price").isNotNull())


def verify_discounts(daily: DataFrame) -> DataFrame:
    """The days on which a reduction starts, and whether it beats the lowest price of the 30 days before.

    ``genuine`` is NULL where those days have no price.  How high the regular
    price is said to be does not matter.
    """
    by_url = Window.partitionBy("url")
    reduced = F.col("best_price") < F.col("regular_price")
    rows = trusted_prices(daily).withColumn("reduced", reduced).select(
        "*",
        F.lag("reduced", 1, False).over(by_url.orderBy("day")).alias("was_reduced"),
        F.min("best_price").over(by_url.orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)).alias("lowest_before"),
    )
    return rows.filter("reduced and not was_reduced").select(
        "url", "day", "spider_name", "regular_price", "best_price", "lowest_before", (F.col("best_price") < F.col("lowest_before")).alias("genuine")
    )


def price_index(daily: DataFrame) -> DataFrame:
    """How prices develop at each storefront from month to month, measured on the same products.

    A product's price in a month is the geometric mean over its days.  Only
    products priced in a month and in the storefront's month before it count
    for the change between the two, all alike; so products that come or go do
    not move the index.
    """
    month = F.trunc("day", "MM").alias("month")
    monthly = trusted_prices(daily).groupBy("spider_name", "url", month).agg(F.avg(F.log(F.col("best_price").cast("double"))).alias("level"))
    before = F.lag(F.struct("month", "level")).over(Window.partitionBy("spider_name", "url").orderBy("month"))
    # Grouping by the month of a product's last price first leaves few rows: one per storefront and pair of months.
    steps = monthly.withColumn("before", before).groupBy("spider_name", "month", F.col("before.month").alias("since")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("level") - F.col("before.level")).alias("rise")
    )
    storefront = Window.partitionBy("spider_name").orderBy("month")
    rows = steps.groupBy("spider_name", "month").agg(
        F.sum("n").alias("products"), F.collect_list(F.struct("since", "n", "rise")).alias("steps")
    )
    rows = rows.withColumn("last_month", F.lag("month").over(storefront))
    step = F.get(F.filter("steps", lambda s: s["since"] == F.col("last_month")), 0)
    rows = rows.withColumn("step", step).withColumn("log_change", F.col("step.rise") / F.col("step.n"))
    first = F.col("last_month").isNull()
    broken = F.max(~first & F.col("log_change").isNull()).over(storefront)
    level = F.coalesce(F.sum("log_change").over(storefront), F.lit(0.0))
    return rows.select(
        "spider_name",
        "month",
        "products",
        F.coalesce(F.col("step.n"), F.lit(0)).cast("long").alias("matched"),
        F.exp("log_change").alias("change"),
        F.when(~broken, 100 * F.exp(level)).alias("price_index"),
    )
