"""Answers for customers: what is reduced now, and where a medicine is cheapest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import strip_text
from offerlake.functions.urls import NO_URL
from offerlake.operators.catalog import ORDER, valid_offers
from offerlake.operators.health import NO_NAMES, latest_crawls
from offerlake.operators.price_checks import real_prices
from offerlake.schemas import PRICE_COLUMNS

#: Dosage forms and the short or other words that storefronts write for them.
FORMS = {
    "ampollas": ["amp", "ampolla"],
    "capsulas": ["cap", "caps", "capsula"],
    "comprimidos": ["comp", "comps", "comprimido", "tab", "tableta", "tabletas"],
    "crema": ["cr", "crem"],
    "gotas": ["gts"],
    "jarabe": ["jbe"],
    "sobres": ["sobre", "sachet", "sachets"],
    "solucion": ["sol"],
    "unguento": ["ung"],
}
#: Units and what one of them is in the unit that amounts are compared in.
UNITS = {"mcg": (0.001, "mg"), "mg": (1, "mg"), "g": (1000, "mg"), "gr": (1000, "mg"), "ml": (1, "ml"), "l": (1000, "ml"), "ui": (1, "ui"), "%": (1, "%")}
#: Words that say nothing about the medicine.
FILLERS = ["x", "de", "con", "en", "y", "por", "unidades", "un", "und", "envase"]

_AMOUNT = r"(?<![a-z0-9.])([0-9]+(?:\.[0-9]+)?) ?(mcg|mg|gr|g|ml|l|ui|%)(?![a-z0-9])"
_SUN_FACTOR = r"\b(?:fps|spf) ?([0-9]+)\+?"


def latest_valid_offers(offers: DataFrame) -> DataFrame:
    """The latest valid offer of each product URL."""
    columns = [c for c in offers.columns if c != "url"]
    last = F.max_by(F.struct(*columns), F.struct(*ORDER))
    products = valid_offers(offers).filter(F.col("url") != NO_URL)
    return products.groupBy("url").agg(last.alias("o")).select("url", "o.*")


def current_benefits(offers: DataFrame) -> DataFrame:
    """Products whose latest valid offer has a price below its regular one, and what a customer saves.

    ``card_only`` tells that only holders of the store's card get the best price.
    """
    found = [price.alias(name) for name, price in real_prices([F.col(c) for c in PRICE_COLUMNS]).items()]
    now = latest_valid_offers(offers).select("*", *found).filter("best_price < regular_price")
    open_to_all = F.coalesce(F.col("price") == F.col("best_price"), F.lit(False)) | F.coalesce(F.col("price_sale") == F.col("best_price"), F.lit(False))
    regular, best = F.col("regular_price").cast("double"), F.col("best_price").cast("double")
    return now.select(
        *["url", "name", "brand", "category", "spider_name", "timestamp", "regular_price", "best_price"],
        (~open_to_all).alias("card_only"),
        (100 * (regular - best) / regular).alias("saving_pct"),
    )


def _plain(text: Column) -> Column:
    """Lower case without accents, whether those are part of a letter or follow it."""
    return F.regexp_replace(F.translate(F.lower(text), "áéíóúüñàèìòù", "aeiouunaeiou"), r"\p{M}+", "")


def medicine_of(name: Column, brand: Column) -> dict[str, Column]:
    """``medicine``, a text that is equal for all ways to write one medicine, and ``units``, the number in a pack.

    Order of words, accents, units (1 g or 1000 mg), short words for the dosage
    form and the maker's name make no difference.  Strength, form and pack size do.
    """
    text = F.regexp_replace(_plain(name), ",", ".")
    text = F.regexp_replace(text, r"/ ?(?=ml\b)", "/1 ")
    found = F.regexp_extract_all(text, F.lit(_AMOUNT), F.lit(0))
    size = lambda a: F.regexp_extract(a, _AMOUNT, 1).cast("double")
    unit = lambda a: F.regexp_extract(a, _AMOUNT, 2)
    factor = F.create_map(*[F.lit(x) for u, (f, _) in UNITS.items() for x in (u, float(f))])
    base = F.create_map(*[F.lit(x) for u, (_, b) in UNITS.items() for x in (u, b)])
    amounts = F.transform(found, lambda a: F.concat(F.round(size(a) * factor[unit(a)], 4).cast("string"), base[unit(a)]))
    factors = F.transform(F.regexp_extract_all(text, F.lit(_SUN_FACTOR), F.lit(1)), lambda n: F.concat(F.lit("fps"), n))
    rest = F.regexp_replace(F.regexp_replace(text, _AMOUNT, " "), _SUN_FACTOR, " ")
    forms = {short: form for form, others in FORMS.items() for short in [form, *others]}
    packs = [rf"\bx ?([0-9]{{1,6}})\b", rf"\b([0-9]{{1,6}}) ?(?:{'|'.join(forms)}|unidades|un|und)\b"]
    units = F.lit(1)
    for pattern in reversed(packs):
        units = F.coalesce(F.regexp_extract(rest, pattern, 1).try_cast("int"), units)
    for pattern in packs:
        rest = F.regexp_replace(rest, pattern, pattern == packs[0] and " " or " $0 ")
    words = F.split(F.regexp_replace(rest, r"[^\p{L}0-9]+", " "), " ")
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    words = F.transform(words, lambda w: F.coalesce(F.try_element_at(known, w), w))
    words = F.filter(words, lambda w: (w != "") & ~w.isin(*FILLERS) & (w != units.cast("string")))
    maker = F.split(F.regexp_replace(_plain(F.coalesce(brand, F.lit(""))), r"[^\p{L}0-9]+", " "), " ")
    own = F.filter(words, lambda w: ~F.array_contains(maker, w))
    # A product named after its maker keeps that name.
    named = F.exists(own, lambda w: ~w.isin(*FORMS))
    words = F.array_sort(F.array_distinct(F.when(named, own).otherwise(words)))
    parts = F.concat(words, F.array_sort(F.concat(amounts, factors)), F.array(F.concat(F.lit("x"), units.cast("string"))))
    return {"medicine": F.array_join(parts, " "), "units": units}


def compare_sources(offers: DataFrame) -> DataFrame:
    """For each medicine, what every storefront asks for it in its latest crawl, and which is cheapest.

    ``offers`` have their ``run_id``.  A storefront that lists a medicine under
    several URLs counts with the cheapest.  ``storefronts`` is the number that
    offer it; products without a price or a name are left out.  Equal medicines
    have equal texts, so they meet by grouping, and no pairs are compared.
    """
    latest = latest_crawls(offers)
    now = offers.join(latest, ["spider_name", "run_id"], "left_semi")
    keys = [c.alias(n) for n, c in medicine_of(F.col("name"), F.col("brand")).items()]
    priced = latest_valid_offers(now).filter(~strip_text("name").isin(*NO_NAMES)).select(
        "*", real_prices([F.col(c) for c in PRICE_COLUMNS])["best_price"].alias("best_price"), *keys
    )
    columns = ["best_price", "url", "name", "brand", "timestamp", "units"]
    cheapest = F.min(F.struct(*columns)).alias("o")
    by_store = priced.filter(F.col("best_price").isNotNull()).groupBy("medicine", "spider_name").agg(cheapest).select("medicine", "spider_name", "o.*")
    # One row per storefront, so a medicine's group is small.
    medicine = Window.partitionBy("medicine")
    return by_store.select(
        *["medicine", "spider_name", "url", "name", "brand", "timestamp", "best_price"],
        (F.col("best_price").cast("double") / F.greatest("units", F.lit(1))).alias("unit_price"),
        F.count(F.lit(1)).over(medicine).alias("storefronts"),
        (F.col("best_price") == F.min("best_price").over(medicine)).alias("cheapest"),
    )
