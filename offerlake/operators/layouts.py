"""Per-layout readers of HTML product tiles, pagers, menus and detail pages.

Each layout names its tile path (cut by :func:`split_tiles`), the fields read
from every tile while its page is split, and the page-level fragments that tell
whether a page has a successor.  Class tests are substring tests (``~``)
unless marked as exact.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.html_split import Field, Path, SplitSpec, Step
from offerlake.functions.prices import (
    fill_out_of_stock_price,
    resolve_pair_prices,
    resolve_span_prices,
    resolve_tiered_prices,
)
from offerlake.functions.urls import NO_SKU, sku_from_query, sku_from_slug, sku_from_suffix, strip_url_query
from offerlake.functions.xml import found_fields, read_fields
from offerlake.operators.tiles import PAGE_ROW, page_links, split_tiles, tile_rows
from offerlake.schemas import RAW_FIELDS
from offerlake.sources.payloads import distinct_captures

HTML_LAYOUTS = ("grid", "tiered", "positional", "simple", "collection", "landing")


def S(tag, cls=None, exact=False, first=False, needs=None, place=None):
    return Step(tag, cls, "equals" if exact else "contains", first, needs, place)


# -- split specs -------------------------------------------------------------------
# The only attributes the field paths below read; others are left out of the
# fragments to keep them small.
FIELD_ATTRS = frozenset(("class", "href", "content"))

SPECS = {
    "grid": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(S("div", "product-tile"), S("div", "product-tile h-100")),
        fragments={"more": (Path.of(S("button", "more")), 0)},
    ),
    "tiered": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(S("div", "product clickable")),
        fragments={"pager": (Path.of(S("nav", "paginator"), S("ul"), S("li", "active")), 1)},
    ),
    "positional": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(S("section", "product-summary")),
        fragments={"oos": (Path.of(S("div", "priceWithoutStock")), 0)},
        tile_fragments=("oos",),
    ),
    "simple": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(S("div", "product-wrap mb-25", exact=True)),
        fragments={"pager": (Path.of(S("li", "page-item active")), 1)},
    ),
    "collection": SplitSpec(attrs=FIELD_ATTRS, tile=Path.of(S("div", "product-grid-item"))),
    "landing": SplitSpec(attrs=FIELD_ATTRS, tile=Path.of(S("div", "item-content", exact=True))),
}

MENU_SPECS = {
    "simple": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(
            S("div", "container pt-40 pb-40", exact=True),
            S("div", "row", exact=True),
            S("div", "contenedor-categoria"),
            S("a", "titulos-categoria"),
        )
    ),
    "collection": SplitSpec(
        attrs=FIELD_ATTRS,
        tile=Path.of(
            S("ul", "nav main-nav", exact=True),
            S("li", "dropdown", exact=True, first=True),
            S("ul", "dropdown-menu", exact=True),
            S("li", "dropdown dropdown-submenu", exact=True),
            S("a", "dropdown-link", exact=True),
        )
    ),
}

DETAIL_SPEC = SplitSpec(
    tile=None,
    page_fields=(
        Field(
            "brand",
            Path.of(S("div", "product-availability-wrapper", exact=True), S("ul", "list-unstyled", exact=True), S("a")),
        ),
        Field("price", Path.of(S("div", "product-price", exact=True), S("div", "detail-price", exact=True))),
    ),
)

LINK_SPEC = SplitSpec(tile=Path.of(S("a", needs="href")), keep_raw_href=True)


# -- tile fields -------------------------------------------------------------------
GRID_LINK = Path.of(S("a", "link", exact=True))
GRID_FIELDS = (
    Field("brand", Path.of(S("div", "product-tile-brand", exact=True), S("span")), default="No brand"),
    Field("url", GRID_LINK, attr="href", default="No URL", group="link"),
    Field("name", GRID_LINK, default="No name", group="link"),
    Field("price", Path.of(S("del"), S("span"), S("span", "value", exact=True)), attr="content", default="0"),
    Field("price_sale", Path.of(S("span", "sales", exact=True), S("span")), default="0"),
)

TIERED_INFO = (S("div", "info"), S("a"))
TIERED_PRICES = (*TIERED_INFO, S("div", "product-prices"))
TIERED_TIERS = {
    "benefit": Path.of(*TIERED_PRICES, S("div", "internet-sale-price"), S("span")),
    "secondary": Path.of(*TIERED_PRICES, S("div", "sale-price secondary-price"), S("span")),
    "sale": Path.of(*TIERED_PRICES, S("div", "sale-price"), S("span")),
    "original": Path.of(*TIERED_PRICES, S("div", "original-price"), S("span")),
}
TIERED_FIELDS = (
    Field("brand", Path.of(*TIERED_INFO, S("span", "product-name truncate")), default="No brand"),
    Field("href", Path.of(S("a")), attr="href", group="link"),
    Field("name", Path.of(*TIERED_INFO, S("span", "product-info")), group="link"),
    *[Field(k, p) for k, p in TIERED_TIERS.items()],
)

OUT_OF_STOCK = Path.of(S("div", "priceWithoutStock"))
# Prices stand at fixed places among the article's divs.
POSITIONAL_FIELDS = (
    Field("url", Path.of(S("a")), attr="href", default="No URL"),
    Field("name", Path.of(S("article"), S("div", place=12), S("span")), default="No name"),
    Field("price", Path.of(S("article"), S("div", place=14), S("span", "sellingPriceValue")), default="0"),
    Field("price_sale", Path.of(S("article"), S("div", place=14), S("span", "listPriceValue")), default="0"),
    Field("oos_tile", Path.of(S("span")), inside=OUT_OF_STOCK),
)
POSITIONAL_PAGE_FIELDS = (Field("oos_page", Path.of(S("span")), inside=OUT_OF_STOCK),)

SIMPLE_FIELDS = (
    Field("url", Path.of(S("a")), attr="href", default="No URL"),
    Field("name", Path.of(S("p", "nombre")), default="No name"),
    Field("brand", Path.of(S("p", "laboratorio")), default="No brand"),
    Field("price", Path.of(S("p", "precio")), default="No price"),
)

COLLECTION_LINK = Path.of(S("h5", "product-name"), S("a"))
COLLECTION_SPANS = Path.of(S("div", "product-price"), S("span"))
COLLECTION_FIELDS = (
    Field("url", COLLECTION_LINK, attr="href", default="No URL", group="link"),
    Field("name", COLLECTION_LINK, default="No name", group="link"),
    Field("n", COLLECTION_SPANS, count=True),
    Field("first", COLLECTION_SPANS, nth=1),
    Field("second", COLLECTION_SPANS, nth=2),
)

LANDING_LINK = Path.of(S("a", "product-title"))
LANDING_FIELDS = (
    Field("url", LANDING_LINK, attr="href", default="No URL", group="link"),
    Field("name", LANDING_LINK, default="No name", group="link"),
    Field("compare_at", Path.of(S("span", "product-compare-price"))),
    Field("current", Path.of(S("span", "product-price"))),
)

FIELDS = {
    "grid": GRID_FIELDS,
    "tiered": TIERED_FIELDS,
    "positional": POSITIONAL_FIELDS,
    "simple": SIMPLE_FIELDS,
    "collection": COLLECTION_FIELDS,
    "landing": LANDING_FIELDS,
}
# As SPECS, with the fields of the tiles in place of their markup.
READ_SPECS = {
    layout: replace(
        spec,
        fields=FIELDS[layout],
        page_fields=POSITIONAL_PAGE_FIELDS if layout == "positional" else (),
        fragments={k: v for k, v in spec.fragments.items() if k not in spec.tile_fragments},
        tile_fragments=(),
    )
    for layout, spec in SPECS.items()
}


# -- pages -------------------------------------------------------------------------
def html_pages(payloads: DataFrame, layouts, kind: str = "listing") -> DataFrame:
    """Status-200 pages of the given layouts and kind, body plus context."""
    layouts = [layouts] if isinstance(layouts, str) else list(layouts)
    return payloads.filter(
        (F.col("status") == 200) & (F.col("kind") == kind) & F.col("layout").isin(layouts)
    ).select(
        "payload_id",
        "run_id",
        "source",
        "layout",
        "category",
        "page_no",
        F.col("url").alias("page_url"),
        "fetched_at",
        "body",
    )


def split_layout(payloads: DataFrame, layout: str) -> DataFrame:
    """Tile rows and page rows of every status-200 listing page of ``layout``."""
    return split_tiles(html_pages(payloads, layout), SPECS[layout], url="page_url")


def read_layout(payloads: DataFrame, layout: str) -> DataFrame:
    """Tile rows of :func:`split_layout`, with their ``fields`` in place of markup."""
    return tile_rows(split_tiles(html_pages(payloads, layout), READ_SPECS[layout], url="page_url"))


def tile_fields(layout: str) -> dict:
    """The fields of a tile row of :func:`read_layout`: ``{name: value}`` and ``{name + '?': present}``."""
    return found_fields("fields", [*READ_SPECS[layout].fields, *READ_SPECS[layout].page_fields])


# -- raw offers --------------------------------------------------------------------
def _raw(df: DataFrame, values: dict) -> DataFrame:
    context = [c for c in df.columns if c not in ("xml", "n_tiles", "fragments", "fields") and c not in values]
    return df.select(*context, *[values[k].alias(k) for k in RAW_FIELDS])


def grid_fields(tiles: DataFrame) -> DataFrame:
    f = tile_fields("grid")
    return _raw(
        tiles,
        {
            "brand": f["brand"],
            "url": f["url"],
            "name": f["name"],
            "price": f["price"],
            "price_sale": f["price_sale"],
            "price_benef": F.lit("0"),
            "code": sku_from_suffix(f["url"]),
        },
    )


def tiered_tiers() -> dict:
    """``(present, text)`` of the four price tiers of a tiered tile."""
    f = tile_fields("tiered")
    return {k: (f[k + "?"], f[k]) for k in TIERED_TIERS}


def tiered_link() -> dict:
    f = tile_fields("tiered")
    return {"ok": f["href?"] & f["name?"], "href": f["href"], "name": f["name"]}


def tiered_fields(tiles: DataFrame) -> DataFrame:
    link = tiered_link()
    t = tiered_tiers()
    price, price_sale, price_benef = resolve_tiered_prices(t["benefit"], t["secondary"], t["sale"], t["original"])
    ok = link["ok"]
    return _raw(
        tiles,
        {
            "brand": tile_fields("tiered")["brand"],
            "url": F.when(ok, strip_url_query(link["href"])).otherwise(F.lit("No URL")),
            "name": F.when(ok, link["name"]).otherwise(F.lit("No name")),
            "price": price,
            "price_sale": price_sale,
            "price_benef": price_benef,
            "code": F.when(ok, sku_from_query(link["href"])).otherwise(F.lit(NO_SKU)),
        },
    )


def positional_reads() -> dict:
    f = tile_fields("positional")
    f["code"] = F.when(f["url?"], sku_from_slug(f["url"])).otherwise(F.lit(NO_SKU))
    return f


def out_of_stock(scope: str = "page") -> tuple:
    """``(present, text)`` of the out-of-stock price a tile falls back to.

    ``page``: the first span under the page's first ``div~priceWithoutStock``
    (the same for every tile of the page).  ``tile``: the tile's own.
    """
    if scope not in ("page", "tile"):
        raise ValueError(scope)
    f = tile_fields("positional")
    return f[f"oos_{scope}?"], f[f"oos_{scope}"]


def positional_fields(tiles: DataFrame, scope: str = "page") -> DataFrame:
    f = positional_reads()
    price, price_sale, code = fill_out_of_stock_price(f["price"], f["price_sale"], f["code"], out_of_stock(scope))
    return _raw(
        tiles,
        {
            "brand": F.col("source"),
            "url": f["url"],
            "name": f["name"],
            "price": price,
            "price_sale": price_sale,
            "price_benef": F.lit("0"),
            "code": code,
        },
    )


def simple_fields(tiles: DataFrame) -> DataFrame:
    f = tile_fields("simple")
    return _raw(
        tiles,
        {
            "brand": f["brand"],
            "url": f["url"],
            "name": f["name"],
            "price": f["price"],
            "price_sale": F.lit("0"),
            "price_benef": F.lit("0"),
            "code": F.lit(NO_SKU),
        },
    )


def collection_spans() -> dict:
    """The number of price spans of a collection tile, and the first two texts."""
    f = tile_fields("collection")
    return {"n": f["n"], "first": f["first"], "second": f["second"]}


def collection_fields(tiles: DataFrame) -> DataFrame:
    f = tile_fields("collection")
    price, price_sale = resolve_span_prices(f["n"], f["first"], f["second"])
    return _raw(
        tiles,
        {
            "brand": F.lit(None).cast("string"),
            "url": f["url"],
            "name": f["name"],
            "price": price,
            "price_sale": price_sale,
            "price_benef": F.lit("0"),
            "code": F.lit(NO_SKU),
        },
    )


def landing_pair() -> tuple:
    """``(present, text)`` of the compare-at and the current price of a landing tile."""
    f = tile_fields("landing")
    return (f["compare_at?"], f["compare_at"]), (f["current?"], f["current"])


def landing_fields(tiles: DataFrame) -> DataFrame:
    f = tile_fields("landing")
    price, price_sale = resolve_pair_prices(*landing_pair())
    return _raw(
        tiles,
        {
            "brand": F.lit(None).cast("string"),
            "url": f["url"],
            "name": f["name"],
            "price": price,
            "price_sale": price_sale,
            "price_benef": F.lit("0"),
            "code": F.lit(NO_SKU),
        },
    )


FIELD_READERS = {
    "grid": grid_fields,
    "tiered": tiered_fields,
    "positional": positional_fields,
    "simple": simple_fields,
    "collection": collection_fields,
    "landing": landing_fields,
}


def extract_layout_offers(payloads: DataFrame, layout: str) -> DataFrame:
    """Raw offers of every tile of status-200 listing pages of ``layout``.

    Exact copies of a capture count once.
    """
    return FIELD_READERS[layout](read_layout(payloads, layout)).dropDuplicates(["payload_id", "tile_pos"])


# -- page signals ------------------------------------------------------------------
def has_next_signal(layout: str) -> Column:
    """Whether a non-empty listing page of ``layout`` has a successor."""
    frag = F.col("fragments")
    if layout == "grid":
        return frag.getItem("more").isNotNull()
    if layout == "tiered":
        return F.coalesce(
            F.xpath_boolean(
                frag.getItem("pager"),
                F.lit('(/*/li[contains(@class,"active")])[1]/following-sibling::li[1]//a'),
            ),
            F.lit(False),
        )
    if layout == "simple":
        return F.coalesce(
            F.xpath_boolean(
                frag.getItem("pager"),
                F.lit('(/*/li[contains(@class,"page-item active")])[1]/following-sibling::li[1]//button'),
            ),
            F.lit(False),
        )
    if layout == "collection":
        return F.lit(True)
    return F.lit(False)


# -- details and menus -------------------------------------------------------------
def extract_details(payloads: DataFrame) -> DataFrame:
    """Brand and price text of each status-200 product detail page."""
    return details_of(scan_html(payloads, ["detail:collection", "detail:landing"]))


def extract_menu_links(payloads: DataFrame) -> DataFrame:
    """Category links of stored home pages, in document order per page."""
    return menu_links_of(scan_html(payloads, ["menu:simple", "menu:collection"]))


def resolve_links(payloads: DataFrame) -> DataFrame:
    """Every ``a`` with an ``href`` in status-200 HTML listing and menu pages."""
    pages = payloads.filter(
        (F.col("status") == 200) & F.col("kind").isin("listing", "menu") & (F.col("layout") != "api")
    ).select("payload_id", F.col("url").alias("page_url"), "body")
    return page_links(distinct_captures(pages))


# -- one pass over every HTML capture --------------------------------------------------
# Split spec of each kind of HTML capture, keyed by "<kind>:<layout>".
SPEC_KEYS = {
    **{f"listing:{layout}": spec for layout, spec in READ_SPECS.items()},
    "detail:collection": DETAIL_SPEC,
    "detail:landing": DETAIL_SPEC,
    "menu:simple": MENU_SPECS["simple"],
    "menu:collection": MENU_SPECS["collection"],
}


def _has_next_any() -> Column:
    out = None
    for layout in SPECS:
        cond = F.col("layout") == layout
        out = F.when(cond, has_next_signal(layout)) if out is None else out.when(cond, has_next_signal(layout))
    return out


def scan_html(payloads: DataFrame, keys=None, only_count: bool = False) -> DataFrame:
    """Parse the status-200 HTML captures of the given kinds once, in one pass.

    ``keys`` are ``"<kind>:<layout>"`` values of :data:`SPEC_KEYS` (all by
    default).  Listing pages yield page rows (``tile_pos = -1`` with
    ``n_tiles`` and ``has_next``) and tile rows with their ``fields``; detail
    pages yield a page row with their brand and price in ``fields``; home pages
    yield one row per menu link, with its XML.
    Reading every kind in one pass reads the page bodies once, however many
    jobs use them.  Exact copies of a capture appear once per delivery.  With
    ``only_count`` (for listing pages) there are page rows but no tile rows.
    """
    keys = list(SPEC_KEYS) if keys is None else list(keys)
    key = F.concat(F.col("kind"), F.lit(":"), F.col("layout"))
    kinds = sorted({k.split(":", 1)[0] for k in keys})
    layouts = sorted({k.split(":", 1)[1] for k in keys})
    pages = (
        # Plain predicates reach the Parquet scan; the key then pairs them.
        payloads.filter((F.col("status") == 200) & F.col("kind").isin(*kinds) & F.col("layout").isin(*layouts))
        .filter(key.isin(*keys))
        .select(
            "payload_id",
            "run_id",
            "source",
            "layout",
            "kind",
            "category",
            "page_no",
            F.col("url").alias("page_url"),
            "fetched_at",
            key.alias("_key"),
            "body",
        )
    )
    specs = {k: replace(SPEC_KEYS[k], only_count=only_count) for k in keys}
    split = split_tiles(pages, specs, url="page_url", key="_key")
    is_page = F.col("tile_pos") == PAGE_ROW
    return split.select(
        "payload_id",
        "tile_pos",
        "run_id",
        "source",
        "layout",
        "kind",
        "category",
        "page_no",
        "page_url",
        "fetched_at",
        "xml",
        "fields",
        "n_tiles",
        F.when(is_page & (F.col("kind") == "listing"), _has_next_any()).alias("has_next"),
    )


def scan_listings(payloads: DataFrame, layout: str) -> DataFrame:
    """:func:`scan_html` for the listing pages of one layout."""
    return scan_html(payloads, [f"listing:{layout}"])


def read_tiles(tiles: DataFrame, layout: str, scope: str = "page") -> DataFrame:
    """Raw offer fields of tiles of one layout (from :func:`scan_listings`)."""
    if layout == "positional":
        return positional_fields(tiles, scope)
    return FIELD_READERS[layout](tiles)


def page_info_of(scanned: DataFrame) -> DataFrame:
    """One metadata row per parsed listing page (``url`` is the page URL)."""
    return scanned.filter((F.col("tile_pos") == PAGE_ROW) & (F.col("kind") == "listing")).select(
        "payload_id",
        "run_id",
        "source",
        "layout",
        "category",
        "page_no",
        F.col("page_url").alias("url"),
        F.lit(200).alias("status"),
        "fetched_at",
        "n_tiles",
        "has_next",
    )


def tiles_of(scanned: DataFrame, layout: str | None = None) -> DataFrame:
    """The parsed listing tiles (their fields) with their page context."""
    tiles = scanned.filter((F.col("tile_pos") >= 0) & (F.col("kind") == "listing"))
    if layout is not None:
        tiles = tiles.filter(F.col("layout") == layout)
    return tiles.drop("xml", "n_tiles", "has_next", "kind")


def details_of(scanned: DataFrame) -> DataFrame:
    """Brand and price text of each parsed detail page (copies once)."""
    pages = scanned.filter((F.col("tile_pos") == PAGE_ROW) & (F.col("kind") == "detail"))
    read = found_fields("fields", list(DETAIL_SPEC.page_fields))
    return pages.select(
        "payload_id",
        "run_id",
        F.col("page_url").alias("url"),
        read["brand"].alias("brand"),
        read["price"].alias("detail_price"),
        "fetched_at",
    ).dropDuplicates(["payload_id"])


def menu_links_of(scanned: DataFrame) -> DataFrame:
    """Category links of the parsed home pages, in document order per page.

    ``simple`` names a link by its text; ``collection`` by the part of its
    URL after the last ``/``.
    """
    links = scanned.filter((F.col("tile_pos") >= 0) & (F.col("kind") == "menu"))
    f = read_fields("xml", [Field("text", "/*"), Field("href", "/*", attr="href")])
    name = F.when(F.col("layout") == "simple", f["text"]).otherwise(F.substring_index(f["href"], "/", -1))
    return links.select(
        "payload_id",
        "run_id",
        "source",
        "layout",
        F.col("tile_pos").alias("link_pos"),
        name.alias("name"),
        f["href"].alias("url"),
        "fetched_at",
    ).dropDuplicates(["payload_id", "link_pos"])
