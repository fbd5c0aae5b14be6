"""Named queries over a folder of stored tables.

Each function takes ``(spark, folder)``, reads the stored tables of that
folder (``payloads``, ``sources``, ``seeds``, ``frontier``, ``run_events``,
``stored_offers``) with their fixed schemas, and returns a DataFrame with the
query's documented columns.  Queries that publish (history, catalog, run
report) write to a fresh folder under the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions import prices as price_rules
from offerlake.functions import text
from offerlake.functions.urls import (
    NO_SKU,
    sku_from_query as sku_query_col,
    sku_from_slug as sku_slug_col,
    sku_from_suffix as sku_suffix_col,
    strip_url_query as strip_query_col,
    url_from_image as url_from_image_col,
)
from offerlake.functions.xml import Field
from offerlake.functions.xml import select_fields as read_tile_fields
from offerlake.operators import api, catalog, discovery, history, layouts, paging, price_checks, shopping
from offerlake.operators.enrich import enrich_from_details as enrich
from offerlake.operators.normalize import DECIMAL_RULES, normalize_offers as normalize
from offerlake.operators.tiles import tile_rows
from offerlake.plans import crawl
from offerlake.schemas import CATALOG, HISTORY_COLUMNS, OFFER_COLUMNS, RAW_FIELDS
from offerlake.session import materialize, new_work_dir
from offerlake.sources.payloads import scan_payloads as scan
from offerlake.sources.tables import Tables, read_in_file_order

TILE_KEY = ["payload_id", "tile_pos"]
RAW_OUT = TILE_KEY + RAW_FIELDS


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _offers(spark: SparkSession, folder: str, keep: tuple = ("run_id",)) -> DataFrame:
    t = _t(spark, folder)
    return crawl.all_offers(t.payloads, t.sources, keep)


def _catalog_cols(df: DataFrame) -> DataFrame:
    return df.select(*CATALOG.fieldNames())


# -- sources -----------------------------------------------------------------------
def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored captures, one row per capture, bodies untouched."""
    return scan(spark, f"{folder.rstrip('/')}/payloads.parquet")


# -- extraction --------------------------------------------------------------------
def split_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every status-200 HTML listing page cut into tile fragments and a page row."""
    p = _t(spark, folder).payloads
    parts = [
        layouts.split_layout(p, lay).select(
            "payload_id", "layout", "tile_pos", "xml", "n_tiles", F.to_json("fragments").alias("fragments")
        )
        for lay in layouts.HTML_LAYOUTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.dropDuplicates(["payload_id", "tile_pos"])


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The first link of every HTML tile: target and text, falling back together."""
    p = _t(spark, folder).payloads
    out = None
    for lay in layouts.HTML_LAYOUTS:
        tiles = tile_rows(layouts.split_layout(p, lay))
        read = read_tile_fields(
            tiles,
            [
                Field("url", "/*//a", attr="href", default="No URL", group="link"),
                Field("name", "/*//a", default="No name", group="link"),
            ],
        )
        part = read.select("payload_id", "tile_pos", "layout", "url", "name")
        out = part if out is None else out.unionByName(part)
    return out.dropDuplicates(TILE_KEY)


def extract_api_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every hit of stored API search pages; unreadable hits keep a reason."""
    t = _t(spark, folder)
    return api.extract_api_offers(t.payloads, t.sources).select(*RAW_OUT, "reject_reason")


def _layout_offers(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    return layouts.extract_layout_offers(_t(spark, folder).payloads, layout).select(*RAW_OUT)


def extract_grid_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored grid listing pages."""
    return _layout_offers(spark, folder, "grid")


def extract_tiered_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored tiered listing pages, with three price tiers."""
    return _layout_offers(spark, folder, "tiered")


def extract_positional_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored load-more snapshots, read by div position."""
    return _layout_offers(spark, folder, "positional")


def extract_simple_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored simple listing pages."""
    return _layout_offers(spark, folder, "simple")


def extract_collection_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored collection pages, priced by span count."""
    return _layout_offers(spark, folder, "collection")


def extract_landing_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of every tile of stored landing pages, priced by compare-at and current price."""
    return _layout_offers(spark, folder, "landing")


def extract_details(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and price text of every stored product detail page."""
    return layouts.extract_details(_t(spark, folder).payloads)


def enrich_from_details(spark: SparkSession, folder: str) -> DataFrame:
    """Collection and landing tiles with brand and price from detail pages."""
    p = _t(spark, folder).payloads
    cols = TILE_KEY + ["run_id"] + RAW_FIELDS
    tiles = layouts.extract_layout_offers(p, "collection").select(*cols).unionByName(
        layouts.extract_layout_offers(p, "landing").select(*cols)
    )
    return enrich(tiles, layouts.extract_details(p)).select(*RAW_OUT)


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of stored HTML listing and menu pages, made absolute as a browser reports it."""
    return layouts.resolve_links(_t(spark, folder).payloads)


# -- per-tile rules ----------------------------------------------------------------
def _tiles(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    return layouts.read_layout(_t(spark, folder).payloads, layout).select(*TILE_KEY, "fields").dropDuplicates(TILE_KEY)


def resolve_tiered_prices(spark: SparkSession, folder: str) -> DataFrame:
    """List, sale and store-card prices of every tiered tile from its price tiers."""
    tiles = _tiles(spark, folder, "tiered")
    t = layouts.tiered_tiers()
    price, sale, benef = price_rules.resolve_tiered_prices(t["benefit"], t["secondary"], t["sale"], t["original"])
    return tiles.select(*TILE_KEY, price.alias("price"), sale.alias("price_sale"), benef.alias("price_benef"))


def resolve_span_prices(spark: SparkSession, folder: str) -> DataFrame:
    """List and sale prices of every collection tile from the number of price spans."""
    tiles = _tiles(spark, folder, "collection")
    s = layouts.collection_spans()
    price, sale = price_rules.resolve_span_prices(s["n"], s["first"], s["second"])
    return tiles.select(*TILE_KEY, s["n"].alias("n_spans"), price.alias("price"), sale.alias("price_sale"))


def resolve_pair_prices(spark: SparkSession, folder: str) -> DataFrame:
    """List and sale prices of every landing tile from its compare-at and current price."""
    tiles = _tiles(spark, folder, "landing")
    compare_at, current = layouts.landing_pair()
    price, sale = price_rules.resolve_pair_prices(compare_at, current)
    return tiles.select(*TILE_KEY, price.alias("price"), sale.alias("price_sale"))


def fill_out_of_stock_price(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-stock fallback price and SKU reset of unpriced positional tiles."""
    tiles = _tiles(spark, folder, "positional")
    f = layouts.positional_reads()
    price, sale, code = price_rules.fill_out_of_stock_price(f["price"], f["price_sale"], f["code"], layouts.out_of_stock("page"))
    return tiles.select(*TILE_KEY, price.alias("price"), sale.alias("price_sale"), code.alias("code"))


def sku_from_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Grid SKUs: the digits before a final .html of the product URL."""
    offers = layouts.extract_layout_offers(_t(spark, folder).payloads, "grid")
    return offers.select(*TILE_KEY, "url", sku_suffix_col(F.col("url")).alias("code"))


def sku_from_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Positional SKUs: the numeric last dash token of the URL's second-to-last segment."""
    tiles = _tiles(spark, folder, "positional")
    f = layouts.positional_reads()
    url = F.when(f["url?"], f["url"])
    return tiles.select(*TILE_KEY, url.alias("url"), F.coalesce(sku_slug_col(url), F.lit(NO_SKU)).alias("code"))


def _tiered_hrefs(spark: SparkSession, folder: str) -> DataFrame:
    tiles = _tiles(spark, folder, "tiered")
    link = layouts.tiered_link()
    return tiles.filter(link["ok"]).select(*TILE_KEY, link["href"].alias("href"))


def sku_from_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tiered SKUs: the first non-blank default_sku query value, decoded."""
    return _tiered_hrefs(spark, folder).select(*TILE_KEY, "href", sku_query_col(F.col("href")).alias("code"))


def strip_url_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tiered product URLs without their query, fragment kept."""
    return _tiered_hrefs(spark, folder).select(*TILE_KEY, "href", strip_query_col(F.col("href")).alias("url"))


def url_from_image(spark: SparkSession, folder: str) -> DataFrame:
    """API product URLs built from each hit's image file name."""
    t = _t(spark, folder)
    hits = api.extract_api_offers(t.payloads, t.sources)
    base = F.broadcast(t.sources.select("source", "base_url"))
    url, reason = url_from_image_col(F.col("image_link"), F.col("base_url"))
    return hits.join(base, "source", "left").select(*TILE_KEY, "image_link", url.alias("url"), reason.alias("reject_reason"))


# -- normalization -----------------------------------------------------------------
def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Raw offers of all six storefront jobs with their page context, duplicates kept."""
    t = _t(spark, folder)
    return crawl.union_sources(t.payloads, t.sources)


def _union(spark: SparkSession, folder: str) -> DataFrame:
    return union_sources(spark, folder)


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The three prices of every raw offer as whole numbers (digits only)."""
    u = _union(spark, folder)
    return u.select(*TILE_KEY, *[text.parse_price(F.col(c)).alias(c) for c in ("price", "price_sale", "price_benef")])


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Brand, code and category of every raw offer, stripped and clipped."""
    u = _union(spark, folder)
    return u.select(*TILE_KEY, *[text.clean_text(F.col(c)).alias(c) for c in ("brand", "code", "category")])


def clean_name(spark: SparkSession, folder: str) -> DataFrame:
    """Product names of every raw offer: stripped, commas as periods, clipped."""
    return _union(spark, folder).select(*TILE_KEY, text.clean_name(F.col("name")).alias("name"))


def clip_url(spark: SparkSession, folder: str) -> DataFrame:
    """Product URLs of every raw offer clipped to 255 characters, nothing else changed."""
    return _union(spark, folder).select(*TILE_KEY, text.clip_url(F.col("url")).alias("url"))


def first_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Text fields of every raw offer with blank values turned into NULL."""
    u = _union(spark, folder)
    return u.select(*TILE_KEY, *[text.first_non_empty(F.col(c)).alias(c) for c in ("brand", "url", "name", "code")])


def normalize_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Offer time of every capture: its capture time in whole seconds."""
    p = _t(spark, folder).payloads.select("payload_id", "fetched_at").dropDuplicates(["payload_id"])
    return p.select("payload_id", text.normalize_timestamp(F.col("fetched_at")).alias("timestamp"))


def normalize_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned offers of all storefront jobs, one per raw offer."""
    return normalize(_union(spark, folder)).select(*OFFER_COLUMNS)


# -- catalog -----------------------------------------------------------------------
def validate_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the catalog would accept each offer, and why not."""
    return catalog.validate_offers(_offers(spark, folder)).select(
        *TILE_KEY, "url", "spider_name", "valid", "reject_reason"
    )


def first_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest valid offer of each product URL."""
    return catalog.first_per_url(catalog.valid_offers(_offers(spark, folder, ()))).select(*OFFER_COLUMNS)


def new_offers(spark: SparkSession, folder: str) -> DataFrame:
    """First offers per URL whose URL the stored catalog does not hold."""
    stored = _t(spark, folder).stored_offers
    first = catalog.first_per_url(catalog.valid_offers(_offers(spark, folder, ())))
    return catalog.new_offers(first, stored).select(*OFFER_COLUMNS)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New catalog rows numbered densely after the largest stored id, in arrival order."""
    stored = _t(spark, folder).stored_offers
    return catalog.to_catalog_rows(catalog.append_rows(_offers(spark, folder, ()), stored))


def api_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """What an empty catalog would hold after loading the API responses."""
    t = _t(spark, folder)
    first = catalog.first_per_url(catalog.valid_offers(crawl.crawl_api_source(t.payloads, t.sources)))
    rows = catalog.to_catalog_rows(first.withColumn("id", F.lit(None).cast("long")))
    return rows.select(
        "url", "name", "category", "brand", "code", "price", "price_sale", "price_benef", "timestamp", "spider_name"
    )


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product's list or sale price changed, over the imported and the new history."""
    imported = history.import_history(_t(spark, folder).csv_history)
    return history.price_changes(imported, _offers(spark, folder, ()))


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """When products vanished from their storefront, for how many crawls, and whether they came back."""
    imported = history.import_history(_t(spark, folder).csv_history, keep=("file",))
    return history.listing_gaps(imported, _offers(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    imported = history.import_history(_t(spark, folder).csv_history)
    return history.daily_offers(imported, _offers(spark, folder, ()))


def suspect_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of the history at least twice the usual one of their product: probably misread."""
    return price_checks.suspect_prices(_daily(spark, folder))


def verify_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each advertised reduction beats the lowest price of the 30 days before it."""
    return price_checks.verify_discounts(_daily(spark, folder))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How prices develop at each storefront from month to month, on the same products."""
    return price_checks.price_index(_daily(spark, folder))


def current_benefits(spark: SparkSession, folder: str) -> DataFrame:
    """Products now offered below their regular price, and how much a customer saves."""
    return shopping.current_benefits(_offers(spark, folder, ()))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each medicine, what every storefront asks for it now and which is cheapest."""
    return shopping.compare_sources(materialize(_offers(spark, folder), "offers"))


def custom_rules_run(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of all storefronts under own cleaning rules: decimal prices and decimal commas are kept."""
    t = _t(spark, folder)
    return crawl.all_offers(t.payloads, t.sources, (), DECIMAL_RULES).select(*OFFER_COLUMNS)


# -- discovery and paging ------------------------------------------------------------
def seed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """First-page URLs of the fixed category seeds."""
    t = _t(spark, folder)
    return discovery.seed_categories(t.seeds, t.sources)


def parse_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level categories of every stored category tree."""
    t = _t(spark, folder)
    return api.parse_category_tree(t.payloads, t.sources).select(
        "payload_id", "run_id", "position", "category_id", "category", "url"
    )


def dedupe_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Tree categories kept by the greedy URL-or-id dedupe, per menu."""
    t = _t(spark, folder)
    return api.dedupe_categories(api.parse_category_tree(t.payloads, t.sources)).select(
        "payload_id", "run_id", "position", "category_id", "category", "url"
    )


def extract_menu_links(spark: SparkSession, folder: str) -> DataFrame:
    """Category links of stored home pages."""
    return layouts.extract_menu_links(_t(spark, folder).payloads).select(
        "payload_id", "run_id", "source", "link_pos", "name", "url"
    )


def route_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Menu categories of the mixed storefront routed to collection or landing."""
    links = layouts.extract_menu_links(_t(spark, folder).payloads).filter(F.col("layout") == "collection")
    return discovery.route_layout(links.drop("layout")).select(
        "payload_id", "run_id", "source", "link_pos", "name", "url", "layout"
    )


def plan_offset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every search page URL of each API category, from its first response's total."""
    t = _t(spark, folder)
    return api.plan_offset_pages(t.payloads, t.sources).select("run_id", "category", "page_no", "offset", "url")


def plan_api_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Search pages each API run needs: kept categories times their offsets."""
    t = _t(spark, folder)
    return api.plan_api_frontier(t.payloads, t.sources)


def final_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The load-more snapshot each run read for each category."""
    return paging.final_snapshot(_t(spark, folder).payloads.filter(F.col("kind") == "listing").drop("body"))


def filter_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Planned requests on allowed hosts that the run had not requested yet."""
    t = _t(spark, folder)
    planned = read_in_file_order(spark, folder, "frontier")
    return discovery.filter_frontier(planned, t.payloads, t.sources)


def classify_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """ok, retry or failed per request, from its latest attempt."""
    return discovery.classify_fetches(_t(spark, folder).payloads)


# -- per-source jobs ---------------------------------------------------------------
def crawl_api_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the JSON storefront as the history receives them."""
    t = _t(spark, folder)
    return crawl.crawl_api_source(t.payloads, t.sources).select(*OFFER_COLUMNS)


def crawl_grid_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the grid storefront as the history receives them."""
    return crawl.crawl_grid_source(_t(spark, folder).payloads).select(*OFFER_COLUMNS)


def crawl_tiered_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the tiered-price storefront as the history receives them."""
    return crawl.crawl_tiered_source(_t(spark, folder).payloads).select(*OFFER_COLUMNS)


def crawl_positional_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the load-more storefront as the history receives them."""
    return crawl.crawl_positional_source(_t(spark, folder).payloads).select(*OFFER_COLUMNS)


def crawl_simple_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the menu-discovered storefront as the history receives them."""
    return crawl.crawl_simple_source(_t(spark, folder).payloads).select(*OFFER_COLUMNS)


def crawl_collection_landing_source(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the menu-routed storefront, enriched from detail pages."""
    return crawl.crawl_collection_landing_source(_t(spark, folder).payloads).select(*OFFER_COLUMNS)


# Expected-result SQL (DuckDB) for reading stored captures: one row per capture.
SCAN_PAYLOADS_SQL = "SELECT DISTINCT * FROM payloads"

# Expected-result SQL for offer times in whole seconds.
NORMALIZE_TIMESTAMP_SQL = (
    "SELECT DISTINCT payload_id, date_trunc('second', fetched_at) AS timestamp FROM payloads"
)
