"""One job per storefront layout: stored captures to normalized offers.

Each job chooses the pages its crawler would have read, extracts their tiles
or hits, and normalizes them.  Duplicates across pages and runs stay: the
catalog rules decide later which row wins.  HTML pages of a layout are parsed
once; the parse result is written as Parquet under the shared checkpoint
folder because page selection and tile reading both need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators import api, layouts
from offerlake.operators.discovery import route_layout
from offerlake.operators.enrich import enrich_from_details
from offerlake.operators.normalize import normalize_offers
from offerlake.operators.paging import final_snapshot, latest_per_request, latest_request_pages, usable_listing_pages
from offerlake.schemas import OFFER_COLUMNS, RAW_FIELDS
from offerlake.session import materialize

CONTEXT = ["payload_id", "tile_pos", "run_id", "source", "layout", "category", "page_no", "page_url", "fetched_at"]
RAW_COLUMNS = CONTEXT + RAW_FIELDS


# Captures each job parses, as "<kind>:<layout>" keys of the HTML scan.
JOB_KEYS = {
    "grid": ["listing:grid"],
    "tiered": ["listing:tiered"],
    "positional": ["listing:positional"],
    "simple": ["listing:simple", "menu:simple"],
    "collection": ["listing:collection", "listing:landing", "detail:collection", "detail:landing", "menu:collection"],
}


def without_passed_snapshots(payloads: DataFrame) -> DataFrame:
    """Captures without the "load more" snapshots that a later one repeats.

    Each snapshot holds all tiles of the earlier ones, and the crawl read one
    per category.  Its choice needs no page body, so the others are not parsed.
    """
    is_snapshot = F.col("kind").eqNullSafe("listing") & F.col("layout").eqNullSafe("positional")
    snapshots = payloads.filter(is_snapshot).drop("body", "attempt")
    chosen = final_snapshot(latest_request_pages(snapshots)).select("payload_id")
    passed = snapshots.select("payload_id").distinct().join(chosen, "payload_id", "left_anti")
    # Written first, the few ids have a known size, so that no page body is shuffled to meet them.
    return payloads.join(materialize(passed, "passed"), "payload_id", "left_anti")


def scan(payloads: DataFrame, keys=None) -> DataFrame:
    """Parse the HTML captures once and write the result under the shared folder.

    Page selection, tile reading, detail pages and menu links all read this
    one result, so every page body is read and parsed once per job.  It is
    partitioned by kind and layout, so each layout's reader opens only its
    own folders.
    """
    if keys is None or "listing:positional" in keys:
        payloads = without_passed_snapshots(payloads)
    return materialize(layouts.scan_html(payloads, keys), "scan", partition_by=("kind", "layout"))


def _usable_ids(scanned: DataFrame) -> DataFrame:
    """``payload_id`` of each usable listing page, and whether it was ``repeated``: delivered more than once."""
    pages = layouts.page_info_of(scanned)
    deliveries = pages.groupBy("payload_id").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    return materialize(deliveries.join(usable_listing_pages(pages), "payload_id", "left_semi"), "usable")


def _once(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["payload_id", "tile_pos"])


def _layout_raw(scanned: DataFrame, layout: str, scope: str = "page", usable: DataFrame | None = None) -> DataFrame:
    """Raw offers of the usable pages of one layout.

    Tiles of pages the crawl would not have read are dropped before their
    fields are read.  A capture delivered twice yields its tiles twice; only
    the tiles of such captures are shuffled to remove the copies.
    """
    usable = _usable_ids(scanned) if usable is None else usable
    tiles = layouts.tiles_of(scanned, layout)

    def raw(pages: DataFrame) -> DataFrame:
        return layouts.read_tiles(tiles.join(pages, "payload_id", "left_semi"), layout, scope).select(*RAW_COLUMNS)

    return raw(usable.filter(~F.col("repeated"))).unionByName(_once(raw(usable.filter("repeated"))))


def latest_menu_links(payloads: DataFrame, scanned: DataFrame, layout: str) -> DataFrame:
    """Links of each run's latest status-200 menu of ``layout``."""
    menus = payloads.filter((F.col("status") == 200) & (F.col("kind") == "menu") & (F.col("layout") == layout))
    latest = latest_per_request(menus.select("run_id", "payload_id", "fetched_at"), ["run_id"])
    links = layouts.menu_links_of(scanned).filter(F.col("layout") == layout)
    return links.join(latest.select("run_id", "payload_id"), ["run_id", "payload_id"], "left_semi")


def api_raw(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Raw offers of the API storefront, before normalization.

    The latest status-200 tree of each run gives the kept categories; of
    repeated fetches of one search URL the latest counts; hits that cannot
    be read are left out (``extract_api_offers`` reports them).
    """
    kept = api.kept_tree_categories(payloads, sources).select("run_id", F.col("category").alias("_kept"))
    pages = payloads.filter((F.col("status") == 200) & (F.col("layout") == "api") & (F.col("kind") == "listing"))
    latest = latest_per_request(pages.select("run_id", "url", "category", "payload_id", "fetched_at"), ["run_id", "url"])
    counted = latest.join(kept, (latest["run_id"] == kept["run_id"]) & (latest["category"] == kept["_kept"]), "left_semi")
    hits = api.extract_api_offers(payloads, sources).filter(F.col("reject_reason").isNull())
    return hits.join(counted.select("payload_id"), "payload_id", "left_semi").select(*RAW_COLUMNS)


def grid_raw(payloads: DataFrame, scanned: DataFrame | None = None, usable: DataFrame | None = None) -> DataFrame:
    scanned = scan(payloads, JOB_KEYS["grid"]) if scanned is None else scanned
    return _layout_raw(scanned, "grid", usable=usable)


def tiered_raw(payloads: DataFrame, scanned: DataFrame | None = None, usable: DataFrame | None = None) -> DataFrame:
    scanned = scan(payloads, JOB_KEYS["tiered"]) if scanned is None else scanned
    return _layout_raw(scanned, "tiered", usable=usable)


def positional_raw(
    payloads: DataFrame, scope: str = "page", scanned: DataFrame | None = None, usable: DataFrame | None = None
) -> DataFrame:
    scanned = scan(payloads, JOB_KEYS["positional"]) if scanned is None else scanned
    return _layout_raw(scanned, "positional", scope, usable=usable)


def simple_raw(payloads: DataFrame, scanned: DataFrame | None = None, usable: DataFrame | None = None) -> DataFrame:
    """Tiles of categories linked from each run's latest home page."""
    scanned = scan(payloads, JOB_KEYS["simple"]) if scanned is None else scanned
    tiles = _layout_raw(scanned, "simple", usable=usable)
    links = latest_menu_links(payloads, scanned, "simple").select("run_id", F.col("name").alias("_linked")).distinct()
    return tiles.join(
        links, (tiles["run_id"] == links["run_id"]) & (tiles["category"] == links["_linked"]), "left_semi"
    ).select(*RAW_COLUMNS)


def collection_landing_raw(
    payloads: DataFrame, scanned: DataFrame | None = None, usable: DataFrame | None = None
) -> DataFrame:
    """Collection and landing tiles joined to the same run's detail pages.

    Only pages of categories that the run's latest home page links count, each
    in the layout its link leads to; without a home page there are none.
    """
    scanned = scan(payloads, JOB_KEYS["collection"]) if scanned is None else scanned
    usable = _usable_ids(scanned) if usable is None else usable
    tiles = _layout_raw(scanned, "collection", usable=usable).unionByName(
        _layout_raw(scanned, "landing", usable=usable)
    )
    links = route_layout(latest_menu_links(payloads, scanned, "collection").drop("layout"))
    links = links.select("run_id", F.col("name").alias("category"), "layout").distinct()
    tiles = tiles.join(links, ["run_id", "category", "layout"], "left_semi").select(*RAW_COLUMNS)
    return enrich_from_details(tiles, layouts.details_of(scanned)).select(*RAW_COLUMNS)


def offers_of(raw: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    """Normalized offer columns (plus ``fetched_at`` and ``keep``).

    ``rules`` replace the built-in cleaning of the fields they name, here and in every job below.
    """
    return normalize_offers(raw, rules, keep).select(*OFFER_COLUMNS, "fetched_at", *keep)


def crawl_api_source(payloads: DataFrame, sources: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    return offers_of(api_raw(payloads, sources), keep, rules)


def crawl_grid_source(payloads: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    return offers_of(grid_raw(payloads), keep, rules)


def crawl_tiered_source(payloads: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    return offers_of(tiered_raw(payloads), keep, rules)


def crawl_positional_source(payloads: DataFrame, keep: tuple = (), scope: str = "page", rules: dict | None = None) -> DataFrame:
    return offers_of(positional_raw(payloads, scope), keep, rules)


def crawl_simple_source(payloads: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    return offers_of(simple_raw(payloads), keep, rules)


def crawl_collection_landing_source(payloads: DataFrame, keep: tuple = (), rules: dict | None = None) -> DataFrame:
    return offers_of(collection_landing_raw(payloads), keep, rules)


def union_sources(payloads: DataFrame, sources: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """Raw offers of every layout with their page context, duplicates kept.

    All HTML captures are parsed in one pass and page selection runs once
    over every layout's pages.  ``scanned`` is an earlier :func:`scan` to read instead.
    """
    scanned = scan(payloads) if scanned is None else scanned
    usable = _usable_ids(scanned)
    parts = [
        api_raw(payloads, sources),
        grid_raw(payloads, scanned, usable),
        tiered_raw(payloads, scanned, usable),
        positional_raw(payloads, "page", scanned, usable),
        simple_raw(payloads, scanned, usable),
        collection_landing_raw(payloads, scanned, usable),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_offers(payloads: DataFrame, sources: DataFrame, keep: tuple = ("run_id",), rules: dict | None = None) -> DataFrame:
    """Normalized offers of all six storefront jobs, the input of the daily run."""
    return offers_of(union_sources(payloads, sources), keep, rules)
