"""Which stored pages a crawl would have read, and which pages it still needs.

The crawler's paging loops become window functions over narrow page
metadata (one row per page, never per tile): the latest capture stands for
each request, a chain of pages stops at its first empty page or at a page
without a successor, and cumulative "load more" snapshots keep only the one
the crawl read.  Windows are partitioned by run, source and category, a key
whose size is bounded by one category's page count in one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.urls import fill_template

# Layouts whose categories are paged by a successor link or button.
CHAINED = ("grid", "tiered", "simple", "collection")
LATEST = ["fetched_at", "payload_id"]


def latest_per_request(pages: DataFrame, keys: list) -> DataFrame:
    """The latest row by ``(fetched_at, payload_id)`` for each request ``keys``.

    Exact copies of a capture collapse too.  This is one hash aggregate whose
    partial step runs before the shuffle.
    """
    others = [c for c in pages.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*LATEST))
    return pages.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col("r." + c).alias(c) for c in others])


def category_token(url: Column, template: Column) -> Column:
    """The ``{category}`` part of ``url`` if it fits the source's URL template, else empty text.

    Digits stand for the template's numbers, and nothing may follow.
    """
    pattern = F.concat(
        F.lit("^"),
        F.regexp_replace(
            F.regexp_replace(
                F.regexp_replace(template, r"([.?+*^$()\[\]|\\])", r"\\$1"),
                r"\{category\}",
                "([^?#&]*)",
            ),
            r"\{(start|page|size)\}",
            "[0-9]+",
        ),
        F.lit(r"\z"),
    )
    return F.call_function("regexp_extract", url, pattern, F.lit(1))


def plan_next_page(page_info: DataFrame, sources: DataFrame) -> DataFrame:
    """Successor of each non-empty listing page of the paged layouts.

    ``page_info`` has one row per page with ``n_tiles`` and the layout's
    ``has_next`` signal.  ``next_url``: grid, the template at offset
    ``size * page_no``; collection, the page URL with its query replaced by
    ``?page=N+1``; tiered and simple, the template at page ``N+1``.
    """
    src = F.broadcast(sources.select("source", "url_template", "page_size"))
    pages = (
        page_info.filter(F.col("layout").isin(*CHAINED) & (F.col("n_tiles") > 0))
        .dropDuplicates(["payload_id"])
        .join(src, "source", "left")
    )
    token = category_token(F.col("url"), F.col("url_template"))
    token = F.when(token != "", token).otherwise(F.col("category"))
    n = F.col("page_no")

    def from_template(start: Column, page: Column) -> Column:
        return fill_template(F.col("url_template"), category=token, start=start, page=page, size=F.col("page_size"))

    next_url = (
        F.when(F.col("layout") == "grid", from_template(F.col("page_size") * n, n + 1))
        .when(F.col("layout") == "collection", F.concat(F.regexp_replace(F.col("url"), r"[?#].*$", ""), F.lit("?page="), (n + 1).cast("string")))
        .otherwise(from_template(F.col("page_size") * n, n + 1))
    )
    has_next = F.when(F.col("layout") == "collection", F.lit(True)).otherwise(F.coalesce(F.col("has_next"), F.lit(False)))
    return pages.select(
        "payload_id",
        "run_id",
        "source",
        "category",
        "page_no",
        has_next.alias("has_next"),
        F.when(has_next, next_url).alias("next_url"),
    )


def chain_pages(page_info: DataFrame) -> DataFrame:
    """Status-200 listing pages of the paged layouts, latest per page number.

    A page without a number belongs to no numbered chain and is left out.
    """
    pages = page_info.filter(
        F.col("layout").isin(*CHAINED) & (F.col("status") == 200) & F.col("page_no").isNotNull()
    )
    return latest_per_request(pages, ["run_id", "source", "category", "page_no"])


def trim_page_chain(page_info: DataFrame) -> DataFrame:
    """Pages up to the first stop, in page order from 1.

    An empty page stops the chain and is dropped; a page without a successor
    is kept and stops it; a missing page number stops it.
    """
    pages = chain_pages(page_info)
    w = Window.partitionBy("run_id", "source", "category").orderBy("page_no")
    ahead = w.rowsBetween(Window.unboundedPreceding, -1)
    empty = F.coalesce(F.col("n_tiles"), F.lit(0)) == 0
    last = (F.col("layout") != "collection") & ~F.coalesce(F.col("has_next"), F.lit(False))
    marked = pages.select(
        "*",
        F.row_number().over(w).alias("_rank"),
        # stopped before this page: an earlier empty page or an earlier last page
        F.coalesce(F.max((empty | last).cast("int")).over(ahead), F.lit(0)).alias("_stopped"),
    )
    return marked.filter(
        (F.col("page_no") == F.col("_rank")) & (F.col("_stopped") == 0) & ~empty
    ).select("payload_id", "run_id", "source", "category", "page_no")


def final_snapshot(page_info: DataFrame) -> DataFrame:
    """The cumulative snapshot a "load more" crawl read, per run and category.

    In page order, the first snapshot whose URL equals its predecessor's; if
    there is none, the one with the highest page number.
    """
    pages = page_info.filter(
        (F.col("layout") == "positional") & (F.col("status") == 200) & F.col("page_no").isNotNull()
    )
    latest = latest_per_request(pages, ["run_id", "category", "page_no"])
    w = Window.partitionBy("run_id", "category").orderBy("page_no")
    marked = latest.select(
        "payload_id", "run_id", "category", "page_no", (F.col("url") == F.lag("url").over(w)).alias("_repeat")
    )
    pick = F.coalesce(
        F.min_by(F.struct("payload_id", "page_no"), F.when(F.col("_repeat"), F.col("page_no"))),
        F.max_by(F.struct("payload_id", "page_no"), F.col("page_no")),
    )
    return marked.groupBy("run_id", "category").agg(pick.alias("p")).select(
        "p.payload_id", "run_id", "category", "p.page_no"
    )


def latest_request_pages(page_info: DataFrame) -> DataFrame:
    """The latest status-200 capture of each listing request."""
    ok = page_info.filter(F.col("status") == 200)
    return latest_per_request(ok, ["run_id", "source", "category", "page_no", "url"])


def usable_listing_pages(page_info: DataFrame) -> DataFrame:
    """Listing captures whose tiles become offers, across all layouts.

    ``page_info`` holds one row per listing capture with its metadata and,
    for HTML pages, ``n_tiles`` and ``has_next``.  The latest status-200
    capture stands for each request; then the paged layouts keep their trimmed
    chains, ``positional`` its final snapshot, and landing and API pages all
    count.
    """
    latest = latest_request_pages(page_info)
    chained = trim_page_chain(latest).select("payload_id")
    snapshots = final_snapshot(latest).select("payload_id")
    direct = latest.filter(F.col("layout").isin("landing", "api")).select("payload_id")
    keep = chained.unionByName(snapshots).unionByName(direct)
    return latest.join(keep, "payload_id", "left_semi").select(
        "payload_id", "run_id", "source", "layout", "category", "page_no"
    )
