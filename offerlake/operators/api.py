"""JSON storefront: category tree, search-page planning and hit extraction.

Everything here is native Spark: ``from_json`` keeps values as JSON text (so a
float price stays ``12990.0``) and keeps absent keys apart from explicit
nulls; ``parse_json`` tells strings from other JSON types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import WHITESPACE
from offerlake.functions.urls import fill_template, url_from_image

SEARCH_SCHEMA = "struct<total:string, hits:array<string>>"
TREE_SCHEMA = "array<struct<id:string, name:string, path:string>>"
TEXT_MAP = "map<string,string>"


def api_pages(payloads: DataFrame, kind: str) -> DataFrame:
    return payloads.filter((F.col("status") == 200) & (F.col("layout") == "api") & (F.col("kind") == kind))


# -- category tree ----------------------------------------------------------------
def parse_category_tree(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per top-level category of each stored tree (children ignored).

    The breadcrumb has one segment (subcategories are not followed), so it
    is the node's name; the URL is the source's
    base URL followed by the node's path.  A body that is not a JSON array
    gives no rows.
    """
    menus = api_pages(payloads, "menu").select("payload_id", "run_id", "source", "fetched_at", "body")
    is_array = F.regexp_like(F.col("body"), F.lit(r"^\s*\["))
    nodes = menus.filter(is_array).select(
        "payload_id", "run_id", "source", "fetched_at", F.posexplode(F.from_json("body", TREE_SCHEMA)).alias("position", "node")
    )
    base = F.broadcast(sources.select("source", "base_url"))
    return nodes.join(base, "source", "left").select(
        "payload_id",
        "run_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("node.id").alias("category_id"),
        F.col("node.name").alias("category"),
        F.concat(F.col("base_url"), F.col("node.path")).alias("url"),
    ).dropDuplicates(["payload_id", "position"])


def dedupe_categories(categories: DataFrame) -> DataFrame:
    """Keep a category unless an earlier *kept* one has its URL or its id.

    Greedy on two keys, in menu order, per payload: from (1,A), (1,B), (2,B)
    it keeps the first and the third.  The fold runs over each menu's own
    array (a menu is one page, so its size is bounded by the page).
    """
    item = F.struct("position", "category_id", "category", "url")
    menus = categories.groupBy("payload_id", "run_id", "fetched_at").agg(F.array_sort(F.collect_list(item)).alias("items"))
    init = F.array().cast("array<struct<position:int,category_id:string,category:string,url:string>>")
    kept = F.aggregate(
        "items",
        init,
        lambda acc, x: F.when(
            F.exists(
                acc,
                lambda k: F.coalesce(k["url"] == x["url"], F.lit(False))
                | F.coalesce(k["category_id"] == x["category_id"], F.lit(False)),
            ),
            acc,
        ).otherwise(F.concat(acc, F.array(x))),
    )
    return menus.select("payload_id", "run_id", "fetched_at", F.explode(kept).alias("k")).select(
        "payload_id", "run_id", "fetched_at", "k.position", "k.category_id", "k.category", "k.url"
    )


def latest_menu_per_run(pages: DataFrame) -> DataFrame:
    """``payload_id`` of each run's latest status-200 menu (by fetched_at, payload_id)."""
    return pages.groupBy("run_id").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )


def kept_tree_categories(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Categories of each run's latest tree, after :func:`dedupe_categories`."""
    menus = api_pages(payloads, "menu")
    latest = latest_menu_per_run(menus.select("run_id", "payload_id", "fetched_at"))
    kept = dedupe_categories(parse_category_tree(payloads, sources))
    return kept.join(latest, ["run_id", "payload_id"], "left_semi")


# -- search pages ------------------------------------------------------------------
def plan_offset_pages(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Every search URL of each API category, from its first page's ``total``.

    Per run and category the first status-200 page-1 response counts; offsets
    run 0, size, 2*size ... below the total.  A zero, absent or non-numeric
    total gives no pages.
    """
    # The total is read before choosing the first page, so the shuffle
    # carries a number per capture rather than its response body.
    first = (
        api_pages(payloads, "listing")
        .filter(F.col("page_no") == 1)
        .select(
            "run_id",
            "source",
            "category",
            "url",
            "fetched_at",
            "payload_id",
            F.from_json("body", SEARCH_SCHEMA)["total"].alias("total"),
        )
        .groupBy("run_id", "source", "category")
        .agg(F.min_by(F.struct("url", "total"), F.struct("fetched_at", "payload_id")).alias("p"))
    )
    src = F.broadcast(sources.select("source", "url_template", "page_size"))
    total = F.col("p.total").try_cast("long")
    category_id = F.regexp_extract(F.col("p.url"), r"[?&]category=([^&#]*)", 1)
    planned = first.join(src, "source", "left").select(
        "run_id",
        "source",
        "category",
        category_id.alias("category_id"),
        "url_template",
        "page_size",
        F.explode(
            F.when((total > 0) & (F.col("page_size") > 0), F.sequence(F.lit(0).cast("long"), total - 1, F.col("page_size").cast("long")))
        ).alias("offset"),
    )
    return planned.select(
        "run_id",
        "source",
        "category",
        "category_id",
        (F.col("offset") / F.col("page_size") + 1).cast("int").alias("page_no"),
        F.col("offset").cast("int").alias("offset"),
        fill_template(
            F.col("url_template"), category=F.col("category_id"), start=F.col("offset"), size=F.col("page_size")
        ).alias("url"),
    )


def plan_api_frontier(payloads: DataFrame, sources: DataFrame, with_source: bool = False) -> DataFrame:
    """Kept tree categories times their planned offsets, per run.

    A kept category matches the plan rows whose category equals its name; a
    category without a first page or with a zero total plans nothing.
    """
    kept = kept_tree_categories(payloads, sources).select(
        F.col("run_id").alias("_run"), "category_id", F.col("category").alias("_name")
    )
    plan = plan_offset_pages(payloads, sources).select("run_id", "source", "category", "offset", "url")
    joined = kept.join(plan, (kept["_run"] == plan["run_id"]) & (kept["_name"] == plan["category"]), "inner")
    cols = ["run_id", "category_id", "category", "offset", "url"]
    return joined.select(*cols, "source") if with_source else joined.select(*cols)


# -- hits --------------------------------------------------------------------------
def _type_of(variant, key):
    return F.expr(f"schema_of_variant(variant_get({variant}, '$.{key}'))")


def extract_api_offers(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """One raw offer per hit of status-200 search pages (copies once).

    ``brand`` is ``Unknown Brand`` when its key is absent and NULL when null;
    ``name`` falls back to ``Unknown Product Name`` and ``code`` (``productId``
    as text) to ``No SKU``.  Prices are JSON text, ``'0'`` when absent.  A hit
    without an image link, with no dash in the image file name, with
    ``prices: null`` or with a text field that is not a string keeps its row
    with a ``reject_reason`` and a NULL URL.
    """
    pages = api_pages(payloads, "listing")
    hits = pages.select(
        "payload_id",
        "run_id",
        "source",
        "layout",
        "category",
        "page_no",
        F.col("url").alias("page_url"),
        "fetched_at",
        F.posexplode(F.from_json("body", SEARCH_SCHEMA)["hits"]).alias("tile_pos", "hit"),
    )
    base = F.broadcast(sources.select("source", "base_url"))
    # Each piece of JSON is a column of its own, so it is parsed once however often it is used below.
    parsed = hits.join(base, "source", "left").withColumns(
        {"v": F.expr("try_parse_json(hit)"), "m": F.from_json("hit", TEXT_MAP)}
    )
    parsed = parsed.withColumns(
        {
            "prices": F.from_json(F.col("m")["prices"], TEXT_MAP),
            "link": F.from_json(F.col("m")["image"], TEXT_MAP)["link"],
            "t_brand": _type_of("v", "brand"),
            "t_name": _type_of("v", "productName"),
            "t_id": _type_of("v", "productId"),
        }
    )
    m, prices, link, t_brand, t_name, t_id = (F.col(c) for c in ("m", "prices", "link", "t_brand", "t_name", "t_id"))
    url, link_reason = url_from_image(link, F.col("base_url"))

    def has(k):
        return F.coalesce(F.map_contains_key(m, F.lit(k)), F.lit(False))

    def text_ok(t):
        return t.isNull() | t.isin("STRING", "VOID")

    id_ok = t_id.isNull() | t_id.isin("STRING", "VOID") | t_id.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    reason = (
        F.when(m.isNull(), F.lit("not_object"))
        .when(link_reason.isNotNull(), link_reason)
        .when(~text_ok(t_brand), F.lit("brand_not_text"))
        .when(~text_ok(t_name), F.lit("name_not_text"))
        .when(has("prices") & m["prices"].isNull(), F.lit("prices_null"))
        .when(~id_ok, F.lit("code_not_text"))
    )

    def price_of(k):
        present = F.coalesce(F.map_contains_key(prices, F.lit(k)), F.lit(False))
        return F.when(present, prices[k]).otherwise(F.lit("0"))

    return parsed.select(
        "payload_id",
        "tile_pos",
        "run_id",
        "source",
        "layout",
        "category",
        "page_no",
        "page_url",
        "fetched_at",
        F.when(has("brand"), m["brand"]).otherwise(F.lit("Unknown Brand")).alias("brand"),
        F.when(reason.isNull(), url).alias("url"),
        F.when(has("productName"), m["productName"]).otherwise(F.lit("Unknown Product Name")).alias("name"),
        price_of("price-list-cl").alias("price"),
        price_of("price-sale-cl").alias("price_sale"),
        F.lit("0").alias("price_benef"),
        F.when(has("productId"), m["productId"]).otherwise(F.lit("No SKU")).alias("code"),
        reason.alias("reject_reason"),
        link.alias("image_link"),
        F.col("tile_pos").cast("int").alias("tile_pos_int"),
    ).drop("tile_pos").withColumnRenamed("tile_pos_int", "tile_pos").dropDuplicates(["payload_id", "tile_pos"])


# Expected-result SQL (DuckDB) for the top-level categories of stored trees.
PARSE_CATEGORY_TREE_SQL = """
WITH m AS (
  SELECT DISTINCT payload_id, run_id, source, body FROM payloads
  WHERE status = 200 AND layout = 'api' AND kind = 'menu'
    AND json_valid(body) AND json_type(body) = 'ARRAY'),
n AS (SELECT payload_id, run_id, source, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM m)
SELECT n.payload_id, n.run_id, CAST(n.i AS INTEGER) AS position,
       json_extract_string(n.body, '$[' || n.i || '].id') AS category_id,
       json_extract_string(n.body, '$[' || n.i || '].name') AS category,
       s.base_url || json_extract_string(n.body, '$[' || n.i || '].path') AS url
FROM n JOIN sources s USING (source)
"""

# Expected-result SQL for the search pages planned from each category's first response.
PLAN_OFFSET_PAGES_SQL = """
WITH first AS (
  SELECT run_id, source, category, url, body,
         row_number() OVER (PARTITION BY run_id, source, category ORDER BY fetched_at, payload_id) AS rn
  FROM (SELECT DISTINCT * FROM payloads)
  WHERE status = 200 AND layout = 'api' AND kind = 'listing' AND page_no = 1),
t AS (
  SELECT f.run_id, f.category, regexp_extract(f.url, '[?&]category=([^&#]*)', 1) AS category_id,
         TRY_CAST(json_extract_string(f.body, '$.total') AS BIGINT) AS total,
         s.url_template, s.page_size
  FROM first f JOIN sources s USING (source) WHERE f.rn = 1),
o AS (SELECT *, unnest(range(0, total, page_size)) AS off FROM t WHERE total > 0)
SELECT run_id, category, CAST(off // page_size + 1 AS INTEGER) AS page_no, CAST(off AS INTEGER) AS "offset",
       replace(replace(replace(url_template, '{category}', category_id), '{start}', CAST(off AS VARCHAR)),
               '{size}', CAST(page_size AS VARCHAR)) AS url
FROM o
"""


# Expected-result SQL (DuckDB) for categories kept by the greedy two-key dedupe:
# a recursive fold over each menu's positions, carrying the kept URLs and ids.
DEDUPE_CATEGORIES_SQL = (
    "WITH RECURSIVE tree AS ("
    + PARSE_CATEGORY_TREE_SQL
    + """),
fold AS (
  SELECT payload_id, position, [url] AS urls, [category_id] AS ids, true AS kept
  FROM tree WHERE position = 0
  UNION ALL
  SELECT t.payload_id, t.position,
         CASE WHEN NOT (coalesce(t.url IS NOT NULL AND list_contains(f.urls, t.url), false)
                     OR coalesce(t.category_id IS NOT NULL AND list_contains(f.ids, t.category_id), false))
              THEN list_append(f.urls, t.url) ELSE f.urls END,
         CASE WHEN NOT (coalesce(t.url IS NOT NULL AND list_contains(f.urls, t.url), false)
                     OR coalesce(t.category_id IS NOT NULL AND list_contains(f.ids, t.category_id), false))
              THEN list_append(f.ids, t.category_id) ELSE f.ids END,
         NOT (coalesce(t.url IS NOT NULL AND list_contains(f.urls, t.url), false)
              OR coalesce(t.category_id IS NOT NULL AND list_contains(f.ids, t.category_id), false))
  FROM fold f JOIN tree t ON t.payload_id = f.payload_id AND t.position = f.position + 1)
SELECT t.payload_id, t.run_id, t.position, t.category_id, t.category, t.url
FROM tree t JOIN fold f ON f.payload_id = t.payload_id AND f.position = t.position
WHERE f.kept
"""
)

# Expected-result SQL for one raw offer per hit of stored search responses.  Keys
# that are absent take their default; explicit nulls stay NULL.
API_HITS_SQL = """
WITH p AS (
  SELECT DISTINCT payload_id, run_id, source, category, fetched_at, body FROM payloads
  WHERE status = 200 AND layout = 'api' AND kind = 'listing'
    AND json_valid(body) AND json_type(body, '$.hits') = 'ARRAY'),
h AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS i FROM p),
x AS (
  SELECT h.payload_id, h.run_id, h.source, h.category, h.fetched_at, CAST(h.i AS INTEGER) AS tile_pos,
         json_extract(h.body, '$.hits[' || h.i || ']') AS hit, s.base_url
  FROM h JOIN sources s USING (source)),
f AS (
  SELECT *, json_extract_string(hit, '$.image.link') AS image_link,
         regexp_extract(json_extract_string(hit, '$.image.link'), '[^/]*$') AS file
  FROM x),
r AS (
  SELECT *,
    CASE WHEN json_type(hit) <> 'OBJECT' THEN 'not_object'
         WHEN image_link IS NULL THEN 'no_image'
         WHEN strpos(file, '-') = 0 THEN 'no_dash'
         WHEN json_exists(hit, '$.brand') AND json_type(hit, '$.brand') NOT IN ('VARCHAR', 'NULL') THEN 'brand_not_text'
         WHEN json_exists(hit, '$.productName') AND json_type(hit, '$.productName') NOT IN ('VARCHAR', 'NULL') THEN 'name_not_text'
         WHEN json_exists(hit, '$.prices') AND json_type(hit, '$.prices') = 'NULL' THEN 'prices_null'
         WHEN json_exists(hit, '$.productId')
              AND json_type(hit, '$.productId') NOT IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'code_not_text'
    END AS reject_reason,
    substr(file, strpos(file, '-') + 1) AS rest
  FROM f)
SELECT payload_id, tile_pos, run_id, source, category, fetched_at, image_link,
  CASE WHEN json_exists(hit, '$.brand') THEN json_extract_string(hit, '$.brand') ELSE 'Unknown Brand' END AS brand,
  CASE WHEN reject_reason IS NULL THEN
    base_url || '/' || CASE WHEN strpos(rest, '.jpg') > 0 THEN substr(rest, 1, strpos(rest, '.jpg') - 1) ELSE rest END
    || '/' || split_part(file, '-', 1) || '.html' END AS url,
  CASE WHEN json_exists(hit, '$.productName') THEN json_extract_string(hit, '$.productName')
       ELSE 'Unknown Product Name' END AS name,
  CASE WHEN json_exists(hit, '$.prices."price-list-cl"') THEN json_extract_string(hit, '$.prices."price-list-cl"')
       ELSE '0' END AS price,
  CASE WHEN json_exists(hit, '$.prices."price-sale-cl"') THEN json_extract_string(hit, '$.prices."price-sale-cl"')
       ELSE '0' END AS price_sale,
  '0' AS price_benef,
  CASE WHEN json_exists(hit, '$.productId') THEN json_extract_string(hit, '$.productId') ELSE 'No SKU' END AS code,
  reject_reason
FROM r
"""

# Expected-result SQL for the hits as extracted (the raw offer columns).
EXTRACT_API_OFFERS_SQL = (
    "SELECT payload_id, tile_pos, brand, url, name, price, price_sale, price_benef, code, reject_reason FROM ("
    + API_HITS_SQL
    + ")"
)

# The characters stripped from both ends of text fields, as an SQL literal.
_WS = "'" + WHITESPACE + "'"

# Expected-result SQL for the offers of the JSON storefront as the history receives
# them: latest tree per run, kept categories, latest capture per search URL,
# readable hits, then the field cleaning rules (with the capture time kept
# for arrival order).
API_OFFERS_SQL = (
    "WITH kept AS ("
    + DEDUPE_CATEGORIES_SQL
    + """),
latest_menu AS (
  SELECT run_id, payload_id FROM (
    SELECT run_id, payload_id,
           row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads WHERE status = 200 AND layout = 'api' AND kind = 'menu')
  WHERE rn = 1),
kept_names AS (
  SELECT DISTINCT k.run_id, k.category FROM kept k JOIN latest_menu m USING (run_id, payload_id)),
counted AS (
  SELECT payload_id FROM (
    SELECT payload_id, run_id, category,
           row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM (SELECT DISTINCT payload_id, run_id, url, category, fetched_at FROM payloads
          WHERE status = 200 AND layout = 'api' AND kind = 'listing')) l
  WHERE rn = 1 AND EXISTS (SELECT 1 FROM kept_names k WHERE k.run_id = l.run_id AND k.category = l.category)),
hits AS ("""
    + API_HITS_SQL
    + """)
SELECT payload_id, tile_pos,
  nullif(substr(trim(replace(nullif(name, ''), ',', '.'), WS), 1, 255), '') AS name,
  nullif(substr(nullif(url, ''), 1, 255), '') AS url,
  nullif(substr(trim(nullif(category, ''), WS), 1, 255), '') AS category,
  PRICE(price) AS price, PRICE(price_sale) AS price_sale, PRICE(price_benef) AS price_benef,
  nullif(substr(trim(nullif(brand, ''), WS), 1, 255), '') AS brand,
  nullif(substr(trim(nullif(code, ''), WS), 1, 255), '') AS code,
  date_trunc('second', fetched_at) AS timestamp,
  nullif(substr(trim(nullif(source, ''), WS), 1, 255), '') AS spider_name,
  fetched_at
FROM hits
WHERE reject_reason IS NULL AND payload_id IN (SELECT payload_id FROM counted)
"""
)

_PRICE = (
    "CASE WHEN {x} IS NULL THEN NULL "
    "WHEN ltrim(regexp_replace({x}, '[^0-9]', '', 'g'), '0') = '' THEN CAST(0 AS DECIMAL(38,0)) "
    "WHEN length(ltrim(regexp_replace({x}, '[^0-9]', '', 'g'), '0')) > 38 "
    "THEN CAST('99999999999999999999999999999999999999' AS DECIMAL(38,0)) "
    "ELSE CAST(ltrim(regexp_replace({x}, '[^0-9]', '', 'g'), '0') AS DECIMAL(38,0)) END"
)
for _c in ("price_sale", "price_benef", "price"):
    API_OFFERS_SQL = API_OFFERS_SQL.replace(f"PRICE({_c})", _PRICE.format(x=_c))
API_OFFERS_SQL = API_OFFERS_SQL.replace("WS)", _WS + ")")

# Expected-result SQL for the offers of the JSON storefront, in the job's columns.
CRAWL_API_SOURCE_SQL = (
    "SELECT payload_id, tile_pos, name, url, category, price, price_sale, price_benef, brand, code, "
    "timestamp, spider_name FROM (" + API_OFFERS_SQL + ")"
)

# Expected-result SQL for what an empty catalog would hold after the API responses:
# valid offers, the earliest per URL, prices narrowed to decimal(10,2).
API_CATALOG_SQL = (
    "WITH o AS ("
    + API_OFFERS_SQL
    + """),
v AS (
  SELECT * FROM o
  WHERE name IS NOT NULL AND url IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
    AND timestamp IS NOT NULL AND spider_name IS NOT NULL
    AND coalesce(price <= 99999999.99, true) AND coalesce(price_sale <= 99999999.99, true)
    AND coalesce(price_benef <= 99999999.99, true)),
w AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, payload_id, tile_pos) AS rn FROM v)
SELECT url, name, category, brand, code,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(price_sale AS DECIMAL(10,2)) AS price_sale,
       CAST(price_benef AS DECIMAL(10,2)) AS price_benef, timestamp, spider_name
FROM w WHERE rn = 1
"""
)

# Expected-result SQL for the search pages an API run needs: categories kept from
# each run's latest tree, times the offsets planned from their first page.
PLAN_API_FRONTIER_SQL = (
    "WITH kept AS ("
    + DEDUPE_CATEGORIES_SQL
    + """),
latest_menu AS (
  SELECT run_id, payload_id FROM (
    SELECT run_id, payload_id,
           row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads WHERE status = 200 AND layout = 'api' AND kind = 'menu')
  WHERE rn = 1),
plan AS ("""
    + PLAN_OFFSET_PAGES_SQL
    + """)
SELECT k.run_id, k.category_id, p.category, p."offset", p.url
FROM kept k JOIN latest_menu m ON m.run_id = k.run_id AND m.payload_id = k.payload_id
JOIN plan p ON p.run_id = k.run_id AND p.category = k.category
"""
)

# Expected-result SQL for product URLs built from image links, one row per hit.
URL_FROM_IMAGE_SQL = """
WITH p AS (
  SELECT DISTINCT payload_id, source, body FROM payloads
  WHERE status = 200 AND layout = 'api' AND kind = 'listing'
    AND json_valid(body) AND json_type(body, '$.hits') = 'ARRAY'),
h AS (SELECT *, unnest(range(CAST(json_array_length(body, '$.hits') AS BIGINT))) AS i FROM p),
f AS (
  SELECT h.payload_id, CAST(h.i AS INTEGER) AS tile_pos, s.base_url,
         json_extract_string(h.body, '$.hits[' || h.i || '].image.link') AS image_link
  FROM h JOIN sources s USING (source)),
g AS (
  SELECT *, regexp_extract(image_link, '[^/]*$') AS file FROM f),
r AS (
  SELECT *, substr(file, strpos(file, '-') + 1) AS rest,
         CASE WHEN image_link IS NULL THEN 'no_image' WHEN strpos(file, '-') = 0 THEN 'no_dash' END AS reject_reason
  FROM g)
SELECT payload_id, tile_pos, image_link,
  CASE WHEN reject_reason IS NULL THEN
    base_url || '/' || CASE WHEN strpos(rest, '.jpg') > 0 THEN substr(rest, 1, strpos(rest, '.jpg') - 1) ELSE rest END
    || '/' || split_part(file, '-', 1) || '.html' END AS url,
  reject_reason
FROM r
"""
