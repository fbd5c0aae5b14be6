"""Category discovery and request planning over stored tables.

These restate the crawler's request bookkeeping as joins and aggregates:
expanding seed categories into first-page URLs, routing menu categories to
a layout, keeping planned requests on allowed hosts that were not already
requested, and labelling each request by its latest attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.urls import fill_template

# Statuses after which a request is tried again, and the attempt limit.
RETRY_STATUSES = (500, 502, 503, 504, 408)
MAX_ATTEMPTS = 4


def seed_categories(seeds: DataFrame, sources: DataFrame) -> DataFrame:
    """First-page URL of each seed: the source's template at start 0, page 1.

    The seed's category is substituted byte for byte.  Seeds of unknown
    sources are dropped; a repeated seed keeps its own row.
    """
    src = F.broadcast(sources.select("source", "layout", "url_template", "page_size"))
    return seeds.join(src, "source", "inner").select(
        "source",
        "position",
        "category",
        "layout",
        fill_template(
            F.col("url_template"), category=F.col("category"), start=F.lit(0), page=F.lit(1), size=F.col("page_size")
        ).alias("url"),
    )


def route_layout(links: DataFrame) -> DataFrame:
    """``collection`` when the URL or name contains ``collections``, else ``landing``."""
    is_collection = F.coalesce(F.col("url").contains("collections"), F.lit(False)) | F.coalesce(
        F.col("name").contains("collections"), F.lit(False)
    )
    return links.withColumn("layout", F.when(is_collection, "collection").otherwise("landing"))


def host_allowed(url, domain) -> F.Column:
    """Whether the URL's host equals ``domain`` or is a subdomain of it (any case)."""
    # A pattern, since the URL parser gives NULL for addresses with spaces or bars.
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#\\@]*@)?([^/?#\\:]*)", 1))
    dom = F.lower(domain)
    return F.coalesce((host == dom) | host.endswith(F.concat(F.lit("."), dom)), F.lit(False))


def filter_frontier(frontier: DataFrame, payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Planned requests on allowed hosts not yet requested in the same run.

    ``frontier`` must carry ``_order``, its file order (see
    :func:`offerlake.sources.tables.read_in_file_order`).  Rows flagged
    ``dont_filter`` pass both tests.  One row per distinct
    ``(run_id, url, dont_filter)``, with the columns of its first row.
    """
    src = F.broadcast(sources.select("source", "allowed_domain"))
    seen = payloads.select("run_id", F.col("url").alias("_seen")).distinct()
    planned = frontier.join(src, "source", "left")
    fresh = planned.join(
        seen, (planned["run_id"] == seen["run_id"]) & (planned["url"] == seen["_seen"]), "left_anti"
    ).select(planned.columns)
    passing = planned.filter(F.col("dont_filter")).unionByName(
        fresh.filter(~F.col("dont_filter") & host_allowed(F.col("url"), F.col("allowed_domain")))
    )
    cols = ["source", "layout", "category", "page_no"]
    first = F.min_by(F.struct(*cols), F.col("_order"))
    return passing.groupBy("run_id", "url", "dont_filter").agg(first.alias("f")).select(
        "run_id", "f.source", "f.layout", "f.category", "f.page_no", "url", "dont_filter"
    )


def classify_fetches(payloads: DataFrame, retries: int = MAX_ATTEMPTS - 1) -> DataFrame:
    """``ok``, ``retry`` or ``failed`` per request ``(run_id, url)`` from its latest attempt.

    The latest attempt is the highest ``attempt``, then ``fetched_at``, then
    ``payload_id``.  A retryable status below the attempt limit is ``retry``.
    """
    last = F.max_by(F.struct("status", "attempt"), F.struct("attempt", "fetched_at", "payload_id"))
    per_request = payloads.groupBy("run_id", "url").agg(
        F.count_distinct("payload_id").alias("attempts"), last.alias("l")
    )
    state = (
        F.when(F.col("l.status") == 200, "ok")
        .when(F.col("l.status").isin(*RETRY_STATUSES) & (F.col("l.attempt") < retries + 1), "retry")
        .otherwise("failed")
    )
    return per_request.select(
        "run_id", "url", F.col("attempts").cast("long").alias("attempts"), F.col("l.status").alias("last_status"), state.alias("state")
    )


# Expected-result SQL (DuckDB) for the first-page URLs of the seeds.
SEED_CATEGORIES_SQL = """
SELECT s.source, s.position, s.category, src.layout,
       replace(replace(replace(replace(src.url_template,
         '{category}', s.category), '{start}', '0'), '{page}', '1'),
         '{size}', CAST(src.page_size AS VARCHAR)) AS url
FROM seeds s JOIN sources src USING (source)
"""

# Expected-result SQL for the state of each request after its latest attempt.
CLASSIFY_FETCHES_SQL = """
WITH p AS (SELECT DISTINCT payload_id, run_id, url, status, attempt, fetched_at FROM payloads),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, url
                               ORDER BY attempt DESC, fetched_at DESC, payload_id DESC) AS rn
  FROM p),
c AS (SELECT run_id, url, count(DISTINCT payload_id) AS attempts FROM p GROUP BY run_id, url)
SELECT r.run_id, r.url, CAST(c.attempts AS BIGINT) AS attempts, r.status AS last_status,
       CASE WHEN r.status = 200 THEN 'ok'
            WHEN r.status IN (500, 502, 503, 504, 408) AND r.attempt < 4 THEN 'retry'
            ELSE 'failed' END AS state
FROM ranked r JOIN c ON c.run_id = r.run_id AND c.url = r.url
WHERE r.rn = 1
"""

# Expected-result SQL for planned requests kept by host and by what the run already requested.
FILTER_FRONTIER_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS file_order FROM frontier),
j AS (
  SELECT f.*, lower(src.allowed_domain) AS dom,
         lower(regexp_extract(f.url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)) AS host
  FROM f LEFT JOIN sources src USING (source)),
passing AS (
  SELECT * FROM j
  WHERE dont_filter
     OR ((host = dom OR host LIKE '%.' || dom)
         AND NOT EXISTS (SELECT 1 FROM payloads p WHERE p.run_id = j.run_id AND p.url = j.url)))
SELECT run_id, source, layout, category, page_no, url, dont_filter
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url, dont_filter ORDER BY file_order) AS rn FROM passing)
WHERE rn = 1
"""
