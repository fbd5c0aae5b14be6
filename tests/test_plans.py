"""Physical plans: pushdown, where Python runs, and how work is partitioned."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from offerlake import queries as q
from offerlake.operators import catalog, layouts
from offerlake.plans import crawl
from offerlake.sources.payloads import read_loose_bodies
from offerlake.sources.tables import Tables

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_path_runs_without_python(spark, data_dir):
    plan = plan_of(q.api_catalog(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_payload_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    df = t.payloads.filter("status = 200 AND layout = 'api' AND kind = 'menu'").select("payload_id", "body")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), IsNotNull(layout), IsNotNull(kind), EqualTo(status,200)" in scan
    assert "ReadSchema: struct<payload_id:bigint,layout:string,kind:string,status:int,body:string>" in scan


def test_one_python_pass_per_html_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = plan_of(layouts.scan_listings(t.payloads, "tiered"))
    assert sum(plan.count(node) for node in ("MapInArrow", "PythonMapInArrow")) == 1


def test_ids_are_numbered_in_ranges_not_in_one_partition(spark, data_dir):
    offers = q._offers(spark, f"{data_dir}/sf0.001", ())
    plan = plan_of(catalog.assign_ids(catalog.valid_offers(offers), Tables(spark, f"{data_dir}/sf0.001").stored_offers))
    # Rows are sorted in ranges and written; only the counts of the ranges meet in one task.
    assert "/numbering/" in plan and "row_number" not in plan


def test_loose_files_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="loose-")
    # Made-up page bodies, with a line break and trailing spaces to keep.
    bodies = {"a b+c%20.html": "<div>\n  one  </div>\n", "b.json": '{"total": 0, "hits": []}', "deep/extra.html": "<p>"}
    os.mkdir(os.path.join(folder, "deep"))
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    manifest = spark.createDataFrame(
        [
            ("a b+c%20.html", 1, "r", "s", "grid", "listing", "c", 1, "https://x.example/a", 200, 1, datetime(2024, 7, 1)),
            ("b.json", 2, "r", "s", "api", "listing", "c", 1, "https://x.example/b", 200, 1, datetime(2024, 7, 1)),
            ("gone.html", 3, "r", "s", "api", "listing", "c", 1, "https://x.example/c", 200, 1, datetime(2024, 7, 1)),
        ],
        "file string, payload_id long, run_id string, source string, layout string, kind string, category string, "
        "page_no int, url string, status int, attempt int, fetched_at timestamp_ntz",
    )
    got = {r.payload_id: r.body for r in read_loose_bodies(spark, folder, manifest).collect()}
    assert got == {1: bodies["a b+c%20.html"], 2: bodies["b.json"], 3: None, None: bodies["deep/extra.html"]}


def test_final_snapshots_are_chosen_without_page_bodies(spark, data_dir):
    plan = plan_of(q.final_snapshot(spark, f"{data_dir}/sf0.001"))
    assert "MapInArrow" not in plan and "body" not in plan


def test_only_final_snapshots_are_parsed(spark, data_dir):
    payloads = Tables(spark, f"{data_dir}/sf0.001").payloads
    parsed = crawl.without_passed_snapshots(payloads).filter("layout = 'positional' and kind = 'listing'")
    per_category = parsed.groupBy("run_id", "category").agg(F.countDistinct("payload_id").alias("n"))
    assert per_category.count() > 0 and per_category.filter("n > 1").count() == 0


def test_page_bodies_are_not_shuffled_to_leave_out_passed_snapshots(spark, data_dir):
    plan = plan_of(crawl.without_passed_snapshots(Tables(spark, f"{data_dir}/sf0.001").payloads))
    assert "body" in plan and "hashpartitioning" not in plan


def test_links_need_no_markup_between_python_and_spark(spark, data_dir):
    plan = plan_of(q.resolve_links(spark, f"{data_dir}/sf0.001"))
    assert "xpath" not in plan


def test_tile_fields_are_read_in_the_pass_that_splits_pages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for query in (q.sku_from_slug, q.extract_grid_offers, q.resolve_span_prices, q.enrich_from_details):
        assert "xpath" not in plan_of(query(spark, folder))


def test_each_piece_of_json_is_parsed_once_per_hit(spark, data_dir):
    plan = plan_of(q.extract_api_offers(spark, f"{data_dir}/sf0.001"))
    # The page, the hit, its prices and its image.
    assert plan.count("from_json") == 4


def test_cleaning_works_out_each_text_and_price_once(spark):
    from offerlake.functions import text

    raw = spark.createDataFrame([("$1.990", "Gel, 5%")], "price string, name string")
    plan = plan_of(raw.select(text.parse_price("price").alias("p"), text.clean_name("name").alias("n")))
    assert plan.count("regexp_replace(") == 1 and plan.count("replace(name") <= 2
