"""Price checks, listing gaps, reductions, medicines and health reports against plain Python.  Small rows are made up for the tests."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import exp, log
from statistics import median

import pytest
from pyspark.sql import functions as F

from offerlake import queries as q
from offerlake.functions import text
from offerlake.operators import shopping
from offerlake.session import materialize
from offerlake.sources.tables import read_table

PRICES = ["price", "price_sale", "price_benef"]
SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark, data_dir):
    """The folder, its history lines and its offers; pages are parsed once for all tests."""
    folder = f"{data_dir}/{request.param}"
    lines = q.history.import_history(read_table(spark, folder, "csv_history"), keep=("file",)).collect()
    offers = materialize(q._offers(spark, folder), "test-offers")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(q, "_offers", lambda *_: offers)
        yield folder, [r.asDict() for r in lines], [r.asDict() for r in offers.collect()]


def plain_days(lines, offers):
    rows = [((0, r["timestamp"], r["line_id"], 0), r) for r in lines if r["timestamp"]]
    rows += [((1, r["fetched_at"], r["payload_id"], r["tile_pos"]), r) for r in offers if r["timestamp"]]
    days = defaultdict(dict)
    for _, r in sorted(rows, key=lambda x: x[0]):
        if r["url"] and r["url"] != "No URL":
            days[r["url"]][r["timestamp"].date()] = r
    return days


def plain_suspects(days):
    found = {}
    for url, rows in days.items():
        for field in PRICES:
            values = [int(r[field]) for r in rows.values() if r[field]]
            for day, r in rows.items():
                if r[field] and 2 * int(r[field]) >= 2 * 2 * median(values):
                    found[url, day, field] = (r["spider_name"], r[field], float(median(values)))
    return found


def plain_prices(days):
    suspects = plain_suspects(days)
    for url, rows in days.items():
        priced = {}
        for day in sorted(rows):
            left = [rows[day][f] for f in PRICES if rows[day][f] and (url, day, f) not in suspects]
            if left:
                priced[day] = (rows[day]["spider_name"], max(left), min(left))
        yield url, priced


def test_suspect_prices(spark, tables):
    folder, lines, offers = tables
    wanted = plain_suspects(plain_days(lines, offers))
    got = {(r["url"], r["day"], r["field"]): (r["spider_name"], r["value"], r["usual_price"]) for r in q.suspect_prices(spark, folder).collect()}
    assert got == wanted


def test_verified_discounts(spark, tables):
    folder, lines, offers = tables
    wanted = {}
    for url, priced in plain_prices(plain_days(lines, offers)):
        was = False
        for day, (name, regular, best) in priced.items():
            if best < regular and not was:
                before = [b for d, (_, _, b) in priced.items() if timedelta(1) <= day - d <= timedelta(30)]
                lowest = min(before, default=None)
                wanted[url, day] = (name, regular, best, lowest, None if lowest is None else best < lowest)
            was = best < regular
    got = {(r[0], r[1]): tuple(r)[2:] for r in q.verify_discounts(spark, folder).collect()}
    assert got == wanted and wanted


def test_price_index(spark, tables):
    folder, lines, offers = tables
    levels = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for url, priced in plain_prices(plain_days(lines, offers)):
        for day, (name, _, best) in priced.items():
            levels[name][day.replace(day=1)][url].append(log(best))
    got = {(r["spider_name"], r["month"]): tuple(r)[2:] for r in q.price_index(spark, folder).collect()}
    count = 0
    for name, months in levels.items():
        before, index = None, 100
        for month in sorted(months):
            now = {u: sum(v) / len(v) for u, v in months[month].items()}
            same = [now[u] - before[u] for u in now if u in before] if before else []
            change = exp(sum(same) / len(same)) if same else None
            if before is not None:
                index = index * change if index is not None and change is not None else None
            products, matched, *values = got[name, month]
            assert (products, matched) == (len(now), len(same))
            assert values == [None if v is None else pytest.approx(v) for v in (change, index)]
            before, count = now, count + 1
    assert count == len(got) > 1


def test_listing_gaps(spark, tables):
    folder, lines, offers = tables
    seen = defaultdict(lambda: defaultdict(list))
    for part, rows, crawl in ((0, lines, "file"), (1, offers, "run_id")):
        for r in rows:
            if r["spider_name"] and r["timestamp"]:
                seen[r["spider_name"]][r[crawl], part].append((r["url"], r["timestamp"]))
    wanted = {}
    for name, crawls in seen.items():
        order = sorted(crawls, key=lambda c: (min(t for _, t in crawls[c]), c))
        for url in {u for rows in crawls.values() for u, _ in rows} - {None, "No URL"}:
            at = [i for i, c in enumerate(order) if any(u == url for u, _ in crawls[c])]
            for i, after in zip(at, at[1:] + [len(order)]):
                if after - i > 1:
                    back = min(t for u, t in crawls[order[after]] if u == url) if after < len(order) else None
                    last = max(t for u, t in crawls[order[i]] if u == url)
                    wanted[name, url, order[i][0]] = (last, after - i - 1, back)
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in q.listing_gaps(spark, folder).collect()}
    assert got == wanted


def test_current_benefits(spark, tables):
    folder, _, offers = tables
    last = {}
    for r in sorted(offers, key=lambda r: (r["fetched_at"], r["payload_id"], r["tile_pos"])):
        filled = all(r[c] is not None for c in ("name", "url", "category", "brand", "timestamp", "spider_name"))
        if filled and all((r[p] or 0) <= 99_999_999 for p in PRICES) and r["url"] != "No URL":
            last[r["url"]] = r
    wanted = {}
    for url, r in last.items():
        asked = [r[p] for p in PRICES if r[p]]
        if asked and min(asked) < max(asked):
            only = [p for p in PRICES if r[p] == min(asked)] == ["price_benef"]
            wanted[url] = (r["name"], max(asked), min(asked), only, pytest.approx(float(100 * (max(asked) - min(asked)) / max(asked))))
    columns = ["name", "regular_price", "best_price", "card_only", "saving_pct"]
    assert {r["url"]: tuple(r[c] for c in columns) for r in q.current_benefits(spark, folder).collect()} == wanted
    assert wanted


def test_own_rules(spark, tables):
    folder, _, offers = tables
    got = {(r["payload_id"], r["tile_pos"]): r for r in q.custom_rules_run(spark, folder).collect()}
    assert len(got) == len({(r["payload_id"], r["tile_pos"]) for r in offers})
    for r in offers:
        own = got[r["payload_id"], r["tile_pos"]]
        assert (own["name"] or "").replace(",", ".") == (r["name"] or "")
        assert all(own[c] == r[c] for c in ("url", "brand", "code", "category", "timestamp", "spider_name"))


def test_decimal_prices(spark):
    prices = {"12990.0": 12990, "12990.50": 12990, "$12.990": 12990, "12.990": 12990, "1.5 ": 15, "12990.0\n": 129900, "": 0, None: None, ".5": 5}
    rows = spark.createDataFrame([(p,) for p in prices], "p string").select("p", text.parse_decimal_price("p").alias("n")).collect()
    assert {r["p"]: None if r["n"] is None else int(r["n"]) for r in rows} == prices


#: Product names made up for the test; those in one group are one medicine.
MEDICINES = [
    [("Ibuprol 400 mg comprimidos x 20", "Lab Uno"), ("IBUPROL Lab Uno 400mg 20 comp", "Lab Uno"), ("Ibuprol 0,4 g x20 tabletas", None)],
    [("Ibuprol 400 mg comprimidos x 30", "Lab Uno")],
    [("Ibuprol 600 mg comprimidos x 20", "Lab Uno")],
    [("Ibuprol jarabe 100 mg/5 ml", None), ("Ibuprol 100mg/5ml jbe.", "Lab Uno")],
    [("Cápsulas Néctar 1 g x 10", "Néctar"), ("Nectar 1000 mg 10 capsulas", "Otro")],
    [("Sol Crema FPS 50+ 200 ml", "X"), ("Sol crema 200 ml SPF 50", None)],
    [("Sol Crema FPS 30 200 ml", "X")],
]


def test_one_medicine_has_one_text(spark):
    rows = [(i, name, brand) for i, group in enumerate(MEDICINES) for name, brand in group]
    keys = shopping.medicine_of(F.col("name"), F.col("brand"))
    got = spark.createDataFrame(rows, "g int, name string, brand string").select("g", keys["medicine"].alias("m")).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r["g"]].add(r["m"])
    assert all(len(texts) == 1 for texts in groups.values()), dict(groups)
    assert len(set().union(*groups.values())) == len(MEDICINES)


def test_compared_storefronts(spark, tables):
    folder, _, offers = tables
    rows = q.compare_sources(spark, folder).collect()
    assert len({(r["medicine"], r["spider_name"]) for r in rows}) == len(rows) > 0
    groups = defaultdict(list)
    for r in rows:
        groups[r["medicine"]].append(r)
    for group in groups.values():
        least = min(r["best_price"] for r in group)
        assert all(r["storefronts"] == len(group) and r["cheapest"] == (r["best_price"] == least) for r in group)
