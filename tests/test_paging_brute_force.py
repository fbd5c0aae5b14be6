"""Page chains and successor pages against a plain-Python walk over the stored pages.

Tile counts and pager signals are read with regular expressions that lean on
the regular markup of the stored test pages; the chain rules are applied with
ordinary loops.
"""

import html
import re
from collections import defaultdict

import duckdb
import pytest

from offerlake import queries as q

MARKERS = {
    "grid": 'product-tile h-100"',
    "tiered": 'product clickable"',
    "simple": '<div class="product-wrap mb-25"',
    "collection": 'product-grid-item grid-item"',
}


def has_next(layout, body):
    if layout == "grid":
        return re.search(r'<button[^>]*class="[^"]*more', body) is not None
    if layout == "collection":
        return True
    if layout == "tiered":
        m = re.search(r'<nav class="[^"]*paginator.*?<li class="[^"]*active[^"]*">.*?</li>\s*<li[^>]*>(.*?)</li>', body, re.S)
        return m is not None and "<a" in m.group(1)
    m = re.search(r'<li class="[^"]*page-item active[^"]*">.*?</li>\s*<li[^>]*>(.*?)</li>', body, re.S)
    return m is not None and "<button" in m.group(1)


def load(folder):
    con = duckdb.connect()
    templates = dict(con.sql(f"SELECT source, url_template FROM read_parquet('{folder}/sources.parquet')").fetchall())
    sizes = dict(con.sql(f"SELECT source, page_size FROM read_parquet('{folder}/sources.parquet')").fetchall())
    rows = con.sql(
        f"SELECT DISTINCT payload_id, run_id, source, layout, category, page_no, url, fetched_at, body "
        f"FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE kind = 'listing' AND status = 200 AND layout IN ('grid', 'tiered', 'simple', 'collection')"
    ).fetchall()
    pages = []
    for pid, run, source, layout, category, page_no, url, fetched_at, body in rows:
        n = (body or "").count(MARKERS[layout])
        pages.append((pid, run, source, layout, category, page_no, url, fetched_at, n, has_next(layout, body or "")))
    return pages, templates, sizes


def next_url(page, templates, sizes):
    pid, run, source, layout, category, n, url = page[:7]
    if n is None or source not in templates:
        return None
    if layout == "collection":
        return re.sub(r"[?#].*$", "", url) + f"?page={n + 1}"
    template = templates[source]
    pattern = "^" + re.escape(template).replace(r"\{category\}", "([^?#&]*)")
    for key in ("start", "page", "size"):
        pattern = pattern.replace(re.escape("{" + key + "}"), "[^&#]*")
    m = re.match(pattern, url)
    token = m.group(1) if m and m.group(1) else category
    size = sizes[source]
    return (
        template.replace("{category}", token)
        .replace("{start}", str(size * n))
        .replace("{page}", str(n + 1))
        .replace("{size}", str(size))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_final_snapshot_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = duckdb.connect().sql(
        f"SELECT DISTINCT payload_id, run_id, category, page_no, url, fetched_at "
        f"FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE layout = 'positional' AND kind = 'listing' AND status = 200 AND page_no IS NOT NULL"
    ).fetchall()
    latest = {}
    for r in sorted(rows, key=lambda r: (r[5], r[0])):
        latest[(r[1], r[2], r[3])] = r
    groups = defaultdict(list)
    for (run, category, _), r in latest.items():
        groups[(run, category)].append(r)
    expected = set()
    for (run, category), snapshots in groups.items():
        snapshots.sort(key=lambda r: r[3])
        repeats = [b for a, b in zip(snapshots, snapshots[1:]) if a[4] is not None and b[4] == a[4]]
        pick = repeats[0] if repeats else snapshots[-1]
        expected.add((pick[0], run, category, pick[3]))
    got = {(r.payload_id, r.run_id, r.category, r.page_no) for r in q.final_snapshot(spark, folder).collect()}
    assert expected and got == expected


def latest_of(pages, key):
    out = {}
    for p in pages:
        k = key(p)
        if k not in out or (p["fetched_at"], p["pid"]) > (out[k]["fetched_at"], out[k]["pid"]):
            out[k] = p
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_that_yield_offers_match_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    markers = dict(MARKERS, positional='product-summary"', landing='<div class="item-content"')
    rows = con.sql(
        f"SELECT DISTINCT payload_id, run_id, source, layout, category, page_no, url, fetched_at, body "
        f"FROM read_parquet('{folder}/payloads.parquet') WHERE kind = 'listing' AND status = 200 AND layout <> 'api'"
    ).fetchall()
    pages = [
        {
            "pid": pid, "run": run, "source": source, "layout": layout, "category": category, "page_no": page_no,
            "url": url, "fetched_at": fetched_at, "n": (body or "").count(markers[layout]),
            "next": has_next(layout, body or "") if layout in MARKERS else None,
        }
        for pid, run, source, layout, category, page_no, url, fetched_at, body in rows
    ]
    per_request = latest_of(pages, lambda p: (p["run"], p["source"], p["category"], p["page_no"], p["url"])).values()
    usable = {p["pid"] for p in per_request if p["layout"] == "landing"}
    chained = latest_of(
        [p for p in per_request if p["layout"] in MARKERS and p["page_no"] is not None],
        lambda p: (p["run"], p["source"], p["category"], p["page_no"]),
    )
    chains = defaultdict(dict)
    for (run, source, category, page_no), p in chained.items():
        chains[(run, source, category)][page_no] = p
    for chain in chains.values():
        no = 1
        while no in chain and chain[no]["n"] > 0:
            usable.add(chain[no]["pid"])
            if chain[no]["layout"] != "collection" and not chain[no]["next"]:
                break
            no += 1
    snapshots = latest_of(
        [p for p in per_request if p["layout"] == "positional" and p["page_no"] is not None],
        lambda p: (p["run"], p["category"], p["page_no"]),
    )
    groups = defaultdict(list)
    for (run, category, _), p in snapshots.items():
        groups[(run, category)].append(p)
    for group in groups.values():
        group.sort(key=lambda p: p["page_no"])
        repeats = [b for a, b in zip(group, group[1:]) if a["url"] is not None and b["url"] == a["url"]]
        usable.add((repeats[0] if repeats else group[-1])["pid"])
    menus = con.sql(
        f"SELECT DISTINCT payload_id, run_id, fetched_at, body FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE kind = 'menu' AND layout = 'simple' AND status = 200"
    ).fetchall()
    last_menu = {}
    for pid, run, fetched_at, body in sorted(menus, key=lambda m: (m[2], m[0])):
        last_menu[run] = body or ""
    linked = {
        run: {" ".join(html.unescape(re.sub(r"<[^>]+>", "", t)).split()) for t in re.findall(r'titulos-categoria[^"]*" href="[^"]*">(.*?)</a>', body, re.S)}
        for run, body in last_menu.items()
    }
    by_pid = {p["pid"]: p for p in pages}
    expected = {
        pid
        for pid in usable
        if by_pid[pid]["n"] > 0
        and (by_pid[pid]["layout"] != "simple" or by_pid[pid]["category"] in linked.get(by_pid[pid]["run"], set()))
    }
    got = {r.payload_id for r in q.union_sources(spark, folder).filter("layout <> 'api'").select("payload_id").distinct().collect()}
    assert len(expected) > 50
    assert got == expected
