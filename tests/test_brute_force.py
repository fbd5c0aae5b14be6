"""HTML extraction against plain-Python versions written with regular expressions.

These versions lean on the regular markup of the stored test pages (attribute
order, quoting), which the jobs themselves do not assume; they are an
independent second reading of the same pages, tile for tile.
"""

import html
import re
from urllib.parse import unquote_plus, urljoin

import duckdb
import pytest

from offerlake import queries as q


def text(fragment):
    return " ".join(html.unescape(re.sub(r"<[^>]+>", "", fragment)).split())


def first(pattern, s):
    m = re.search(pattern, s, re.S)
    return m.group(1) if m else None


def pages(folder, layout):
    sql = (
        f"SELECT DISTINCT payload_id, url, body FROM read_parquet('{folder}/payloads.parquet') "
        f"WHERE layout = '{layout}' AND kind = 'listing' AND status = 200"
    )
    return duckdb.connect().sql(sql).fetchall()


def grid(url, tile):
    brand = first(r'<div class="product-tile-brand"><span>(.*?)</span>', tile)
    link = re.search(r'<a class="link" href="([^"]*)">(.*?)</a>', tile, re.S)
    u, n = (urljoin(url, html.unescape(link.group(1))), text(link.group(2))) if link else ("No URL", "No name")
    listed = first(r'<del><span><span class="value" content="([^"]*)"', tile)
    sale = first(r'<span class="sales"><span[^>]*>(.*?)</span>', tile)
    code = first(r"-([0-9]+)\.html$", u)
    return (
        text(brand) if brand is not None else "No brand",
        u,
        n,
        html.unescape(listed) if listed is not None else "0",
        text(sale) if sale is not None else "0",
        "0",
        code or "No SKU",
    )


def tiered(url, tile):
    href = first(r'<a href="([^"]*)"', tile)
    info = first(r'<div class="info"><a [^>]*>(.*)', tile) or ""
    brand = first(r'<span class="product-name truncate">(.*?)</span>', info)
    name = first(r'<span class="product-info">(.*?)</span>', info)

    def tier(cls):
        value = first(r'<div class="' + cls + r'"><span>(.*?)</span>', info)
        return None if value is None else text(value)

    b, s2, o = tier("internet-sale-price"), tier("sale-price secondary-price"), tier("original-price")
    s = tier(r"[^\"]*sale-price[^\"]*")
    if b is not None and b != "0":
        price, sale, benef = o if o is not None else "0", s2 if s2 is not None else "0", b
    else:
        sale = s if s is not None else "0"
        price, benef = (o if o is not None else "0") if sale != "0" else "0", "0"
    ok = href is not None and name is not None
    full = urljoin(url, html.unescape(href)) if ok else None
    code = None
    if ok:
        query = first(r"\?([^#]*)", full) or ""
        pairs = (p.partition("=") for p in re.split("[&;]", query))
        values = [v for k, eq, v in pairs if unquote_plus(k) == "default_sku" and eq and v]
        code = unquote_plus(values[0]) if values else ""
    return (
        text(brand) if brand is not None else "No brand",
        re.sub(r"^([^?#]*)\?[^#]*", r"\1", full) if ok else "No URL",
        text(name) if ok else "No name",
        price,
        sale,
        benef,
        code if ok else "No SKU",
    )


def collection(url, tile):
    link = re.search(r'<h5 class="[^"]*product-name[^"]*"><a href="([^"]*)">(.*?)</a>', tile, re.S)
    u, n = (urljoin(url, html.unescape(link.group(1))), text(link.group(2))) if link else ("No URL", "No name")
    block = first(r'<div class="[^"]*product-price[^"]*">(.*?)</div>', tile)
    spans = [text(s) for s in re.findall(r"<span[^>]*>(.*?)</span>", block or "", re.S)]
    if len(spans) == 1:
        price, sale = spans[0], "No sale price"
    elif len(spans) == 2:
        price, sale = spans
    else:
        price, sale = "No price", "No sale price"
    return (None, u, n, price, sale, "0", "No SKU")


def simple(url, tile):
    href = first(r'<a href="([^"]*)"', tile)

    def para(cls, default):
        value = first(r'<p class="[^"]*' + cls + r'[^"]*">(.*?)</p>', tile)
        return default if value is None else text(value)

    u = urljoin(url, html.unescape(href)) if href is not None else "No URL"
    return (para("laboratorio", "No brand"), u, para("nombre", "No name"), para("precio", "No price"), "0", "0", "No SKU")


def landing(url, tile):
    link = re.search(r'<a class="[^"]*product-title[^"]*" href="([^"]*)">(.*?)</a>', tile, re.S)
    u, n = (urljoin(url, html.unescape(link.group(1))), text(link.group(2))) if link else ("No URL", "No name")
    compare_at = first(r'<span class="[^"]*product-compare-price[^"]*">(.*?)</span>', tile)
    current = first(r'<span class="[^"]*product-price[^"]*">(.*?)</span>', tile)
    if compare_at is not None and current is not None:
        price, sale = text(compare_at), text(current)
    else:
        price, sale = "No price", "No sale price"
    return (None, u, n, price, sale, "0", "No SKU")


def child_divs(article):
    """Inner markup of the top-level div children of an article."""
    out, depth, start = [], 0, None
    for m in re.finditer(r"<(/?)div\b[^>]*>", article):
        if not m.group(1):
            if depth == 0:
                start = m.end()
            depth += 1
        else:
            depth -= 1
            if depth == 0 and start is not None:
                out.append(article[start : m.start()])
    return out


def positional(url, tile, page_stock):
    href = first(r'<a href="([^"]*)"', tile)
    u = urljoin(url, html.unescape(href)) if href is not None else "No URL"
    divs = child_divs(first(r"<article>(.*)</article>", tile) or "")
    name_div = divs[11] if len(divs) > 11 else None
    price_div = divs[13] if len(divs) > 13 else ""
    name = first(r"<span[^>]*>(.*?)</span>", name_div) if name_div is not None else None
    selling = first(r'<span class="[^"]*sellingPriceValue[^"]*">(.*?)</span>', price_div)
    listed = first(r'<span class="[^"]*listPriceValue[^"]*">(.*?)</span>', price_div)
    price = text(selling) if selling is not None else "0"
    sale = text(listed) if listed is not None else "0"
    code = "No SKU"
    if href is not None:
        pieces = u.split("/")
        token = pieces[-2].rsplit("-", 1)[-1] if len(pieces) >= 2 else ""
        code = token if re.fullmatch(r"[0-9]+", token) else "No SKU"
    if price == "0" and sale == "0":
        code, price = "No SKU", page_stock if page_stock is not None else "0"
    return ("vitafar", u, text(name) if name is not None else "No name", price, sale, "0", code)


def stock_price(body):
    block = first(r'<div class="[^"]*priceWithoutStock[^"]*">(.*?)</div>', body)
    span = first(r"<span[^>]*>(.*?)</span>", block) if block is not None else None
    return text(span) if span is not None else None


CASES = [
    ("grid", '<div class="product-tile h-100"', grid),
    ("tiered", '<div class="product clickable"', tiered),
    ("collection", 'product-grid-item grid-item"', collection),
    ("simple", '<div class="product-wrap mb-25"', simple),
    ("landing", '<div class="item-content"', landing),
]


def test_positional_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = {}
    for pid, url, body in pages(folder, "positional"):
        stock = stock_price(body)
        for i, tile in enumerate(body.split('product-summary"')[1:]):
            expected[(pid, i)] = positional(url, tile.split("</section>")[0], stock)
    got = {
        (r.payload_id, r.tile_pos): (r.brand, r.url, r.name, r.price, r.price_sale, r.price_benef, r.code)
        for r in q.extract_positional_offers(spark, folder).collect()
    }
    assert len(expected) > 100
    wrong = [(k, expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)]
    assert not wrong and len(got) == len(expected), wrong[:3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("layout,marker,reader", CASES, ids=[c[0] for c in CASES])
def test_extraction_matches_plain_python(spark, data_dir, scale, layout, marker, reader):
    folder = f"{data_dir}/{scale}"
    expected = {}
    for pid, url, body in pages(folder, layout):
        for i, tile in enumerate((body or "").split(marker)[1:]):
            expected[(pid, i)] = reader(url, tile)
    got = {
        (r.payload_id, r.tile_pos): (r.brand, r.url, r.name, r.price, r.price_sale, r.price_benef, r.code)
        for r in getattr(q, f"extract_{layout}_offers")(spark, folder).collect()
    }
    assert len(expected) > 100
    wrong = [(k, expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)]
    assert not wrong and len(got) == len(expected), wrong[:3]


def test_details_match_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sql = (
        f"SELECT DISTINCT payload_id, url, body FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE kind = 'detail' AND status = 200"
    )
    expected = {}
    for pid, url, body in duckdb.connect().sql(sql).fetchall():
        wrapper = first(r'<div class="product-availability-wrapper"><ul class="list-unstyled">(.*?)</ul>', body or "")
        brand = first(r"<a[^>]*>(.*?)</a>", wrapper) if wrapper is not None else None
        price = first(r'<div class="product-price"><div class="detail-price">(.*?)</div>', body or "")
        expected[pid] = (url, None if brand is None else text(brand), None if price is None else text(price))
    got = {r.payload_id: (r.url, r.brand, r.detail_price) for r in q.extract_details(spark, folder).collect()}
    assert len(expected) > 100
    assert got == expected


def test_collection_menu_links_match_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sql = (
        f"SELECT DISTINCT payload_id, url, body FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE kind = 'menu' AND layout = 'collection' AND status = 200"
    )
    expected = {}
    for pid, url, body in duckdb.connect().sql(sql).fetchall():
        menu = first(r'<ul class="nav main-nav"><li class="dropdown">.*?<ul class="dropdown-menu">(.*?)</ul>', body)
        items = re.findall(r'<li class="dropdown dropdown-submenu"><a class="dropdown-link" href="([^"]*)"', menu or "")
        for i, href in enumerate(items):
            link = urljoin(url, html.unescape(href))
            expected[(pid, i)] = (link.rsplit("/", 1)[-1], link)
    got = {
        (r.payload_id, r.link_pos): (r.name, r.url)
        for r in q.extract_menu_links(spark, folder).filter("source = 'farmacentro'").collect()
    }
    assert expected
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detail_join_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    details = con.sql(
        f"SELECT DISTINCT payload_id, run_id, url, fetched_at, body FROM read_parquet('{folder}/payloads.parquet') "
        "WHERE kind = 'detail' AND status = 200"
    ).fetchall()
    latest = {}
    for pid, run, url, fetched_at, body in sorted(details, key=lambda r: (r[3], r[0])):
        wrapper = first(r'<div class="product-availability-wrapper"><ul class="list-unstyled">(.*?)</ul>', body or "")
        brand = first(r"<a[^>]*>(.*?)</a>", wrapper) if wrapper is not None else None
        price = first(r'<div class="product-price"><div class="detail-price">(.*?)</div>', body or "")
        latest[(run, url)] = (None if brand is None else text(brand), None if price is None else text(price))
    runs = dict(con.sql(f"SELECT DISTINCT payload_id, run_id FROM read_parquet('{folder}/payloads.parquet')").fetchall())
    expected = {}
    for layout, marker, reader in CASES:
        if layout not in ("collection", "landing"):
            continue
        for pid, url, body in pages(folder, layout):
            for i, tile in enumerate((body or "").split(marker)[1:]):
                _, u, name, price, sale, benef, code = reader(url, tile)
                detail = latest.get((runs[pid], u))
                brand = detail[0] if detail and detail[0] is not None else "No brand"
                if sale == "No sale price" or "Sin Stock" in sale:
                    price = detail[1] if detail and detail[1] is not None else "No price"
                expected[(pid, i)] = (brand, u, name, price, sale, benef, code)
    got = {
        (r.payload_id, r.tile_pos): (r.brand, r.url, r.name, r.price, r.price_sale, r.price_benef, r.code)
        for r in q.enrich_from_details(spark, folder).collect()
    }
    assert len(expected) > 100
    assert got == expected
