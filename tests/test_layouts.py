"""Extraction of each HTML layout from small pages written here.

The pages are made up for the tests; they carry the markup each layout's
selectors read, plus odd markup real pages have (unclosed tags, scripts
holding ``<`` and ``&&``, entities, unquoted attributes).
"""

from payload_rows import payload_rows

from offerlake.functions import html_split
from offerlake.functions.html_split import Path, SplitSpec, Step, resolve_url, split_page
from offerlake.operators import layouts
from offerlake.operators.enrich import enrich_from_details

NOISE_HEAD = "<!DOCTYPE html><html><head><script>if (a < 2 && b > 1) {}</script><link rel=stylesheet href=/s.css></head><body><ul><li>x<li>y</ul>"
NOISE_TAIL = "<footer><p>&copy; 2024 &nbsp; ok<br></footer></body></html>"

GRID_TILE = (
    '<div class="product-tile"><div class="product-tile h-100">'
    '<div class="product-tile-brand"><span> Acme\t</span></div><a class="link" href="/gel-701.html">Gel  2,5%</a>'
    '<del><span><span class="value" content="12990"></span></span></del>'
    '<span class="sales"><span>$9.990</span></span></div></div>'
)
GRID_BARE = '<div class="product-tile"><div class="product-tile h-100"><span class="sales"><span>$1.000</span></span></div></div>'

TIERED_TILE = (
    '<div class="product clickable"><div class="info"><a href="/gel?default_sku=701">'
    '<span class="product-name truncate">Acme</span><span class="product-info">Gel</span>'
    '<div class="product-prices"><div class="original-price"><span>$12.990</span></div>'
    '<div class="sale-price secondary-price"><span>$9.990</span></div>'
    '<div class="internet-sale-price"><span>$8.990</span></div></div></a></div></div>'
)
TIERED_ORIGINAL_ONLY = (
    '<div class="product clickable"><div class="info"><a href="/x?default_sku=2">'
    '<span class="product-name truncate">B</span><span class="product-info">X</span>'
    '<div class="product-prices"><div class="original-price"><span>$5.000</span></div></div></a></div></div>'
)

POSITIONAL_TILE = (
    '<section class="product-summary"><a href="/gel-701/p"><article>'
    + "<div></div>" * 11
    + '<div><span>Gel</span></div><div></div>'
    '<div><span class="sellingPriceValue">$9.990</span><span class="listPriceValue">$12.990</span></div>'
    "</article></a></section>"
)
POSITIONAL_UNPRICED = (
    '<section class="product-summary"><a href="/tos-9/p"><article>' + "<div></div>" * 11 + "<div><span>Tos</span></div></article></a></section>"
)

SIMPLE_TILE = (
    '<div class="product-wrap mb-25"><a href="/gel"></a>'
    '<p class="nombre">Gel</p><p class="laboratorio">Acme</p><p class="precio">$12.990</p></div>'
)
COLLECTION_TILE = (
    '<div class="product-grid-item"><h5 class="product-name"><a href="/gel">Gel</a></h5>'
    '<div class="product-price"><span>$12.990</span><span>Sin Stock</span></div></div>'
)
LANDING_TILE = (
    '<div class="item-content"><a class="product-title" href="/gel">Gel</a>'
    '<span class="product-compare-price">$12.990</span><span class="product-price">$9.990</span></div>'
)
DETAIL = (
    '<div class="product-availability-wrapper"><ul class="list-unstyled"><li><a>Acme</a></li></ul></div>'
    '<div class="product-price"><div class="detail-price">$11.990</div></div>'
)

BASE = "https://shop.example/list?page=1"


def page(*tiles):
    return NOISE_HEAD + '<div class="results">' + "".join(tiles) + "</div>" + NOISE_TAIL


def raw(spark, layout, body, **extra):
    p = payload_rows(spark, [{"layout": layout, "body": body, **extra}])
    rows = layouts.extract_layout_offers(p, layout).orderBy("tile_pos").collect()
    return [(r.brand, r.url, r.name, r.price, r.price_sale, r.price_benef, r.code) for r in rows]


def test_grid(spark):
    got = raw(spark, "grid", page(GRID_TILE, GRID_BARE))
    assert got == [
        ("Acme", "https://shop.example/gel-701.html", "Gel 2,5%", "12990", "$9.990", "0", "701"),
        ("No brand", "No URL", "No name", "0", "$1.000", "0", "No SKU"),
    ]


def test_tiered(spark):
    got = raw(spark, "tiered", page(TIERED_TILE, TIERED_ORIGINAL_ONLY))
    assert got == [
        ("Acme", "https://shop.example/gel", "Gel", "$12.990", "$9.990", "$8.990", "701"),
        ("B", "https://shop.example/x", "X", "0", "0", "0", "2"),
    ]


def test_positional_takes_the_pages_first_out_of_stock_price(spark):
    oos = '<div class="priceWithoutStock"><span>$10</span></div><div class="priceWithoutStock"><span>$20</span></div>'
    got = raw(spark, "positional", page(POSITIONAL_TILE, POSITIONAL_UNPRICED) + oos, source="vita")
    assert got == [
        ("vita", "https://shop.example/gel-701/p", "Gel", "$9.990", "$12.990", "0", "701"),
        ("vita", "https://shop.example/tos-9/p", "Tos", "$10", "0", "0", "No SKU"),
    ]


def test_simple(spark):
    got = raw(spark, "simple", page(SIMPLE_TILE, '<div class="product-wrap mb-25"></div>'))
    assert got == [
        ("Acme", "https://shop.example/gel", "Gel", "$12.990", "0", "0", "No SKU"),
        ("No brand", "No URL", "No name", "No price", "0", "0", "No SKU"),
    ]


def test_collection_and_landing_with_details(spark):
    p = payload_rows(
        spark,
        [
            {"payload_id": 1, "layout": "collection", "body": page(COLLECTION_TILE)},
            {"payload_id": 2, "layout": "landing", "body": page(LANDING_TILE), "page_no": None},
            {"payload_id": 3, "layout": "collection", "kind": "detail", "page_no": None, "url": "https://shop.example/gel", "body": DETAIL},
        ],
    )
    cols = ["payload_id", "tile_pos", "run_id", "brand", "url", "name", "price", "price_sale", "price_benef", "code"]
    tiles = layouts.extract_layout_offers(p, "collection").select(*cols).unionByName(
        layouts.extract_layout_offers(p, "landing").select(*cols)
    )
    got = {
        r.payload_id: (r.brand, r.price, r.price_sale)
        for r in enrich_from_details(tiles, layouts.extract_details(p)).collect()
    }
    assert got == {1: ("Acme", "$11.990", "Sin Stock"), 2: ("Acme", "$12.990", "$9.990")}


def test_empty_page_keeps_a_page_row(spark):
    p = payload_rows(spark, [{"layout": "grid", "body": page()}, {"payload_id": 2, "layout": "grid", "body": None}])
    pages = layouts.page_info_of(layouts.scan_listings(p, "grid")).orderBy("payload_id").collect()
    assert [(r.payload_id, r.n_tiles) for r in pages] == [(1, 0), (2, 0)]


def test_split_page_well_formed_and_resolved():
    spec = SplitSpec(tile=Path.of(Step("li")))
    tiles, _ = split_page("<ul><li a=1 b>one &amp; <b>two<li><a href='x y?q=1'>z</a>\x01</ul>", BASE, spec)
    assert tiles == ['<li a="1" b="">one &amp; <b>two</b></li>', '<li><a href="https://shop.example/x%20y?q=1">z</a></li>']


def test_resolve_url_like_a_browser():
    assert resolve_url("  /a b\t#f ", BASE) == "https://shop.example/a%20b#f"
    assert resolve_url("//cdn.example/x", BASE) == "https://cdn.example/x"
    assert resolve_url("HTTP://UPPER.example/P", BASE) == "http://upper.example/P"


def test_resolve_url_normalizes_web_addresses():
    page = "https://shop.example/c/list?p=2#top"
    expected = {
        "a\\b": "https://shop.example/c/a/b",
        "?q='x'\\y": "https://shop.example/c/list?q=%27x%27\\y",
        "https://Shop.example:443/a/../b/./c": "https://shop.example/b/c",
        "http://shop.example:8080": "http://shop.example:8080/",
        "": "https://shop.example/c/list?p=2",
        "#end": "https://shop.example/c/list?p=2#end",
        "../../x/..": "https://shop.example/",
        "x//y": "https://shop.example/c/x//y",
        "mailto:a@b.example": "mailto:a@b.example",
        "https:d": "https://shop.example/c/d",
        "http:d": "http://d/",
    }
    assert {link: resolve_url(link, page) for link in expected} == expected
    assert resolve_url(None, page) is None and resolve_url("a", None) == "a"


def test_many_pages_per_partition_are_all_split(spark):
    n = 700
    rows = [{"payload_id": i, "layout": "grid", "body": page(GRID_TILE, GRID_TILE)} for i in range(n)]
    got = layouts.extract_layout_offers(payload_rows(spark, rows), "grid")
    assert got.count() == 2 * n
    assert got.select("payload_id").distinct().count() == n


def test_text_folds_unicode_white_space_like_rendered_text(spark):
    tile = (
        '<div class="product-wrap mb-25"><a href="/x"></a><p class="nombre">\xa0Gel  frío\t</p>'
        '<p class="laboratorio">\n Acme\xa0Labs </p><p class="precio">&nbsp;$1.000</p></div>'
    )
    got = raw(spark, "simple", page(tile))
    assert got == [("Acme Labs", "https://shop.example/x", "Gel frío", "$1.000", "0", "0", "No SKU")]


def test_real_markup_splits_into_well_formed_fragments(spark, data_dir):
    import xml.etree.ElementTree as ET

    from pyspark.sql import functions as F

    from offerlake.functions.xml import Field, read_fields
    from offerlake.operators.tiles import split_tiles, tile_rows

    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select(
        "page_id", "url", F.col("html").alias("body")
    )
    links = tile_rows(split_tiles(pages, layouts.LINK_SPEC))
    rows = links.select("page_id", "xml").collect()
    assert len(rows) > 100
    for r in rows:
        ET.fromstring(r.xml)
    f = read_fields("xml", [Field("href", "/*", attr="href")])
    resolved = links.select(f["href"].alias("href")).filter(F.col("href").isNotNull()).count()
    assert resolved == len(rows)


def test_ordinary_and_odd_markup_give_the_same_tree():
    from offerlake.functions import html_split

    page = "<title>a</title><ul><li class=x><a href='/p?a=1&amp;b'>A &amp; B<br/></a><li>c</ul><script>if (a<b) {}</script><!-- n -->"
    spec = SplitSpec(tile=None, whole_page=True)
    assert html_split._ordinary_tree(page) is not None and html_split._ordinary_tree(page + "1 < 2") is None
    ordinary, odd = (split_page(p, BASE, spec)[1]["page"] for p in (page, page + "1 < 2"))
    assert odd == ordinary.replace("</page>", "1 &lt; 2</page>")
    assert html_split.page_links(page, BASE) == [("/p?a=1&b", resolve_url("/p?a=1&b", BASE))]


def test_fields_read_from_the_tree_follow_places_numbers_and_enclosing_elements():
    from offerlake.functions.html_split import Field, Path, SplitSpec, Step

    span = Path.of(Step("span"))
    fields = (
        Field("second_div", Path.of(Step("div", place=2), Step("span"))),
        Field("third", span, nth=3),
        Field("n", span, count=True),
        Field("link", Path.of(Step("a")), attr="href"),
        Field("inside", span, inside=Path.of(Step("div", "x"))),
        Field("none", Path.of(Step("b")), attr="href"),
    )
    page = "<li><div><span>1</span></div><p>-<div class='x y'><span> 2 <i>&nbsp;b</i></span></div><a href='/p q'><span>3</span></a>"
    tiles, _ = split_page(page, BASE, SplitSpec(tile=Path.of(Step("li")), fields=fields))
    assert tiles == [["2 b", "3", "3", "", resolve_url("/p q", BASE), "2 b", None, None]]


# Made-up pages: a walk over the tags and the tree must agree on them.
ODD_TILES = [
    '<div class="product-wrap mb-25"><a href="/a?x=1&amp;y=2">A &amp; B</a><p class="nombre"> Gel\xa0 2,5% <p class="precio">$1.990</div>',
    '<div class="product-wrap mb-25"><a href="/b"><a href="/c">C</a><script>if (a < b) {}</script><p class=nombre>D</p></div>',
    '<ul><li class="page-item"><li class="page-item active"><a>1</a><li class="page-item"><button>2</button></ul>',
    '<div class="product-wrap mb-25"><svg><path d="x"/></svg><img src="/i.png"><p class="laboratorio">L<br>M</p></div>',
]


def test_pages_are_read_in_one_walk_as_from_their_tree():
    from dataclasses import replace

    spec = replace(layouts.READ_SPECS["simple"])
    by_tree = replace(spec)
    by_tree.__dict__["walk"] = None
    for page in ["".join(ODD_TILES), *ODD_TILES, "".join(reversed(ODD_TILES))]:
        walked = spec.walk.read(page, "https://shop.example/x")
        assert walked is not None and walked == html_split.split_and_read(page, "https://shop.example/x", by_tree)
    assert spec.walk.read("1 < 2", None) is None


def test_numbered_places_are_counted_in_one_walk():
    from dataclasses import replace

    spec = replace(layouts.READ_SPECS["positional"])
    divs = "<div><div></div></div>" * 11 + "<div><span>Name</span></div><div></div><div><span class=sellingPriceValue>$5</span></div>"
    page = f'<section class="product-summary"><a href="/p"><article>{divs}</article></a></section>' * 2
    tiles = spec.walk.read(page, "https://shop.example/")[0]
    assert tiles == [["", "https://shop.example/p", "Name", "$5", None, None]] * 2


def test_tiles_built_alike_are_walked_once_and_odd_ones_apart():
    from dataclasses import replace

    def tile(n, more=""):
        return f'<div class="col"><div class="product-wrap mb-25"><a href="/p/{n}"><img src="/{n}.png"></a><p class="nombre">Gel {n}</p>{more}</div></div>'

    # A made-up page; some tiles have a laboratory, and one leaves its last paragraph open.
    odd = {7: '<p class="laboratorio">A &amp; B</p>', 20: '<p class="laboratorio">C', 31: '<p class="laboratorio">D</p>'}
    page = "<main>" + "".join(tile(n, odd.get(n, "")) for n in range(40)) + "</main>"
    spec, by_tree = replace(layouts.READ_SPECS["simple"]), replace(layouts.READ_SPECS["simple"])
    by_tree.__dict__["walk"] = None
    for _ in range(2):
        assert spec.walk.read(page, "https://shop.example/") == html_split.split_and_read(page, "https://shop.example/", by_tree)
    # Plain tiles, those with a laboratory, and the one left open.
    assert len(spec.walk.walked) == 3
