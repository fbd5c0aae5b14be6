"""Column rules against plain-Python versions, on generated text."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.functions import text, urls

# Characters that make the rules interesting: digits (ASCII and not),
# separators, Unicode white space, commas, dashes, slashes and dots.
ALPHABET = st.sampled_from(list("0123456789１٣$.,- x/\t\n 　 aZñ" + "\x1c\x85"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=40)), min_size=1, max_size=30)
SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


def py_price(v):
    if v is None:
        return None
    digits = re.sub(r"[^0-9]", "", v, flags=re.ASCII).lstrip("0")
    if not digits:
        return Decimal(0)
    return Decimal("9" * 38) if len(digits) > 38 else Decimal(digits)


def py_clean(v, limit=255):
    if v is None or v == "":
        return None
    out = v.strip()[:limit]
    return out or None


def py_suffix(v):
    m = re.search(r"-([0-9]+)\.html\Z", v or "", flags=re.ASCII)
    return m.group(1) if m else "No SKU"


def py_slug(v):
    if v is None:
        return "No SKU"
    pieces = v.split("/")
    if len(pieces) < 2:
        return "No SKU"
    token = pieces[-2].rsplit("-", 1)[-1]
    return token if re.fullmatch(r"[0-9]+", token, flags=re.ASCII) else "No SKU"


@SLOW
@given(TEXTS)
def test_parse_price_matches_python(spark, values):
    assert run(spark, values, text.parse_price) == [py_price(v) for v in values]


@SLOW
@given(TEXTS)
def test_clean_text_matches_python_strip(spark, values):
    assert run(spark, values, text.clean_text) == [py_clean(v) for v in values]


@SLOW
@given(TEXTS)
def test_clean_name_matches_python(spark, values):
    expected = [py_clean(v.replace(",", ".")) if v else None for v in values]
    assert run(spark, values, text.clean_name) == expected


@SLOW
@given(TEXTS)
def test_sku_rules_match_python(spark, values):
    assert run(spark, values, urls.sku_from_suffix) == [py_suffix(v) for v in values]
    assert run(spark, values, urls.sku_from_slug) == [py_slug(v) for v in values]


TAGS = st.sampled_from(["div", "span", "a", "li", "ul", "p", "br", "script", "b", "td", "tr", "table", "svg", "x:y", "1bad"])
ATTRS = st.sampled_from(['', ' class="product-tile h-100"', " class=a b", ' href="/x?a=1&b=2"', " data-x", ' 2bad="v"', " href='\x01'"])
PIECES = st.one_of(
    st.builds(lambda t, a: f"<{t}{a}>", TAGS, ATTRS),
    st.builds(lambda t: f"</{t}>", TAGS),
    st.text(st.sampled_from(list("ab <>&;\"'\x00\x0b￾€ñ")), max_size=6),
    st.sampled_from(["&amp;", "&nbsp;", "&#0;", "&bogus;", "<!-- c -->", "<![CDATA[x]]>", "<?php ?>"]),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(PIECES, max_size=40))
def test_any_markup_splits_into_well_formed_xml(pieces):
    import xml.etree.ElementTree as ET

    from offerlake.functions.html_split import Path, SplitSpec, Step, split_page

    spec = SplitSpec(tile=Path.of(Step("div")), fragments={"first_a": (Path.of(Step("a")), 0)}, whole_page=True)
    tiles, fragments = split_page("".join(pieces), "https://shop.example/p?x=1", spec)
    for xml in tiles + list(fragments.values()):
        ET.fromstring(xml)
