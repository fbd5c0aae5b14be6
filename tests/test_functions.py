"""Column rules on small rows built here, including odd values."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from offerlake.functions import prices, text, urls


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_prices_keeps_every_ascii_digit(spark):
    got = one_col(
        spark,
        ["$12.990", "12990.0", "-5", "2 x $1.000", "Sin Stock", "", None, "１２３", "$ 12.990 c/u", "0" * 5 + "7"],
        text.parse_price,
    )
    assert got == [
        Decimal(12990),
        Decimal(129900),
        Decimal(5),
        Decimal(21000),
        Decimal(0),
        Decimal(0),
        None,
        Decimal(0),
        Decimal(12990),
        Decimal(7),
    ]


def test_parse_prices_caps_oversized_digit_strings(spark):
    got = one_col(spark, ["9" * 50, "1" + "0" * 40], text.parse_price)
    assert got == [Decimal("9" * 38), Decimal("9" * 38)]


def test_clean_text_strips_unicode_space_then_clips(spark):
    long = "a" * 300
    got = one_col(spark, ["  \t Acme 　", " \n\t ", "", None, long, " " + "b" * 255 + " x"], text.clean_text)
    assert got == ["Acme", None, None, None, "a" * 255, "b" * 255]


def test_clean_text_keeps_inner_space_case_and_accents(spark):
    got = one_col(spark, ["  Lab  Dos\tTres ", "Ñandú"], text.clean_text)
    assert got == ["Lab  Dos\tTres", "Ñandú"]


def test_clean_name_turns_commas_into_periods(spark):
    assert one_col(spark, [" Gel 2,5% ", ",", "   "], text.clean_name) == ["Gel 2.5%", ".", None]


def test_clip_url_keeps_spaces_and_clips(spark):
    got = one_col(spark, [" /gel ", "", None, "u" * 300], text.clip_url)
    assert got == [" /gel ", None, None, "u" * 255]


def test_first_non_empty(spark):
    df = spark.createDataFrame([(None, "", "x"), ("", " ", "y"), ("0", "a", "b"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(text.first_non_empty("a", "b", "c")).collect()]
    assert got == ["x", " ", "0", None]
    assert one_col(spark, ["", " ", None, "0"], text.first_non_empty) == [None, " ", None, "0"]


def test_parse_timestamp_text_is_lenient_about_zeros_only(spark):
    fallback = datetime(2024, 7, 1, 9, 0, 0, 500000)
    df = spark.createDataFrame(
        [("2024-7-1 1:2:3", fallback), ("2024-07-01T10:00:00", fallback), ("2024-02-30 00:00:00", fallback)],
        "v string, f timestamp_ntz",
    )
    got = [r[0] for r in df.select(text.parse_timestamp_text(F.col("v"), F.col("f"))).collect()]
    assert got == [datetime(2024, 7, 1, 1, 2, 3), datetime(2024, 7, 1, 9, 0, 0), datetime(2024, 7, 1, 9, 0, 0)]


def test_normalize_timestamp_accepts_text_and_timestamps(spark):
    fallback = datetime(2024, 7, 1, 9, 0, 0, 500000)
    rows = [("2024-7-1 1:2:3", fallback), ("2024-07-01T10:00:00", fallback), ("2024-02-30 1:2:3", fallback), (None, fallback)]
    df = spark.createDataFrame(rows, "v string, f timestamp_ntz")
    got = [tuple(r) for r in df.select(text.normalize_timestamp("v", "f"), text.normalize_timestamp("v"), text.normalize_timestamp("f")).collect()]
    parsed, whole = datetime(2024, 7, 1, 1, 2, 3), datetime(2024, 7, 1, 9)
    assert got == [(parsed, parsed, whole)] + [(whole, None, whole)] * 3


def test_whole_second_truncates_without_zone_shift(spark):
    got = one_col(spark, [datetime(2024, 7, 1, 23, 59, 59, 999999)], text.whole_second, "timestamp_ntz")
    assert got == [datetime(2024, 7, 1, 23, 59, 59)]


def test_sku_from_suffix(spark):
    got = one_col(spark, ["/gel-701.html", "/gel-701.html?x=1", "No URL", "/gel-701.HTML", "/a-b-12.html", None], urls.sku_from_suffix)
    assert got == ["701", "No SKU", "No SKU", "No SKU", "12", "No SKU"]


def test_sku_from_slug(spark):
    got = one_col(spark, ["/gel-701/p", "/gel/p", "https://x.example/a-b-９/p", "p", "/701/p"], urls.sku_from_slug)
    assert got == ["701", "No SKU", "No SKU", "No SKU", "701"]


def test_sku_from_query_takes_first_non_blank_decoded_value(spark):
    got = one_col(
        spark,
        ["/p?default_sku=&default_sku=9#f", "/p", "/p?a=1;default_sku=a%20b+c", "/p?default%5Fsku=5", "/p?x=1#default_sku=3"],
        urls.sku_from_query,
    )
    assert got == ["9", "", "a b c", "5", ""]


def test_strip_url_query_keeps_fragment(spark):
    got = one_col(spark, ["/p?default_sku=9#f", "/p", "/p?a#b?c", "/p#x?y"], urls.strip_url_query)
    assert got == ["/p#f", "/p", "/p#b?c", "/p#x?y"]


def test_url_from_image(spark):
    df = spark.createDataFrame(
        [("https://img.example.com/701-gel-frio.jpg?w=90",), ("https://i.example/701-gel.png",), ("https://i.example/701.jpg",), (None,)],
        "link string",
    )
    url, reason = urls.url_from_image(F.col("link"), F.lit("https://shop.example"))
    got = [(r[0], r[1]) for r in df.select(url, reason).collect()]
    assert got == [
        ("https://shop.example/gel-frio/701.html", None),
        ("https://shop.example/gel.png/701.html", None),
        (None, "no_dash"),
        (None, "no_image"),
    ]


def _pairs(spark, rows):
    schema = ", ".join(f"{n}_on boolean, {n} string" for n in ("b", "s2", "s", "o"))
    return spark.createDataFrame(rows, schema)


def test_resolve_tiered_prices_branches(spark):
    rows = [
        (False, None, False, None, True, "90", True, "100"),
        (False, None, False, None, True, "90", False, None),
        (False, None, False, None, False, None, True, "100"),
        (True, "80", False, None, True, "80", True, "100"),
        (True, "0", False, None, True, "0", True, "100"),
        (True, "$8.990", True, "$9.990", True, "$8.990", True, "$12.990"),
    ]
    df = _pairs(spark, rows)
    price, sale, benef = prices.resolve_tiered_prices(
        (F.col("b_on"), F.col("b")), (F.col("s2_on"), F.col("s2")), (F.col("s_on"), F.col("s")), (F.col("o_on"), F.col("o"))
    )
    got = [tuple(r) for r in df.select(price, sale, benef).collect()]
    assert got == [
        ("100", "90", "0"),
        ("0", "90", "0"),
        ("0", "0", "0"),
        ("100", "0", "80"),
        ("0", "0", "0"),
        ("$12.990", "$9.990", "$8.990"),
    ]


def test_resolve_span_prices_by_count(spark):
    df = spark.createDataFrame([(0, None, None), (1, "a", None), (2, "a", "b"), (3, "a", "b")], "n int, f string, s string")
    price, sale = prices.resolve_span_prices(F.col("n"), F.col("f"), F.col("s"))
    got = [tuple(r) for r in df.select(price, sale).collect()]
    assert got == [("No price", "No sale price"), ("a", "No sale price"), ("a", "b"), ("No price", "No sale price")]


def test_resolve_pair_prices_needs_both(spark):
    df = spark.createDataFrame([(True, "1", True, ""), (False, None, True, "2"), (True, "1", False, None)], "c_on boolean, c string, k_on boolean, k string")
    price, sale = prices.resolve_pair_prices((F.col("c_on"), F.col("c")), (F.col("k_on"), F.col("k")))
    got = [tuple(r) for r in df.select(price, sale).collect()]
    assert got == [("1", ""), ("No price", "No sale price"), ("No price", "No sale price")]


def test_fill_out_of_stock_price(spark):
    df = spark.createDataFrame(
        [("0", "0", "701", True, "10"), ("0", "0", "702", False, None), ("5", "0", "703", True, "10")],
        "p string, s string, code string, o_on boolean, o string",
    )
    price, sale, code = prices.fill_out_of_stock_price(F.col("p"), F.col("s"), F.col("code"), (F.col("o_on"), F.col("o")))
    got = [tuple(r) for r in df.select(price, sale, code).collect()]
    assert got == [("10", "0", "No SKU"), ("0", "0", "No SKU"), ("5", "0", "703")]
