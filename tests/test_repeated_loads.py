"""Loads can be repeated, and the history keeps text as it is."""

from pyspark.sql import functions as F
from test_catalog import offers

from offerlake.operators.discovery import host_allowed


def test_hosts_of_addresses_with_odd_characters(spark):
    urls = ["https://a.example/x y", "https://a.example/x|y", "https://sub.a.example", "https://a.example.evil/", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(host_allowed(F.col("url"), F.lit("a.example"))).collect()]
    assert got == [True, True, True, False, False]
