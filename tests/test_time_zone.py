"""Results do not depend on the session time zone: stored times have no zone."""

from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import functions as F
from offerlake.functions import text

DST_ZONE = "America/Santiago"


@contextmanager
def session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_whole_seconds_and_parsing_at_a_clock_change(spark):
    # 2024-09-08 00:00 does not exist on Santiago clocks (clocks jump to 01:00).
    skipped = datetime(2024, 9, 8, 0, 30, 7, 500000)
    df = spark.createDataFrame([(skipped, "2024-9-8 0:30:7")], "t timestamp_ntz, s string")
    with session_zone(spark, DST_ZONE):
        got = df.select(
            text.whole_second(F.col("t")), text.parse_timestamp_text(F.col("s"), F.col("t")), text.whole_minute(F.col("t"))
        ).collect()[0]
    assert tuple(got) == (datetime(2024, 9, 8, 0, 30, 7), datetime(2024, 9, 8, 0, 30, 7), datetime(2024, 9, 8, 0, 30))
