"""Stored page and API captures with their request context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schemas import PAYLOADS


def read_payloads(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read captures under the fixed schema, as delivered (copies included).

    ``format`` is ``parquet`` or ``json`` (one JSON object per line).
    """
    reader = spark.read.schema(PAYLOADS)
    if format == "parquet":
        return reader.parquet(path)
    if format == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported payload format {format!r}")


def distinct_captures(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``: a redelivered capture is an exact copy.

    Copies are rare, so only they are shuffled: the repeated ids are found
    from the id column alone, rows with a single delivery pass through
    untouched, and only the repeated rows are deduplicated.  Page bodies of
    single deliveries never cross the network.
    """
    repeated = (
        payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("payload_id")
    )
    single = payloads.join(repeated, "payload_id", "left_anti")
    copies = payloads.join(repeated, "payload_id", "left_semi").dropDuplicates(["payload_id"])
    return single.unionByName(copies)


def scan_payloads(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Captures under the fixed schema, one row per capture, bodies untouched."""
    return distinct_captures(read_payloads(spark, path, format))


def _plain_path(uri):
    """The decoded path of a file URI, without scheme and host."""
    path = F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_loose_bodies(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Captures saved as loose HTML or JSON files under ``folder``, one file per capture.

    ``manifest`` holds the request context of each file: a ``file`` column with
    the file's path below ``folder`` (``day1/a b.html``) and the other payload
    columns except ``body``.  Each file is read whole, byte for byte.

    Nothing is left out: a manifest row without its file has a NULL body, and a
    file without a manifest row has only its body and, as ``url``, its path.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    start = len(root.rstrip("/")) + 2
    bodies = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True).select(
        F.substring(_plain_path(F.input_file_name()), start, 2**31 - 1).alias("_path"), F.col("value").alias("body")
    )
    joined = manifest.drop("body").join(bodies, F.col("file") == F.col("_path"), "full")
    joined = joined.withColumn("url", F.when(F.col("file").isNull(), F.col("_path")).otherwise(F.col("url")))
    context = [c for c in PAYLOADS.fieldNames() if c != "body"]
    return joined.select(*[F.col(c).cast(PAYLOADS[c].dataType) for c in context], "body")
