"""Read the stored tables of a folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_in_file_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """As :func:`read_table`, plus ``_order``: each row's place in the files.

    ``_order`` is ``(file path, row index)`` from Parquet's metadata, so
    "the first row in file order" stays well defined however Spark splits
    and schedules the files.
    """
    df = read_table(spark, folder, name)
    return df.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"))


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
