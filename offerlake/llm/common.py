"""Word rules and table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources.tables import table_path

#: White space is the six ASCII characters; everything else belongs to words.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(text_or_empty(text), SPACE_CLASS + "+"), "")


def squeezed(text: Column) -> Column:
    """The text without any white space."""
    return F.regexp_replace(text_or_empty(text), SPACE_CLASS + "+", "")
