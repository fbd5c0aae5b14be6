"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, folder: str, sql: str) -> tuple:
    """``(missing, extra)``: rows DuckDB has that Spark lacks, and the reverse."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    e, g = as_bag(expected), as_bag(got)
    return e - g, g - e
