"""Compare a Spark result with the rows of a DuckDB statement over the same
input tables.  Lists become '|'-joined text and records ':'-joined text, so
the statements can state list-valued results as plain strings."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

INPUTS = ("wiki_page", "langlink", "category_link", "page_redirect", "root_category",
          "hidden_marker", "excluded_line", "content_response", "view_line", "hashtag_line",
          "keyword_line", "hot_page_line")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUTS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _flat(value):
    if isinstance(value, Row):
        return ":".join("" if v is None else str(v) for v in value)
    if isinstance(value, dict):
        return ":".join("" if v is None else str(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return "|".join(_flat(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_flat(v) for v in r) for r in rows)


def compare(spark_df, con, statement: str) -> tuple[Counter, Counter]:
    """(rows only Spark returns, rows only the statement returns)."""
    cols = spark_df.columns
    mine = normalise(spark_df.select(*cols).collect())
    rel = con.sql(statement)
    theirs = normalise(rel.select(*[f'"{c}"' for c in cols]).fetchall())
    return mine - theirs, theirs - mine
