"""Input validation and the versioned table store."""

from __future__ import annotations

import os

import pytest

from duowiki.plans import queries as q
from duowiki.sources.dump import parse_sql_dump, DUMP_SCHEMAS
from duowiki.sources.tables import MissingInputError
from tests.conftest import data_dir


def test_missing_table_is_named(spark, scratch):
    target = os.path.join(scratch, "missing-table")
    for table in ("wiki_page", "langlink", "category_link"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).write.mode(
            "overwrite").parquet(os.path.join(target, f"{table}.parquet"))
    with pytest.raises(MissingInputError, match="page_redirect"):
        q.read_source_tables(spark, target)


def test_missing_column_is_named(spark, scratch):
    target = os.path.join(scratch, "missing-column")
    for table in ("wiki_page", "langlink", "category_link", "page_redirect"):
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        if table == "langlink":
            df = df.drop("ll_title")
        df.write.mode("overwrite").parquet(os.path.join(target, f"{table}.parquet"))
    with pytest.raises(MissingInputError, match="ll_title"):
        q.read_source_tables(spark, target)


def test_source_counts(spark):
    rows = {(r.language, r.table_name): r.row_count
            for r in q.read_source_tables(spark, data_dir("sf0.01")).collect()}
    assert (0, "langlink") in rows and (1, "langlink") not in rows
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "wiki_page.parquet"))
    assert rows[(0, "wiki_page")] + rows[(1, "wiki_page")] == raw.count()


def test_dump_parsing_handles_escapes(spark):
    # Made-up dump lines with escaped quotes, backslashes, commas and NULL.
    lines = spark.createDataFrame([
        ("INSERT INTO `page` VALUES (1,0,'It\\'s'),(2,14,'a,b (c)'),(3,0,'back\\\\slash\\nnext');",),
        ("INSERT INTO `other` VALUES (9,9,'x');",), ("-- comment",),
        ("INSERT INTO `page` VALUES (4,NULL,'x'),(5,1,'');",)], "value string")
    rows = sorted(map(tuple, parse_sql_dump(lines, "page", DUMP_SCHEMAS["page"]).collect()))
    assert rows == [(1, 0, "It's"), (2, 14, "a,b (c)"), (3, 0, "back\\slash\nnext"),
                    (4, None, "x"), (5, 1, "")]
