"""Declared schemas of the raw inputs and a validating reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

L = T.LongType()
I = T.IntegerType()
S = T.StringType()

# Declared column types of every raw input, by table name.
SCHEMAS: dict[str, T.StructType] = {
    "wiki_page": T.StructType([
        T.StructField("language", I), T.StructField("page_id", L),
        T.StructField("page_namespace", I), T.StructField("page_title", S)]),
    "langlink": T.StructType([
        T.StructField("ll_from", L), T.StructField("ll_lang", S), T.StructField("ll_title", S)]),
    "category_link": T.StructType([
        T.StructField("language", I), T.StructField("cl_from", L),
        T.StructField("cl_to", S), T.StructField("cl_type", S)]),
    "page_redirect": T.StructType([
        T.StructField("language", I), T.StructField("rd_from", L),
        T.StructField("rd_namespace", I), T.StructField("rd_title", S)]),
    "root_category": T.StructType([T.StructField("language", I), T.StructField("id", L)]),
    "hidden_marker": T.StructType([T.StructField("language", I), T.StructField("title", S)]),
    "excluded_line": T.StructType([T.StructField("line_no", L), T.StructField("line", S)]),
    "content_response": T.StructType([
        T.StructField("request_no", L), T.StructField("language", I), T.StructField("body", S)]),
    "view_line": T.StructType([
        T.StructField("file_name", S), T.StructField("file_modified", T.TimestampType()),
        T.StructField("line", S)]),
    "hashtag_line": T.StructType([
        T.StructField("line_no", L), T.StructField("source", S), T.StructField("line", S)]),
    "keyword_line": T.StructType([
        T.StructField("line_no", L), T.StructField("language", I), T.StructField("line", S)]),
    "hot_page_line": T.StructType([T.StructField("line_no", L), T.StructField("line", S)]),
}

# The four dump tables of one wiki edition.
DUMP_TABLES = ("wiki_page", "langlink", "category_link", "page_redirect")


class MissingInputError(ValueError):
    """An input table or one of its declared columns is absent."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one input with its declared schema.

    Raises ``MissingInputError`` naming the input when the table is absent,
    or naming the column when a declared column is missing or has a type that
    does not convert.  Only the file footers are read here.
    """
    schema = SCHEMAS[name]
    path = table_path(location, name)
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"missing input table {name!r} at {path}") from exc
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise MissingInputError(f"input table {name!r} lacks column {field.name!r}")
        if present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Inputs:
    """Lazy access to the raw inputs below one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.location, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def read_source_tables(spark: SparkSession, location: str,
                       tables: tuple[str, ...] = DUMP_TABLES) -> DataFrame:
    """Validate the dump tables and count rows per language and input.

    ``langlink`` holds English links only, so its rows count for language 0.
    Every input is checked before any counting starts, so a missing input
    fails the job before work is done.
    """
    frames = {name: read_input(spark, location, name) for name in tables}
    parts = []
    for name, df in frames.items():
        lang = F.col("language") if "language" in df.columns else F.lit(0)
        parts.append(
            df.select(lang.cast("int").alias("language"))
            .groupBy("language").count()
            .select("language", F.lit(name).alias("table_name"),
                    F.col("count").cast("bigint").alias("row_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
