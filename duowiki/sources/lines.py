"""Readers of the line-oriented inputs: tag lists, keyword files, excluded
ids, trending-page lists, hourly view logs and stored page-text responses.

Each reader takes a DataFrame of raw lines (as loaded from Parquet, or from
text files with ``lines_from_text``) and returns typed rows.  Malformed lines
are skipped; readers that skip return ``(rows, skipped)`` where ``skipped``
is a one-row DataFrame of counts, so the caller can report them without a
second pass over the data in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duowiki.functions import (
    leading_int,
    percent_decode,
    remove_first_ci,
    split_fields,
    split_keep_inner,
    strict_bigint,
)

EN, ZH = 0, 1
MIN_VIEWS = 100

# Lines are numbered in blocks of this many line numbers; a block is the
# largest group one task numbers on its own.
POSITION_BLOCK = 1 << 20


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files with the name of the file each came from.
    Columns: file_name, line."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def positions(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its ``group`` by ``order``.

    Rows are numbered inside blocks of ``POSITION_BLOCK`` consecutive order
    values, and each block is shifted by the row count of the blocks before
    it.  Only the table of block counts (one row per block) is ranked as a
    whole, so no task ever holds more than one block, however long a group
    is; adaptive execution broadcasts that table when it is small.
    """
    block = F.floor(F.col(order) / F.lit(POSITION_BLOCK)).cast("bigint")
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        group, "_block",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_block")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    return (blocked.withColumn("_inner", inner)
            .join(offsets, [group, "_block"])
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_inner"))
                        .cast("bigint"))
            .drop("_block", "_inner", "_offset"))


def _skipped(df: DataFrame, valid) -> DataFrame:
    return df.agg(F.count_if(~valid).cast("bigint").alias("skipped"))


def read_hashtags(hashtag_line: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One tag per non-blank line: its first whitespace-separated token, kept
    as written, numbered 1, 2, ... per source in line order.
    Columns: source, id, name."""
    tagged = hashtag_line.select("source", "line_no",
                                 F.regexp_extract("line", r"^\s*(\S+)", 1).alias("name"))
    valid = F.col("name") != ""
    kept = positions(tagged.filter(valid), "source", "line_no", "id")
    return kept.select("source", "id", "name"), _skipped(tagged, valid)


def read_keywords(keyword_line: DataFrame, column: int = 2) -> tuple[DataFrame, DataFrame]:
    """The ``column``-th (1-based) comma-separated field of each line, exactly
    as written; lines with fewer fields are skipped.
    Columns: line_no, language, keyword."""
    fields = keyword_line.select("line_no", "language",
                                 split_keep_inner(F.col("line"), ",").alias("f"))
    valid = F.size("f") >= column
    rows = fields.filter(valid).select("line_no", "language",
                                       F.get("f", column - 1).alias("keyword"))
    return rows, _skipped(fields, valid)


def read_excluded_ids(excluded_line: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct integers, one per line; other lines are skipped.
    Columns: id."""
    parsed = excluded_line.select(strict_bigint(F.col("line")).alias("id"))
    valid = F.col("id").isNotNull()
    return parsed.filter(valid).distinct(), _skipped(parsed, valid)


def read_hot_pages(hot_page_line: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trending-page lines ``id|title|dates`` with a numeric first field and
    at least two fields.  Columns: line_no, page_id, line."""
    fields = hot_page_line.select("line_no", "line",
                                  split_keep_inner(F.col("line"), "|").alias("f"))
    page_id = strict_bigint(F.get("f", 0))
    parsed = fields.select("line_no", page_id.alias("page_id"), "line",
                           (F.size("f") >= 2).alias("enough"))
    valid = F.col("enough") & F.col("page_id").isNotNull()
    return (parsed.filter(valid).select("line_no", "page_id", "line"),
            _skipped(parsed, valid))


def _log_language(file_name):
    return (F.when(file_name.startswith("en-"), F.lit(EN))
            .when(file_name.startswith("zh-"), F.lit(ZH)))


def _parsed_view_lines(view_line: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"))
    decoded = percent_decode(F.get(f, 1))
    return view_line.select(
        "*", _log_language(F.col("file_name")).alias("language"),
        F.size(f).alias("n_fields"), decoded.alias("decoded"),
        F.get(f, 2).alias("raw_views"))


def read_page_views(view_line: DataFrame, min_views: int = MIN_VIEWS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``project title views bytes`` log lines of ``en-*`` (language 0)
    and ``zh-*`` (language 1) files.

    The title is percent-decoded (lines that do not decode to valid UTF-8 are
    dropped) and loses its first ``:category:`` in any letter case.  Views are
    the leading digits of field 3 (0 if none); lines under ``min_views`` are
    dropped.  ``keep`` names input columns to carry along.
    Columns: language, title, views (+ keep).
    """
    fields = split_fields(F.col("line"))
    # Most lines are under the threshold, so it comes before any decoding.
    counted = (view_line.select(_log_language(F.col("file_name")).cast("int").alias("language"),
                                F.get(fields, 1).alias("encoded"),
                                leading_int(F.get(fields, 2)).alias("views"), *keep)
               .filter(F.col("language").isNotNull() & F.col("encoded").isNotNull()
                       & (F.col("views") >= min_views)))
    return (counted.withColumn("decoded", percent_decode(F.col("encoded")))
            .filter(F.is_valid_utf8("decoded"))
            .select("language", remove_first_ci(F.col("decoded"), ":category:").alias("title"),
                    "views", *keep))


def quarantine_view_lines(view_line: DataFrame) -> DataFrame:
    """Malformed lines of ``en-*`` and ``zh-*`` logs with the first reason
    that applies: 'short' (under two fields), 'bad_title' (the title is not
    valid UTF-8 once decoded) or 'bad_views' (field 3 missing or not all
    digits).  Columns: file_name, line, reason."""
    p = _parsed_view_lines(view_line)
    reason = (F.when(F.col("n_fields") < 2, F.lit("short"))
              .when(~F.is_valid_utf8(F.col("decoded")), F.lit("bad_title"))
              .when(F.col("raw_views").isNull() | ~F.col("raw_views").rlike(r"^[0-9]+$"),
                    F.lit("bad_views")))
    return (p.filter(F.col("language").isNotNull())
            .select("file_name", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Shape of a stored page-text API response: query.pages maps the page id (as
# a decimal string) to an entry whose revisions hold the text under '*'.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("query", T.StructType([
        T.StructField("pages", T.MapType(T.StringType(), T.StructType([
            T.StructField("revisions", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        ]))),
    ])),
])


def extract_page_content(content_response: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One text row per (language, page_id) from stored API responses.

    For each entry of ``query.pages`` with a non-empty revisions list, the
    text under '*' of the first revision; entries without revisions give
    nothing.  When several responses hold a page, the one with the largest
    ``request_no`` wins; when one response lists a page twice, its later
    entry wins.  Null and invalid bodies are skipped and counted.
    Columns: language, page_id, content.
    """
    parsed = content_response.select(
        "request_no", "language",
        # As the only element of an array, a body with anything after it is invalid too.
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(RESPONSE_SCHEMA),
                    {"allowSingleQuotes": "false"}).alias("responses"))
    parsed = parsed.withColumn("r", F.get("responses", 0))
    valid = F.coalesce((F.size("responses") == 1) & F.col("r").isNotNull(), F.lit(False))
    entries = (parsed.filter(valid)
               .select("request_no", "language",
                       F.posexplode("r.query.pages").alias("pos", "key", "entry"))
               .filter(F.size("entry.revisions") > 0)
               .select("request_no", "pos", "language",
                       F.col("key").try_cast("bigint").alias("page_id"),
                       F.get("entry.revisions", 0).getItem("*").alias("content"))
               .filter(F.col("page_id").isNotNull()))
    latest = (entries.groupBy("language", "page_id")
              .agg(F.max_by("content", F.struct("request_no", "pos")).alias("content")))
    return latest, _skipped(parsed, valid)
