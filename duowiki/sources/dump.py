"""Reader of MySQL dump files (``INSERT INTO `t` VALUES (...),(...);``).

Dumps of the page, link and redirect tables hold millions of tuples per
line.  The reader keeps the INSERT lines of one table, splits them into
tuples and fields with regular expressions, undoes the string escapes and
converts each field to its declared type; every step is a built-in column
expression, so the parse runs in the executors over all lines in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One parenthesised tuple: quoted strings (with backslash escapes) and bare
# values, no nested parentheses.
TUPLE_PATTERN = r"\(((?:'(?:[^'\\]++|\\.)*+'|[^'()]++)*+)\)"
# One field of a tuple: a quoted string or a bare value.
FIELD_PATTERN = r"'(?:[^'\\]++|\\.)*+'|[^,]++"
# Pieces of a quoted string's body: an escape sequence or a run of plain text.
_PIECES = r"\\.|[^\\]+"

# Backslash escapes of MySQL string literals and what they stand for.
ESCAPES = {"\\0": "\u0000", "\\b": "\b", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\Z": "\u001a"}

# Column layouts of the dump tables this project reads.
DUMP_SCHEMAS = {
    "page": T.StructType([T.StructField("page_id", T.LongType()),
                          T.StructField("page_namespace", T.IntegerType()),
                          T.StructField("page_title", T.StringType())]),
    "langlinks": T.StructType([T.StructField("ll_from", T.LongType()),
                               T.StructField("ll_lang", T.StringType()),
                               T.StructField("ll_title", T.StringType())]),
    "categorylinks": T.StructType([T.StructField("cl_from", T.LongType()),
                                   T.StructField("cl_to", T.StringType()),
                                   T.StructField("cl_sortkey", T.StringType()),
                                   T.StructField("cl_timestamp", T.StringType()),
                                   T.StructField("cl_sortkey_prefix", T.StringType()),
                                   T.StructField("cl_collation", T.StringType()),
                                   T.StructField("cl_type", T.StringType())]),
    "redirect": T.StructType([T.StructField("rd_from", T.LongType()),
                              T.StructField("rd_namespace", T.IntegerType()),
                              T.StructField("rd_title", T.StringType())]),
}


def _unescape(body):
    pieces = F.regexp_extract_all(body, F.lit(_PIECES), 0)
    return F.array_join(F.transform(pieces, _map_piece), "")


def _map_piece(p):
    out = F.when(~p.startswith("\\"), p)
    for code, char in ESCAPES.items():
        out = out.when(p == F.lit(code), F.lit(char))
    return out.otherwise(p.substr(2, 1))


def field_value(raw, data_type: T.DataType):
    """Convert one raw dump field: NULL, a quoted string or a bare number."""
    quoted = raw.startswith("'")
    body = raw.substr(F.lit(2), F.length(raw) - 2)
    text = F.when(raw == "NULL", F.lit(None)).when(quoted, _unescape(body)).otherwise(raw)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def parse_sql_dump(lines: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` from dump ``lines`` (a DataFrame with column
    ``value``).  Fields beyond the schema are ignored."""
    prefix = f"INSERT INTO `{table}` VALUES "
    tuples = (lines.filter(F.col("value").startswith(prefix))
              .select(F.explode(F.regexp_extract_all("value", F.lit(TUPLE_PATTERN), 1)).alias("t")))
    fields = tuples.select(F.regexp_extract_all("t", F.lit(FIELD_PATTERN), 0).alias("f"))
    return fields.select(*[field_value(F.get("f", i), f.dataType).alias(f.name)
                           for i, f in enumerate(schema.fields)])


def read_sql_dump(spark: SparkSession, path: str, table: str,
                  schema: T.StructType | None = None, language: int | None = None) -> DataFrame:
    """Read the dump files at ``path`` into a typed table; with ``language``
    a constant language column is added first."""
    schema = schema or DUMP_SCHEMAS[table]
    rows = parse_sql_dump(spark.read.text(path), table, schema)
    if language is not None:
        rows = rows.select(F.lit(language).alias("language"), *schema.fieldNames())
    return rows
