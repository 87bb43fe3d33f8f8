"""Writers of the file outputs: the category comparison CSV, and the
trending-page list and report as lines of text.

Both are written by many tasks in parallel, one part file per task; the
part files are numbered in row order, so reading them in name order gives
the rows in order.  Nothing is funnelled through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_divergence_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write the comparison rows as CSV with a header naming ``columns``.
    Fields holding a comma, quote or line break are quoted, with quotes
    doubled; spaces at the ends of a field stay."""
    (df.select(*columns).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_lines(df: DataFrame, line: str, order: str, path: str) -> None:
    """Write column ``line`` as UTF-8 text, one line per row, in the order of
    column ``order`` across the part files; nothing follows the last line."""
    df.orderBy(order).select(line).write.mode("errorifexists").option("encoding", "UTF-8").text(path)
