"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duowiki.session import fresh_dir

_paths: ContextVar[list[str] | None] = ContextVar("paths", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it
    back, so that later steps neither recompute it nor depend on the executor
    that made it."""
    path = fresh_dir(df.sparkSession, name)
    if (paths := _paths.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that operators save within this block when it ends.

    Results are lazy and read these tables, so write them within the block::

        with intermediate_tables(spark):
            near_duplicates(docs, words=5, percent=80).write.parquet(path)
    """
    token = _paths.set([])
    try:
        yield
    finally:
        paths = _paths.get()
        _paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
