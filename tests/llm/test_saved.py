"""What operators leave in the shared folder."""

import os

from duowiki.llm.exact import exact_duplicates
from duowiki.llm.saved import intermediate_tables, saved
from duowiki.session import shared_dir


def test_intermediate_tables_are_deleted(spark, docs, tmp_path):
    folder = shared_dir(spark).removeprefix("file:")
    kept = saved(docs, "kept")
    before = set(os.listdir(folder))
    with intermediate_tables(spark):
        exact_duplicates(docs).write.parquet(str(tmp_path / "result"))
        assert set(os.listdir(folder)) > before
    assert set(os.listdir(folder)) == before
    assert kept.count() == spark.read.parquet(str(tmp_path / "result")).count() == docs.count()
