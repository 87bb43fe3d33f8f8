"""Whole jobs: what they save, and that re-runs leave their tables alone."""

from __future__ import annotations

import csv
import glob
import io
import os

import pytest

from duowiki.plans import jobs
from duowiki.session import fresh_dir
from tests.golden import write_golden


@pytest.fixture(scope="module")
def wiki(spark, scratch):
    return write_golden(spark, os.path.join(scratch, "golden-jobs"))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_quoting(spark):
    path = fresh_dir(spark, "jobs-quote")
    from duowiki.sources.sinks import write_divergence_csv
    df = spark.createDataFrame([(1, 'a,"b"\nc')], "id bigint, title string")
    write_divergence_csv(df.coalesce(1), path, ["id", "title"])
    part = glob.glob(os.path.join(path.replace("file:", ""), "part-*.csv"))[0]
    rows = list(csv.reader(open(part, encoding="utf-8", newline="")))
    assert rows == [["id", "title"], ["1", 'a,"b"\nc']]


def test_quarantine_job_writes_lines_by_reason(spark, wiki, scratch):
    path = fresh_dir(spark, "jobs-quarantine")
    rows, report = jobs.quarantine_view_lines(spark, wiki, path)
    assert report == {"lines_per_reason": {"short": 1}}
    assert [tuple(r) for r in rows.collect()] == [("en-20120101-000000", "broken", "short")]
    clean = write_golden(spark, os.path.join(scratch, "golden-clean"))
    logs = spark.read.parquet(os.path.join(clean, "view_line.parquet")).filter("line != 'broken'")
    logs.write.mode("overwrite").parquet(os.path.join(clean, "view_line.parquet") + ".tmp")
    spark.read.parquet(os.path.join(clean, "view_line.parquet") + ".tmp").write.mode(
        "overwrite").parquet(os.path.join(clean, "view_line.parquet"))
    rows, report = jobs.quarantine_view_lines(spark, clean, fresh_dir(spark, "jobs-quarantine"))
    assert rows.count() == 0 and report == {"lines_per_reason": {}}
