"""Exact duplicates against grouping in plain Python."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from duowiki.llm import exact
from tests.llm.conftest import SCHEMA, folder


def expected(rows):
    groups = {}
    texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in rows]
    for doc_id, text in texts:
        groups.setdefault(text, []).append(doc_id)
    return sorted((d, min(groups[t]), len(groups[t]), d == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for d, t in texts)


def test_odd_documents(docs):
    got = sorted(map(tuple, exact.exact_duplicates(docs.withColumn("source", F.lit(1)).withColumn("digest", F.lit(2))).collect()))
    assert got == expected(docs.collect())


@pytest.mark.parametrize("partitions", [1, 13, 70])
def test_rounds_and_pieces(spark, monkeypatch, partitions):
    monkeypatch.setattr(exact, "PIECE_RECORDS", 3)
    monkeypatch.setattr(exact, "MERGED_RECORDS", 5)
    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet").repartition(partitions)
    assert sorted(map(tuple, exact.exact_duplicates(docs).collect())) == expected(docs.collect())


def test_merged_runs_are_sorted_and_whole():
    draw = np.random.default_rng(3)
    runs = [np.zeros(200, exact.RECORD) for _ in range(5)]
    for run in runs:
        run["key"] = np.sort(draw.integers(0, 90, 200).astype("S40"))
        run["keep_id"], run["with_id"] = draw.integers(0, 10**6, 200), 1
    pieces = sorted(((0, run[i:i + 7]) for run in runs for i in range(0, 200, 7)), key=lambda p: p[1]["key"][0])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exact, "MERGED_RECORDS", 20)
        merged = np.concatenate([records for _, records in exact.merge_pieces(pieces)])
    every = np.concatenate(runs)
    assert merged["key"].tolist() == sorted(set(every["key"].tolist()))
    for r in merged:
        same = every[every["key"] == r["key"]]
        assert (r["keep_id"], r["with_id"]) == (same["keep_id"].min(), len(same))


def test_empty_and_repeated(spark, empty):
    assert exact.exact_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(1, "a", None, None, 1)] * 2 + [(None, "b", None, None, 1)], SCHEMA)
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(twice).collect())
    assert got == [(0, None, 1, True), (1, 1, 2, True), (1, 1, 2, True)]
