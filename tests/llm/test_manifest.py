"""Manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from duowiki.llm import manifest
from tests.llm.conftest import SCHEMA, folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(digests):
    """The top of a tree and the siblings of each leaf, by (left, right)."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 8] for i in range(0, len(digests), 8)]
        for path, place in zip(paths, at):
            run = runs[place // 8]
            path.append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        at = [place // 8 for place in at]
        digests = [sha(*run) for run in runs]
    return digests[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row)))
    languages = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = [climb([d for *_, d in sorted(trees[lang])]) for lang in languages]
    root, upper = climb([top for top, _ in tops])
    rows = [(doc_id if known else None, digest, top, root, sha(*[left + right for left, right in path + above]))
            for lang, (top, paths), above in zip(languages, tops, upper)
            for (known, doc_id, digest), path in zip(sorted(trees[lang]), paths)]
    return sorted(rows, key=repr)


def proved(docs):
    fields = [F.col(f) for f in FIELDS]
    return manifest.manifest(docs.withColumn("leaf", manifest.record_digest(*fields)))


def results(docs):
    found = proved(docs).select("row.doc_id", "row.leaf", "subroot", "root", manifest.proof(F.col("path")))
    return sorted(map(tuple, found.collect()), key=repr)


def test_odd_documents(docs):
    rows = docs.withColumn("place", F.lit(1)).withColumn("c0", F.lit("x")).withColumn("tree", F.lit(None))
    assert results(rows) == expected(docs.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, scale):
    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet").repartition(7)
    assert results(docs) == expected(docs.collect())


def test_changed_rows_do_not_fold_to_the_root(spark):
    """Made-up rows in trees of 1, 9 and 65 leaves."""
    docs = spark.createDataFrame([(i, f"Text {i}", "a" if i < 1 else "b" if i < 10 else None, "s", i) for i in range(75)], SCHEMA)
    other = manifest.record_digest(F.lit("another row"))
    same, changed = (manifest.folded(d, F.col("path")) == F.col("root") for d in (F.col("row.leaf"), other))
    assert {tuple(r) for r in proved(docs).select(same, changed).collect()} == {(True, False)}


def test_empty_single_and_repeated(spark, empty):
    assert proved(empty).collect() == []
    one = spark.createDataFrame([(1, "a", None, None, 1)], SCHEMA)
    assert results(one) == expected(one.collect())
    twice = one.union(one).union(spark.createDataFrame([(1, "b", None, None, 1), (None, "c", None, None, 1)], SCHEMA))
    assert results(twice) == expected(twice.collect())
