"""Periodic runs against comparing all words at all distances."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duowiki.llm import periodic
from tests.llm.conftest import SCHEMA, folder, words


def expected_runs(text):
    found = {}
    for period in range(1, len(text) // 4 + 1):
        at = 0
        while at + period < len(text):
            start = at
            while at + period < len(text) and text[at] == text[at + period]:
                at += 1
            if at - start >= 3 * period:
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end, period) for (start, end), period in found.items())


def expected(row):
    text = words(row.text)
    runs = [r for r in expected_runs(text) if r[1] - r[0] >= 6]
    repeated = {at for start, end, period in runs for at in range(start + period, end)}
    return row.doc_id, [(s, e - s, p) for s, e, p in runs], " ".join(w for at, w in enumerate(text) if at not in repeated)


def periodic_text(draw, size):
    """A made-up text of nested and neighbouring repeats."""
    text = []
    while len(text) < size:
        part = [draw.randint(0, draw.choice([1, 2, 9, 99])) for _ in range(draw.randint(1, 30))]
        part *= draw.choice([1, 1, draw.randint(2, 6)])
        text += (part * draw.randint(1, 7))[:draw.randint(1, 200)]
    return text


def test_runs_of_made_up_texts():
    draw = random.Random(5)
    for _ in range(1500):
        text = periodic_text(draw, draw.randint(0, 160))
        assert periodic.find_runs(np.array(text, np.int64)) == expected_runs(text)


def test_long_periods():
    draw = random.Random(6)
    part = [draw.randint(0, 3) for _ in range(1500)]
    text = [9] + part * 5 + part[:700] + [9]
    assert (1, len(text) - 1, 1500) in periodic.find_runs(np.array(text, np.int64))


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_texts(spark, docs, block, monkeypatch):
    monkeypatch.setattr(periodic, "BLOCK_WORDS", block)
    draw = random.Random(7)
    rows = [(i if i % 9 else None, " ".join(map(str, periodic_text(draw, draw.randint(0, 300)))), None, None, 1) for i in range(300)]
    table = docs.union(spark.createDataFrame(rows + rows[:3], SCHEMA)).union(
        spark.read.parquet(f"{folder('odd')}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars"))
    found = periodic.collapse_runs(table.withColumn("runs", F.lit(1)))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.text) for r in found.collect()]
    # Row 33 says the same two words 3000 times, too long for plain comparison.
    assert [r[1:] for r in got if r[0] == 33][0] == ([(0, 6000, 2)], "don't stop")
    wanted = [expected(r) for r in table.collect() if r.doc_id != 33]
    assert sorted((r for r in got if r[0] != 33), key=repr) == sorted(wanted, key=repr)


def test_empty_table(empty):
    assert periodic.collapse_runs(empty).collect() == []
