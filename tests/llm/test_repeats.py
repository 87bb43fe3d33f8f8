"""Removal of repeated passages against counting all strings."""

import random
from collections import Counter

import pytest

from duowiki.llm import repeats
from tests.llm.conftest import SCHEMA, folder


def expected(rows, length):
    texts = {r.doc_id: (r.text or "").encode() for r in rows}
    count = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = []
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def result(docs, length=400):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect())


def patchwork():
    """Made-up texts that share passages of very different lengths."""
    pick = random.Random(8)
    passages = ["".join(pick.choices("abcdé ", k=pick.choice([30, 80, 99, 100, 101, 160, 300]))) for _ in range(25)]
    return ["".join(pick.choice(passages) if pick.random() < 0.6 else "".join(pick.choices("xyz", k=pick.randint(1, 50)))
                    for _ in range(pick.randint(0, 12))) for _ in range(250)] + ["ab" * 300, "q" * 99, "q" * 100, "r" * 101]


@pytest.mark.parametrize("crowd", [16_384, 3])
def test_patchwork(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(repeats, "WINDOW", 700)
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(patchwork())], SCHEMA)
    assert result(docs, 100) == expected(docs.collect(), 100)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents(spark, scale):
    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet").filter("length(text) < 20000 or text is null")
    assert result(docs) == expected(docs.collect(), 400)


def test_odd_documents(spark, docs, empty):
    assert result(docs) == expected(docs.collect(), 400)
    assert result(empty) == []
    lost = repeats.remove_repeats(spark.createDataFrame([(None, "a" * 900, None, None, 1)], SCHEMA)).collect()
    assert [(r.doc_id, r.n_bytes, r.n_removed) for r in lost] == [(None, 900, 0)]
