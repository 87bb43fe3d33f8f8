"""The vector join against comparing all pairs in double precision."""

import numpy as np
import pytest

from duowiki.llm import vector_join
from tests.llm.conftest import folder
from tests.llm.test_shingle_join import least_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, content string"


def expected(rows, least):
    sound = [r for r in rows if r.embedding and r.label is not None and r.vec_id is not None and None not in r.embedding
             and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    links, counts = [], {r.vec_id: 0 for r in rows}
    for label, width in {(r.label, len(r.embedding)) for r in sound}:
        own = [r for r in sound if (r.label, len(r.embedding)) == (label, width)]
        x = np.array([r.embedding for r in own], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(np.triu(x @ x.T >= least, 1))):
            links.append((own[i].vec_id, own[j].vec_id))
            counts[own[i].vec_id] += 1
            counts[own[j].vec_id] += 1
    component = least_reachable(counts, links)
    return sorted(((d, n, component[d], component[d] == d) for d, n in counts.items()), key=repr)


@pytest.mark.parametrize("block", [2048, 9])  # vectors of eight doubles
def test_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK_BYTES", block * 64)
    monkeypatch.setattr(vector_join, "LEAF_VECTORS", 4)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 8))
    x = centres[draw.integers(0, 12, 400)] + draw.normal(size=(400, 8)) * 0.25
    x[50:90] = x[50]  # copies
    rows = [(int(i), [float(v) for v in row], int(draw.integers(0, 2)), "x") for i, row in enumerate(x.astype(np.float32))]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, vector_join.near_duplicate_vectors(table).collect()), key=repr)
    assert got == expected(table.collect(), 0.93) and sum(r[1] for r in got) > 400


def test_distant_blocks_are_not_shipped(spark, monkeypatch):
    """Vectors around 40 centres: block pairs are few, but hold every link."""
    monkeypatch.setattr(vector_join, "BLOCK_BYTES", 10 * 96)
    draw = np.random.default_rng(1)
    x = np.repeat(draw.normal(size=(40, 12)), 20, 0) + draw.normal(size=(800, 12)) * 0.02
    table = spark.createDataFrame([(i, 1, "x", 12, [float(v) for v in row]) for i, row in enumerate(x)],
                                  "vec_id long, copies long, label string, width long, embedding array<double>")
    axes = vector_join.principal_axes(table, 800)
    blocks = vector_join._blocks(table, axes, 0.37).cache()
    pairs = {tuple(r) for r in vector_join.block_pairs(blocks, 0.93).collect()}
    block_of = {int(i): r.block for r in blocks.collect() for i in np.frombuffer(r.ids, np.int64)}
    x = vector_join.unit(x)
    for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.93))):
        assert tuple(sorted((block_of[i], block_of[j]))) in pairs
    n = len(set(block_of.values()))
    assert len(pairs) < n * (n + 1) / 2 / 4


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_tables(spark, scale):
    table = spark.read.parquet(f"{folder(scale)}/embeddings.parquet")
    got = sorted(map(tuple, vector_join.near_duplicate_vectors(table).collect()), key=repr)
    assert got == expected(table.collect(), 0.93)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1.0, 0.0], [2.0, 0.0], [1e-30, 0.0]]
    rows = [(i, v, 1, None) for i, v in enumerate(odd)] + [(90, [1.0, 0.0], None, None), (91, [1.0, 0.0], 2, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**{i: (0, i) for i in (*range(7), 90, 91)}, 7: (2, 7), 8: (2, 7), 9: (2, 7)}
    assert vector_join.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    lost = vector_join.near_duplicate_vectors(spark.createDataFrame([(None, [1.0], 1, None)], SCHEMA)).collect()
    assert [tuple(r) for r in lost] == [(None, 0, None, True)]
