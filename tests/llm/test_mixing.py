"""Source mixing: targets against a plain loop, words taken against targets."""

import pytest

from duowiki.llm import mixing
from tests.llm.conftest import SCHEMA, folder, words


def targets(sizes, weights, share, most):
    """Deal by weight, clamp, deal the excess again."""
    goal, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    free = {s for s in sizes if sizes[s]}
    while free and left > 1e-6:
        total = sum(weights[s] for s in free)
        for s in free:
            goal[s] += left * weights[s] / total
        left = sum(max(0, goal[s] - most * sizes[s]) for s in free)
        for s in list(free):
            if goal[s] >= most * sizes[s]:
                goal[s] = most * sizes[s]
                free.discard(s)
    return goal


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_targets_and_words_taken(spark, scale):
    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet")
    rows = mixing.mix(docs, [5, 2, 1]).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((r.doc_id, len(words(r.text))) for r in docs.collect())
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    goal = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(goal[s])
        assert abs(sum(r.taken for r in own) - goal[s]) <= max(r.size for r in own) / 2 + 1
        assert all(r.taken == r.copies * r.size and r.copies <= 2 for r in own)
    again = mixing.mix(docs.repartition(7), [5, 2, 1]).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_odd_documents(spark, docs, empty):
    assert mixing.mix(empty, [1]).collect() == []
    assert len(mixing.mix(docs, [5, 2, 1]).collect()) == docs.count()
    blank = spark.createDataFrame([(1, None, None, None, 0), (1, " ", None, "a", 1)], SCHEMA)
    assert [(r.size, r.taken) for r in mixing.mix(blank, [1]).collect()] == [(0, 0)] * 2
