"""Related articles against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from duowiki.operators import related


def expected(sets, k):
    rows = []
    for a, own in sets.items():
        scored = sorted((-len(own & other) / len(own | other), -len(own & other), b)
                        for b, other in sets.items() if a != b and own & other)
        rows += [(a, rank, b, f"t{b}", -shared, -similarity) for rank, (similarity, shared, b) in enumerate(scored[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("most", [10, 3, 0])
def test_nearest_by_categories(spark, monkeypatch, most):
    """Half of all articles are in category 0, many in no other."""
    monkeypatch.setattr(related, "MOST_SUBSETS_OF", most)
    draw = random.Random(most)
    sets = {i: {0} if i % 4 == 0 else {int(draw.random() ** 2 * 12) for _ in range(draw.randint(1, 7))} for i in range(150)}
    sets[777] = {99}
    articles = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, categories array<long>")
    titles = spark.createDataFrame([(i, f"t{i}") for i in sets], "id long, title string")
    assert sorted(map(tuple, related.related_articles(articles, titles, k=4).collect())) == expected(sets, 4)


def test_no_articles(spark):
    none = spark.createDataFrame([], "id long, categories array<long>")
    assert related.related_articles(none, spark.createDataFrame([], "id long, title string")).collect() == []


def test_large_sets_meet_others_in_rare_categories(spark, monkeypatch):
    """Category 0 holds every article, so none is compared with all of its members."""
    monkeypatch.setattr(related, "MOST_SUBSETS_OF", 2)
    sets = spark.createDataFrame([(i, [0, 1 + i % 2, 10 + i, 50 + i], 4) for i in range(8)] + [(9, [0, 1], 2)],
                                 "set_id long, categories array<long>, size int")
    assert sorted((r.set_id, r.rarest) for r in related._rarest(sets).collect()) == [(i, [10 + i, 50 + i]) for i in range(8)]
