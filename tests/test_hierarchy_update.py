"""Updated hierarchies against new searches from the roots, on many small
made-up graphs at once (each is a language of its own)."""

from __future__ import annotations

import random

import pytest

from duowiki.operators import hierarchy
from duowiki.session import materialise

GRAPHS = 60


@pytest.fixture(scope="module")
def dumps(spark):
    """Pages, roots, and the edges before and after: cycles and loops occur."""
    draw = random.Random(11)
    pages, roots, before, after = [], [], [], []
    for graph in range(GRAPHS):
        n = draw.randint(3, 25)
        pages += [(i, graph, 1, f"c{i}", "x") for i in range(n) if i < 2 or draw.random() < 0.9]
        roots += [(graph, i) for i in range(draw.randint(1, 2))]
        edges = {(draw.randrange(n), draw.randrange(n)) for _ in range(draw.randint(n, 2 * n))}
        gone = {e for e in edges if draw.random() < draw.choice([0, 0.1, 0.4])}
        new = {(draw.randrange(n), draw.randrange(n)) for _ in range(draw.randint(0, 4))}
        before += [(graph, *e) for e in edges]
        after += [(graph, *e) for e in (edges - gone) | new]
    edge = "language int, category_id long, subcategory_id long"
    return (materialise(spark.createDataFrame(pages, "id long, language int, type int, title string, translation string")),
            spark.createDataFrame(roots, "language int, id long"), spark.createDataFrame(before, edge), spark.createDataFrame(after, edge))


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_closure_broadcasts_no_table_in_its_rounds(spark, monkeypatch):
    plans, compute = [], hierarchy.materialise_counted

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return compute(df)

    monkeypatch.setattr(hierarchy, "materialise_counted", noted)
    edges = spark.createDataFrame([(0, 1, 2), (0, 2, 3), (0, 3, 1)], "language int, category_id long, subcategory_id long")
    assert hierarchy.category_closure(edges).count() == 9
    assert plans and all(plan.count("strategy=merge") == 2 for plan in plans)
