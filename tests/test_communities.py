"""Topics against planted groups and against modularity counted in Python."""

from __future__ import annotations

import random
from collections import Counter

from duowiki.operators.communities import communities, topic_communities
from duowiki.plans.corpus import Corpus
from tests.conftest import data_dir

LINKS = "page long, category long, weight int"


def modularity(links, of):
    total, inside, degree = 0, 0, Counter()
    for a, b, w in links:
        total += w
        inside += w * (of[a] == of[b])
        degree[of[a]] += w
        degree[of[b]] += w
    return inside / total - sum(d * d for d in degree.values()) / (2 * total) ** 2


def found(spark, links):
    return {r.node: r.community for r in communities(spark.createDataFrame(links, LINKS)).collect()}


def test_planted_groups(spark):
    """Five groups of 6 categories and 60 pages; one link in ten leads elsewhere."""
    draw, links = random.Random(8), []
    for page in range(300):
        for _ in range(4):
            group = page % 5 if draw.random() < 0.9 else draw.randrange(5)
            links.append((page, 1000 + group + 5 * draw.randrange(6), 1))
    of = found(spark, links)
    planted = {n: n % 5 for edge in links for n in edge[:2]}
    assert of.keys() == planted.keys()
    assert modularity(links, of) > 0.95 * modularity(links, planted)
    together = Counter((planted[n], c) for n, c in of.items())
    assert sum(max(n for (g, _), n in together.items() if g == group) for group in range(5)) > 0.85 * len(planted)
    draw.shuffle(links)
    assert found(spark, links) == of


def test_separate_parts_and_stars(spark):
    star = [(page, 100, 1) for page in range(30)]
    assert set(found(spark, star + [(50, 101, 1)]).items()) == {*((n, 100) for n in (*range(30), 100)), (50, 101), (101, 101)}
    assert communities(spark.createDataFrame([], LINKS)).collect() == []


def test_topics_of_both_editions(spark):
    c = Corpus(spark, data_dir("sf0.01"))
    rows = topic_communities(c.pages, c.found, c.memberships).collect()
    topic = {(r.language, r.id): (r.topic_language, r.topic_id) for r in rows}
    linked = {(r.language, i) for r in c.memberships.join(c.pages.select("language", c.pages.id.alias("category_id")).distinct(),
                                                          ["language", "category_id"], "left_semi").collect() for i in (r.page_id, r.category_id)}
    pages = {(r.language, r.id) for r in c.pages.collect()}
    assert len(rows) == len(topic) and linked & pages <= topic.keys() <= pages
    for r in c.found.filter("language = 1").collect():
        assert topic.get((1, r.id)) == topic.get((0, r.translation_id))
    assert all(topic[t] == t for t in set(topic.values()))
    assert 1 < len(set(topic.values())) < len(topic) / 5
