"""Bursts of interest, misspelt tags and ranked vertices against brute force."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import groupby, product

import numpy as np
import pytest

from duowiki.operators import graph, matching, views
from duowiki.plans import queries as q
from tests.conftest import data_dir
from tests.test_title_matching import loose


def best_bursts(own, totals):
    """(first, last, views) of the runs of the best of all sets of days."""
    share = sum(own) / sum(totals)
    gains = [v * math.log(2) - total * math.log(1 + share) for v, total in zip(own, totals)]
    best = (0.0, 0, [])
    for chosen in product([0, 1], repeat=len(own)):
        runs = [[at for at, _ in run] for on, run in groupby(enumerate(chosen), lambda pair: pair[1]) if on]
        cost = len(runs) * math.log(len(own)) - sum(gains[at] for run in runs for at in run)
        best = min(best, (round(cost, 9), sum(chosen), [(run[0], run[-1]) for run in runs]))
    return [(first, last, sum(own[first:last + 1])) for first, last in best[2]]


def test_bursts_are_the_best_sets_of_days(spark):
    draw, start, days = random.Random(2), date(2031, 3, 1), 9
    series = {(lang, i): [draw.choice([0, 0, 1, 2, 3, 20]) for _ in range(days)] for lang in (0, 1) for i in range(25)}
    for lang in (0, 1):
        series[lang, 0][0] = series[lang, 0][-1] = 1  # so that all days are known
    rows = [(lang, i, f"t{i}", start + timedelta(at), v) for (lang, i), own in series.items() for at, v in enumerate(own) if v]
    found = {}
    trend = spark.createDataFrame(rows + [(0, 99, "undated", None, 5)], "language int, id long, title string, day date, view_count long")
    for r in views.interest_bursts(trend).collect():
        found.setdefault((r.language, r.id), []).append(((r.first_day - start).days, (r.last_day - start).days, r.view_count))
    totals = {lang: [sum(own[at] for (other, _), own in series.items() if other == lang) for at in range(days)] for lang in (0, 1)}
    wanted = {key: best_bursts(own, totals[key[0]]) for key, own in series.items() if any(own)}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in wanted.items() if v} != {}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_tags(spark):
    """Made-up titles and tags with up to three errors."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcé", k=draw.randint(1, 12))) for _ in range(150)]
    pages = [(i, i % 2, i % 3 // 2, w.title(), "x") for i, w in enumerate(words)]
    tags = [(0, "s", "##"), (1, "s", "#a b"), (2, "s", "")]
    for i in range(3, 250):
        letters = list(draw.choice(words))
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "c", "É", "_"])
        tags.append((i, "s", "#" + "".join(letters)))
    page_table = spark.createDataFrame(pages, "id long, language int, type int, title string, translation string")
    tag_table = spark.createDataFrame(tags + tags[5:6], "id long, source string, name string").distinct()
    links = matching.link_hashtags(tag_table, page_table)
    linked = {r.hashtag_id for r in links.collect()}
    form = lambda text: "".join(c for c in loose(text) if c.isalnum())
    wanted = {}
    for tag, _, name in tags:
        own = form(name)
        near = [(distance(own, form(p[3])), p[1], p[2], p[0]) for p in pages]
        near = [n for n in near if n[0] <= min(2, len(own) / 4)]
        if own and tag not in linked and near:
            wanted[tag] = min(near)
    found = {r.hashtag_id: (r.distance, r.language, pages[r.wiki_page_id][2], r.wiki_page_id)
             for r in matching.suggest_hashtag_links(tag_table, links, page_table).collect()}
    assert found == wanted and {n[0] for n in wanted.values()} == {0, 1, 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_solve_the_equations(spark, scale):
    vertices = [r.vertex_id for r in q.keyword_graph_vertices(spark, data_dir(scale)).collect()]
    place = {v: i for i, v in enumerate(vertices)}
    links = np.zeros((len(vertices),) * 2)
    for r in q.keyword_graph_edges(spark, data_dir(scale)).collect():
        links[place[r.src], place[r.dst]] = links[place[r.dst], place[r.src]] = 1
    keyword = np.array([v.startswith("k:") for v in vertices]) * 1.0
    solved = np.linalg.solve(np.eye(len(vertices)) - 0.85 * links / links.sum(0), 0.15 * keyword / keyword.sum())
    found = {r.vertex_id: r.score for r in q.rank_pages_from_keywords(spark, data_dir(scale)).collect()}
    assert found.keys() == place.keys() and all(abs(found[v] / solved[i] - 1) < 1e-3 for v, i in place.items())


def test_ranks_without_keywords(spark):
    vertices = graph._conform(spark.createDataFrame([("p:1", "Page", "T")], "vertex_id string, label string, en_title string"), graph.VERTEX_COLUMNS)
    edges = spark.createDataFrame([], "src string, dst string, type string, score int")
    assert [tuple(r) for r in graph.rank_vertices(vertices, edges).collect()] == [("p:1", "Page", "T", 0.0)]
