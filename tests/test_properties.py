"""Checks against brute-force versions computed in plain Python on the
collected rows of the small test tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque

import pytest

from duowiki.operators import hierarchy, matching
from duowiki.plans import queries as q
from duowiki.plans.corpus import Corpus
from duowiki.sources import lines
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _graph(spark, folder):
    edges = defaultdict(set)
    for r in q.subcategory_edges(spark, folder).collect():
        edges[(r.language, r.category_id)].add(r.subcategory_id)
    return edges


def test_closure_is_breadth_first_distance(spark, folder):
    edges = _graph(spark, folder)
    want = {}
    for (lang, start) in list(edges):
        dist = {}
        queue = deque((child, 1) for child in edges[(lang, start)])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            queue.extend((c, d + 1) for c in edges.get((lang, node), ()))
        for node, d in dist.items():
            want[(lang, start, node)] = d
    got = {(r.language, r.ancestor_id, r.descendant_id): r.distance
           for r in q.category_closure(spark, folder).collect()}
    assert got == want


def test_cycles_are_strong_components(spark, folder):
    edges = _graph(spark, folder)
    reach = defaultdict(set)
    for (lang, start) in list(edges):
        seen, stack = set(), list(edges[(lang, start)])
        while stack:
            node = stack.pop()
            if node not in seen:
                seen.add(node)
                stack.extend(edges.get((lang, node), ()))
        reach[(lang, start)] = seen
    want = {}
    for (lang, node), seen in reach.items():
        if node in seen:
            comp = [m for m in seen if node in reach.get((lang, m), ())]
            want[(lang, node)] = (min(comp), len(comp))
    got = {(r.language, r.category_id): (r.component_id, r.component_size)
           for r in q.category_cycles(spark, folder).collect()}
    assert got == want


def _tokens(text):
    return [t.lower() for t in re.findall(r"[一-鿿]|[^\W_一-鿿]+", text or "")]


def test_partial_title_matching_matches_scan(spark, folder):
    c = Corpus(spark, folder)
    kws = {(r.keyword, r.language) for r in c.keywords.collect()}
    pages = c.searched.collect()
    want = set()
    for kw, lang in kws:
        kt = _tokens(kw)
        if not kt:
            continue
        for p in pages:
            if p.language != lang:
                continue
            tt = _tokens(p.title)
            if any(tt[i:i + len(kt)] == kt for i in range(len(tt) - len(kt) + 1)):
                want.add((kw, lang, p.en_id, p.zh_id))
    got = {(r.keyword, r.language, r.en_id, r.zh_id)
           for r in matching.match_title_partial(c.keywords, c.searched).collect()}
    assert got == want


def test_approx_distinct_titles_within_five_percent(spark, folder):
    rows = lines.read_page_views(Corpus(spark, folder).inputs.view_line, keep=("file_name",)).collect()
    exact = defaultdict(set)
    for r in rows:
        exact[(r.language, r.file_name[3:11])].add(r.title)
    got = {(r.language, r.day.strftime("%Y%m%d")): r.distinct_titles
           for r in q.approx_distinct_viewed_titles(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, titles in exact.items():
        assert abs(got[key] - len(titles)) <= 0.05 * len(titles)


def test_heavy_hitters_bounds(spark, folder):
    views = q.read_page_views(spark, folder).collect()
    per = Counter()
    total = Counter()
    for r in views:
        per[(r.language, r.title)] += r.views
        total[r.language] += r.views
    got = {(r.language, r.title): r.est_views for r in q.approx_top_viewed_titles(spark, folder).collect()}
    for (lang, title), v in per.items():
        share = v / total[lang]
        if share >= 0.001:
            assert (lang, title) in got and abs(got[(lang, title)] - v) <= 0.01 * v
        if share < 0.0005:
            assert (lang, title) not in got


def test_levels_do_not_depend_on_partitioning(spark, folder):
    c = Corpus(spark, folder)
    a = hierarchy.category_levels(c.pages, c.subcategories, c.roots)
    b = hierarchy.category_levels(c.pages.repartition(3), c.subcategories.repartition(5),
                                  c.roots.repartition(2))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_indirect_counts_have_equal_sums(spark, folder):
    sums = defaultdict(lambda: [0, 0])
    for r in q.indirect_categories(spark, folder).collect():
        sums[(r.language, r.page_id)][r.level - 1] += r.repeat_count
    assert all(a == b for a, b in sums.values())


def _brute_components(edge_rows):
    graph = defaultdict(set)
    for lang, a, b in edge_rows:
        graph[(lang, a)].add(b)
    reach = {}
    for (lang, start) in list(graph):
        seen, stack = set(), list(graph[(lang, start)])
        while stack:
            node = stack.pop()
            if node not in seen:
                seen.add(node)
                stack.extend(graph.get((lang, node), ()))
        reach[(lang, start)] = seen
    out = {}
    for (lang, node), seen in reach.items():
        if node in seen:
            comp = [m for m in seen if node in reach.get((lang, m), ())]
            out[(lang, node)] = (min(comp), len(comp))
    return out


def test_cycles_on_made_up_graph(spark):
    edges = []
    ring = list(range(100, 112))
    edges += [(0, a, b) for a, b in zip(ring, ring[1:] + ring[:1])]
    edges += [(0, 5, 6), (0, 6, 5), (0, 6, 100), (0, 111, 7), (0, 7, 8), (0, 8, 7)]
    edges += [(0, 9, 9), (0, 1, 5), (0, 8, 2), (0, 3, 4)]
    edges += [(1, 5, 6), (1, 6, 7), (1, 7, 5), (1, 7, 8), (1, 50, 5), (1, 8, 1)]
    df = spark.createDataFrame(edges, "language int, category_id bigint, subcategory_id bigint")
    got = {(r.language, r.category_id): (r.component_id, r.component_size)
           for r in hierarchy.category_cycles(df).collect()}
    assert got == _brute_components(edges)
