"""Results on the hand-worked mini wiki (see tests/golden.py)."""

from __future__ import annotations

import os

import pytest

from duowiki.plans import jobs, queries as q
from duowiki.session import fresh_dir
from tests.golden import REPORT_LINE, write_golden


@pytest.fixture(scope="module")
def wiki(spark, scratch):
    return write_golden(spark, os.path.join(scratch, "golden"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_corpus_sizes(spark, wiki):
    assert q.language_links(spark, wiki).count() == 11
    assert q.bilingual_pages(spark, wiki).count() == 20
    assert q.translation_pairs(spark, wiki).count() == 18
    assert q.translated_category_edges(spark, wiki).count() == 8


def test_category_edges(spark, wiki):
    assert rows(q.page_category_edges(spark, wiki), "language", "page_id", "category_id") == sorted(
        [(0, 20, 2), (0, 20, 5), (0, 20, 6), (0, 21, 6), (0, 21, 8), (0, 22, 2),
         (1, 21, 103), (1, 21, 106), (1, 122, 102)])
    assert rows(q.subcategory_edges(spark, wiki), "language", "category_id", "subcategory_id") == sorted(
        [(0, 1, 3), (0, 1, 4), (0, 2, 8), (0, 3, 5), (0, 4, 5), (0, 5, 6), (0, 6, 3),
         (1, 101, 103), (1, 103, 105), (1, 105, 106)])


def test_levels(spark, wiki):
    levelled = {(r.language, r.id): r.level for r in q.category_levels(spark, wiki).collect()}
    expected = {(0, 1): 1, (0, 2): 1, (1, 101): 1, (1, 102): 1, (0, 3): 2, (0, 4): 2,
                (1, 103): 2, (0, 5): 3, (1, 105): 3, (0, 6): 4, (1, 106): 4}
    assert {k: v for k, v in levelled.items() if v is not None} == expected
    assert len(levelled) == 20


def test_ancestors(spark, wiki):
    one = [(1, 3, 3, 5), (1, 4, 3, 5), (1, 3, 4, 6), (101, 103, 3, 105), (101, 103, 4, 106)]
    cols = ("l1_category_id", "l2_category_id", "level", "subcategory_id")
    assert rows(q.category_ancestors(spark, wiki), *cols) == sorted(one)
    assert rows(q.category_ancestors_carry_all(spark, wiki), *cols) == sorted(one + [(1, 4, 4, 6)])


def test_indirect_categories(spark, wiki):
    got = rows(q.indirect_categories(spark, wiki).filter("language = 0"),
               "page_id", "level", "title", "repeat_count")
    assert got == sorted([(20, 1, "Life", 3), (20, 2, "Organisms", 2), (20, 2, "Ecology", 1),
                          (21, 1, "Life", 1), (21, 2, "Organisms", 1)])


def test_divergence(spark, wiki):
    got = rows(q.category_divergence(spark, wiki), "en_title", "en_category_count",
               "en_category_differ_count", "zh_category_count", "zh_category_differ_count",
               "shared_category_count")
    assert got == sorted([("Yeast", 3, 2, 2, 1, 1), ("Bread", 1, 1, 0, 0, 0), ("C++", 1, 0, 1, 0, 1)])
    summary = q.divergence_summary(spark, wiki).collect()[0]
    assert tuple(summary) == (3, 2, 1, 2)


def test_redirects_and_content(spark, wiki):
    table = q.redirect_table(spark, wiki)
    assert table.count() == 23
    assert table.filter("id != redirect_id").count() == 3
    assert q.pages_missing_content(spark, wiki).count() == 18


def test_view_totals(spark, wiki):
    exact = {(r.language, r.id): r.view_count for r in q.page_view_totals(spark, wiki).collect()}
    assert {k: v for k, v in exact.items() if v} == {(0, 20): 250, (0, 22): 100, (0, 6): 120,
                                                       (1, 21): 300}
    via = {(r.language, r.id): r.view_count
           for r in q.page_view_totals_via_redirects(spark, wiki).collect()}
    assert {k: v for k, v in via.items() if v} == {(0, 20): 450, (0, 22): 100, (0, 6): 120,
                                                     (1, 21): 300}


def test_hashtags(spark, wiki):
    got = rows(q.link_hashtags(spark, wiki), "hashtag_id", "language", "wiki_page_id",
               "wiki_page_title")
    assert got == [(1, 0, 20, "YEAST"), (2, 1, 121, "面包"), (3, 0, 22, "c++")]


def test_hot_page_report(spark, wiki):
    store_dir = fresh_dir(spark, "golden-report")
    report, counts = jobs.hot_page_report(spark, wiki, store_dir)
    assert [r.report_line for r in report.orderBy("line_no").collect()] == [REPORT_LINE]
    assert counts == {"skipped_lines": 0}
    written = [r.value for r in spark.read.text(store_dir).collect()]
    assert written == [REPORT_LINE]


def test_keyword_graph(spark, wiki):
    vertices = q.keyword_graph_vertices(spark, wiki)
    edges = q.keyword_graph_edges(spark, wiki)
    assert vertices.count() == 8 and edges.count() == 7
    assert rows(vertices.filter("label = 'Category'"), "vertex_id") == [("c:2",), ("c:6",)]


def test_keyword_graph_with_exclusion(spark, scratch):
    folder = write_golden(spark, os.path.join(scratch, "golden-excluded"), excluded=("2",))
    assert q.keyword_graph_vertices(spark, folder).count() == 7
    assert q.keyword_graph_edges(spark, folder).count() == 5


def test_partial_and_content_matching(spark, wiki):
    from duowiki.operators import matching
    from duowiki.plans.corpus import Corpus
    c = Corpus(spark, wiki)
    kws = spark.createDataFrame([("酵", 1), ("single celled", 0), ("celled single", 0), ("真菌", 1)],
                                "keyword string, language int")
    partial = rows(matching.match_title_partial(kws, c.searched), "keyword", "en_id", "zh_id")
    assert partial == [("酵", 20, 21)]
    content = rows(matching.match_content(kws, c.searched, c.content), "keyword", "en_id")
    assert content == [("single celled", 20), ("真菌", 20)]


def test_keyword_graph_tables(spark, wiki):
    assert rows(q.keyword_vertices(spark, wiki), "vertex_id", "label", "name", "language") == sorted(
        [("k:0:yeast", "EnKeyword", "yeast", 0), ("k:0:C++", "EnKeyword", "C++", 0), ("k:1:面包", "ZhKeyword", "面包", 1)])
    pages = {tuple(r)[:5] for r in q.page_vertices(spark, wiki).collect()}
    assert pages == {("p:20", 20, 21, "Yeast", None), ("p:22", 22, 122, "C++", None), ("p:21", 21, 121, None, "面包")}
    assert rows(q.match_edges(spark, wiki), "src", "dst", "type", "score") == sorted(
        (page, keyword, "EXACT_MATCH_TITLE", 1) for page, keyword in [("p:20", "k:0:yeast"), ("p:22", "k:0:C++"), ("p:21", "k:1:面包")])


def test_categories_of_the_keyword_graph(spark, wiki):
    """Stubs is hidden; Baking and Eukaryotes have one page each."""
    shared = [("p:20", "Technology"), ("p:22", "Technology"), ("p:20", "Fungi"), ("p:21", "Fungi")]
    assert rows(q.category_membership(spark, wiki), "src", "category_title") == sorted(shared + [("p:20", "Eukaryotes"), ("p:21", "Baking")])
    assert rows(q.prune_unshared_categories(spark, wiki), "src", "category_title") == sorted(shared)
    assert [tuple(r) for r in q.keyword_graph_connections(spark, wiki).collect()] == [("yeast", "面包", "category", 1)]


def test_enriched_hot_page(spark, wiki):
    row, = q.enrich_hot_pages(spark, wiki).collect()
    assert (row.line_no, row.page_id, row.zh_title, row.aliases, row.zh_aliases) == (1, 20, "酵母", ["Yeasts", "Yeasts"], ["酵母菌"])
    lists = [[(c.title, c.repeat_count) for c in row[name]] for name in ("direct_l1", "direct_l2", "indirect_l1", "indirect_l2")]
    assert lists == [[("Technology", 0)], [], [("Life", 3)], [("Organisms", 2), ("Ecology", 1)]]
