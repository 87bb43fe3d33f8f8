"""Titles that differ in accents, case and spacing, and links that miss them."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from duowiki.functions import loose_form
from duowiki.operators import corpus, matching
from duowiki.plans import queries as q
from tests.conftest import data_dir

PAGES = "id long, language int, type int, title string, translation string"


def loose(title):
    text = unicodedata.normalize("NFD", title.lower())
    return "".join(c for c in text if unicodedata.category(c) != "Mn").replace("_", " ").strip(" ")


def test_accents_matter_only_by_default(spark):
    pages = spark.createDataFrame([
        (1, 0, 0, "Café", "咖啡"), (2, 0, 0, "CAFE ", "咖啡"), (3, 0, 0, "Tea", "茶"), (9, 0, 1, "Tea", "茶"),
        (5, 1, 0, "咖啡", "cafe"), (6, 1, 0, "茶", "Téa")], PAGES)
    pairs = lambda **option: {(r.id, r.language, r.translation_id) for r in corpus.translation_pairs(pages, **option).collect()}
    chinese = {(1, 0, 5), (2, 0, 5), (3, 0, 6)}
    assert pairs() == chinese | {(5, 1, 2)}
    assert pairs(accents=False) == chinese | {(5, 1, 1), (6, 1, 3)}
    tags = spark.createDataFrame([(1, "s", "cafe"), (2, "s", "TÉA"), (3, "s", "coffee")], "id long, source string, name string")
    links = lambda **option: {(r.hashtag_id, r.wiki_page_id) for r in matching.link_hashtags(tags, pages, **option).collect()}
    assert links() == {(1, 2)} and links(accents=False) == {(1, 1), (2, 3)}


def test_loose_forms(spark):
    titles = ["Café_noir", "CAFÉ NOIR_", "Ǆ İi ß Å", "분류", "ﬁ½", "__", "", "龜 ؀x", "ệ ệ"]
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select("t", loose_form(F.col("t"))).collect()
    assert all(unicodedata.normalize("NFD", form) == loose(t) for t, form in rows)


def test_repaired_links(spark):
    """Made-up references: the smallest page of a form, but never the redirect itself."""
    page = spark.createDataFrame([
        (0, 1, 0, "Start"), (0, 2, 0, "CAFÉ_noir"), (0, 3, 0, "cafe noir"), (0, 4, 14, "Cafe noir"),
        (1, 1, 0, "Bière"), (1, 7, 0, "BIERE")], "language int, page_id long, page_namespace int, page_title string")
    langlink = spark.createDataFrame([(1, "zh", "Category:分类:biere "), (2, "zh", "___"), (1, "fr", "biere")], "ll_from long, ll_lang string, ll_title string")
    members = spark.createDataFrame([(0, 1, "CAFE_NOIR", "page"), (0, 4, "café_noir", "subcat"), (0, 99, "CAFE_NOIR", "page")],
                                    "language int, cl_from long, cl_to string, cl_type string")
    redirect = spark.createDataFrame([(0, 2, 0, "Café_Noir"), (0, 3, 0, "Café_Noir"), (0, 1, 0, "Start")],
                                     "language int, rd_from long, rd_namespace int, rd_title string")
    found = {tuple(r) for r in corpus.repair_dump_links(page, langlink, members, redirect).collect()}
    assert found == {("langlink", 0, 1, "Category:分类:biere ", 1, "Bière"), ("category_link", 0, 1, "CAFE_NOIR", 4, "Cafe noir"),
                     ("page_redirect", 0, 2, "Café_Noir", 3, "cafe noir"), ("page_redirect", 0, 3, "Café_Noir", 2, "CAFÉ_noir")}


def test_repairs_are_audited_references(spark):
    folder = data_dir("sf0.01")
    broken = {(r.source, r.language, r.from_id, r.title) for r in q.audit_dump_links(spark, folder).collect() if r.missing == "target"}
    repaired = q.repair_dump_links(spark, folder).collect()
    assert {tuple(r)[:4] for r in repaired} <= broken
    assert all(loose(r.title.replace("Category:", "", 1).removeprefix("分类:") if r.source == "langlink" else r.title) == loose(r.page_title) for r in repaired)
