"""Cases at the edges of the readers, the store and the matching."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from duowiki.functions.text import tokens
from duowiki.operators import profiles, search
from duowiki.plans import queries as q
from duowiki.plans.corpus import Corpus
from duowiki.session import fresh_dir
from duowiki.sources.lines import extract_page_content
from duowiki.sources.sinks import write_divergence_csv
from tests.conftest import data_dir


def test_csv_keeps_spaces(spark):
    path = fresh_dir(spark, "csv")
    write_divergence_csv(spark.createDataFrame([(" a b ",)], "t string").coalesce(1), path, ["t"])
    assert [r.value for r in spark.read.text(path).collect()] == ["t", " a b "]


def test_invalid_responses_are_counted(spark):
    """Made-up response bodies, two of them valid."""
    good = '{"query":{"pages":{"7":{"revisions":[{"*":"text"}]}}}}'
    bodies = [good, '{"batchcomplete":""}', good + "x", good.replace('"', "'"), good[:-3], None]
    rows, skipped = extract_page_content(spark.createDataFrame(
        [(i, 0, b) for i, b in enumerate(bodies)], "request_no long, language int, body string"))
    assert [tuple(r) for r in rows.collect()] == [(0, 7, "text")] and skipped.first()[0] == 4


def test_tokens_are_split_before_lower_case(spark):
    row = spark.createDataFrame([("İstanbul-Two 中文",)], "t string").select(tokens(F.col("t"))).first()
    assert row[0] == ["i̇stanbul", "two", "中", "文"]


def test_common_words_do_not_multiply_candidates(spark):
    """200 keywords share a word that all documents hold; each is found by its other word."""
    keywords = spark.createDataFrame([(f"common w{i}", 0) for i in range(200)], "keyword string, language int")
    docs = spark.createDataFrame([(0, i, f"a common w{i} text, w{i + 1} common") for i in range(200)], "language int, id long, text string")
    found = search.search_texts(keywords, docs)
    assert sorted((r.keyword, r.id) for r in found.collect()) == sorted((f"common w{i}", i) for i in range(200))


def test_profiles_of_wanted_pages(spark):
    c = Corpus(spark, data_dir("sf0.001"))
    every = c.profiles(with_content=False)
    wanted = profiles.english_ids(q.read_hot_pages(spark, data_dir("sf0.001")))
    some = c.profiles(with_content=False, wanted=wanted)
    expected = every.join(wanted, ["language", "id"], "left_semi")
    assert sorted(map(repr, some.collect())) == sorted(map(repr, expected.select(some.columns).collect())) != []


def test_pages_found_by_id(spark):
    folder = data_dir("sf0.001")
    named = {(r.language, r.wiki_page_id) for r in q.link_hashtags(spark, folder).collect()}
    expected = [r for r in q.page_profiles(spark, folder).collect() if (r.language, r.id) in named]
    assert sorted(map(repr, q.find_pages_by_id(spark, folder).collect())) == sorted(map(repr, expected)) != []


def test_translated_two_hop_members(spark):
    folder = data_dir("sf0.01")
    zh = {r.ll_from for r in Corpus(spark, folder).inputs.langlink.filter("ll_lang = 'zh'").collect()}
    expected = {tuple(r) for r in q.two_hop_members(spark, folder).collect() if r.cl_from in zh}
    assert sorted(map(tuple, q.two_hop_members_translated(spark, folder).collect())) == sorted(expected)
