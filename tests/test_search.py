"""Keyword search, with and without a saved index, against plain Python."""

from __future__ import annotations

import pytest
import regex

from duowiki.operators import search
from duowiki.plans import queries as q
from duowiki.plans.corpus import Corpus
from tests.conftest import data_dir


def tokens(text):
    return [t.lower() for t in regex.findall(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", text, flags=regex.V1)]


def holds(text, keyword):
    text, keyword = tokens(text), tokens(keyword)
    return bool(keyword) and any(text[i:i + len(keyword)] == keyword for i in range(len(text) - len(keyword) + 1))


def expected_hits(corpus):
    """(keyword, language, mode, page id) of every hit in any mode."""
    keywords = {(r.language, r.keyword) for r in corpus.keywords.collect()}
    titles = {(r.language, r.id, r.title) for r in corpus.found.filter("type = 0").collect()}
    texts = {(r.language, r.page_id): r.content for r in corpus.content.collect()}
    for language, keyword in keywords:
        for page_language, page_id, title in titles:
            if language == page_language:
                if title.replace("_", " ").lower().rstrip(" ") == keyword.replace("_", " ").lower().rstrip(" "):
                    yield keyword, language, "EXACT_MATCH_TITLE", page_id
                if holds(title, keyword):
                    yield keyword, language, "PARTIAL_MATCH_TITLE", page_id
                if holds(texts.get((language, page_id)) or "", keyword):
                    yield keyword, language, "PARTIAL_MATCH_CONTENT", page_id


def hits(rows):
    return {(r.keyword, r.language, r.match_type, r.zh_id if r.language else r.en_id) for r in rows.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_modes(spark, scale):
    found = q.match_keywords(spark, data_dir(scale))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") < 60
    assert hits(found) == set(expected_hits(Corpus(spark, data_dir(scale))))


def test_repeated_tokens(spark):
    """Made-up texts that hold a keyword's tokens, but not always in its order."""
    texts = ["a a b", "a b a", "b a", "A-B!", "ab", "", None, "x a a a b"]
    docs = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)] * 2, "language int, id long, text string")
    keywords = spark.createDataFrame([("a a b", 0), ("a b", 0), ("B", 0), ("--", 0), ("a c", 0), ("a", 1)], "keyword string, language int")
    found = {}
    for r in search.search_texts(keywords, docs).collect():
        found.setdefault(r.keyword, []).append(r.id)
    assert {k: sorted(v) for k, v in found.items()} == {"a a b": [0, 7], "a b": [0, 1, 3, 7], "B": [0, 1, 2, 3, 7]}


def test_hits_are_not_moved(spark):
    """A text can hold very many keywords, so nothing is shuffled once they are looked up."""
    docs = spark.createDataFrame([(0, 1, "One", "one two")], "language int, id long, title string, text string")
    keywords = spark.createDataFrame([("Two", 0), ("one two", 0), ("two one", 0)], "keyword string, language int")
    found = search.search_texts(keywords, docs)
    assert sorted(map(tuple, found.collect())) == [("Two", 0, 1, "One"), ("one two", 0, 1, "One")]
    above = found._jdf.queryExecution().sparkPlan().toString().split("Generate")[0]
    assert "BroadcastHashJoin" in above and "Aggregate" not in above and "Exchange" not in above
