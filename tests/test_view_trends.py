"""Hourly trends from a landing folder, daily summaries and shares of readers."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from duowiki.operators import analysis
from duowiki.plans import queries as q
from duowiki.plans.corpus import Corpus
from duowiki.session import fresh_dir
from duowiki.sources.lines import read_page_views
from tests.conftest import data_dir

START = datetime(2031, 3, 1, tzinfo=timezone.utc)


@pytest.fixture
def wiki(spark):
    """A made-up page table, its redirect table and a landing folder."""
    pages = spark.createDataFrame([(1, 0, 0, "Tea", "茶"), (2, 0, 1, "Drinks", "饮料")], "id long, language int, type int, title string, translation string")
    redirects = spark.createDataFrame([(1, 0, "Tea", "Tea", 1), (5, 0, "Teas", "Tea", 1), (2, 0, "Drinks", "Drinks", 2)],
                                      "id long, language int, title string, redirect_title string, redirect_id long")
    work = fresh_dir(spark, "landing").removeprefix("file:")
    os.makedirs(f"{work}/landing")
    return pages, redirects, work


def land(work, name, text, hour, delay=timedelta(hours=1)):
    path = f"{work}/landing/{name}"
    with open(path, "w") as file:
        file.write(text)
    landed = (START + timedelta(hours=hour) + delay).timestamp()
    os.utime(path, (landed, landed))


def test_reader_interest(spark):
    rows = q.compare_reader_interest(spark, data_dir("sf0.01")).collect()
    for share, count in (("en_share", "en_views"), ("zh_share", "zh_views")):
        total = sum(r[count] for r in rows)
        assert all(abs(r[share] - r[count] / total) < 1e-12 for r in rows)
    assert all(r.lean is None if r.en_share + r.zh_share == 0 else
               abs(r.lean - (r.en_share - r.zh_share) / (r.en_share + r.zh_share)) < 1e-12 for r in rows)


def test_aligned_categories(spark):
    """The same pairs as going down the whole ranking one by one."""
    c = Corpus(spark, data_dir("sf0.01"))
    pairs = analysis.category_overlaps(c.memberships, c.found).collect()
    left, right, kept = set(), set(), []
    for r in sorted(pairs, key=lambda r: (-r.similarity, -r.shared_count, r.category_id, r.zh_category_id)):
        if r.category_id not in left and r.zh_category_id not in right:
            left.add(r.category_id)
            right.add(r.zh_category_id)
            kept.append((r.category_id, r.zh_category_id))
    assert sorted((r.category_id, r.zh_category_id) for r in q.align_categories(spark, data_dir("sf0.01")).collect()) == sorted(kept) != []
