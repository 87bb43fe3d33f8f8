"""Readers of the line inputs on made-up lines, including odd ones."""

from __future__ import annotations

import json

from duowiki.sources import lines


def test_positions_span_blocks(spark, monkeypatch):
    monkeypatch.setattr(lines, "POSITION_BLOCK", 4)
    df = spark.createDataFrame([(s, n) for s in ("a", "b") for n in range(1, 40, 3)],
                               "source string, line_no bigint")
    got = sorted((r.source, r.line_no, r.position)
                 for r in lines.positions(df, "source", "line_no").collect())
    want = sorted((s, n, i + 1) for s in ("a", "b") for i, n in enumerate(range(1, 40, 3)))
    assert got == want


def test_hashtags_skip_blank_lines_and_keep_tags(spark):
    df = spark.createDataFrame([(1, "twitter", "#Tag 3"), (2, "twitter", "   "),
                                (3, "twitter", "  lead 1"), (4, "weibo", "x"), (5, "twitter", "#Tag 3")],
                               "line_no bigint, source string, line string")
    tags, skipped = lines.read_hashtags(df)
    assert sorted(map(tuple, tags.collect())) == [("twitter", 1, "#Tag"), ("twitter", 2, "lead"),
                                                  ("twitter", 3, "#Tag"), ("weibo", 1, "x")]
    assert skipped.collect()[0][0] == 1


def test_keywords_columns(spark):
    df = spark.createDataFrame([(1, 0, "1,a b,news"), (2, 0, "2,,x"), (3, 0, "3"), (4, 1, "4,z,,,"),
                                (5, 0, "")], "line_no bigint, language int, line string")
    kws, skipped = lines.read_keywords(df)
    assert sorted(map(tuple, kws.collect())) == [(1, 0, "a b"), (2, 0, ""), (4, 1, "z")]
    assert skipped.collect()[0][0] == 2


def test_excluded_and_hot_pages(spark):
    ex = spark.createDataFrame([(1, "12"), (2, " 12"), (3, "+7"), (4, "x"), (5, ""), (6, "12"),
                                (7, "99999999999999999999")], "line_no bigint, line string")
    ids, skipped = lines.read_excluded_ids(ex)
    assert sorted(r.id for r in ids.collect()) == [7, 12]
    assert skipped.collect()[0][0] == 4
    hot = spark.createDataFrame([(1, "20|Yeast|Unknown"), (2, "20"), (3, "x|y"), (4, "21||"),
                                 (5, "22|T")], "line_no bigint, line string")
    rows, skipped = lines.read_hot_pages(hot)
    assert sorted((r.line_no, r.page_id) for r in rows.collect()) == [(1, 20), (5, 22)]
    assert skipped.collect()[0][0] == 3


def test_view_lines(spark):
    df = spark.createDataFrame([
        ("en-1", "en Yeast 150 1"), ("en-1", "en C%2B%2B+x 120 1"), ("en-1", "en 100%_x 200 1"),
        ("en-1", "en %FF 300 1"), ("en-1", "en :CATEGORY:Fungi 12x0 1"), ("en-1", "en T 12x 1"),
        ("en-1", "broken"), ("fr-1", "fr X 500 1"), ("zh-1", "\tzh %E9%85%B5 101"),
        ("en-1", "en A:category:B:category:C 100")],
        "file_name string, line string")
    got = sorted(map(tuple, lines.read_page_views(df).collect()))
    assert got == sorted([(0, "Yeast", 150), (0, "C+++x", 120), (0, "100%_x", 200),
                          (1, "酵", 101), (0, "AB:category:C", 100)])
    bad = sorted((r.line, r.reason) for r in lines.quarantine_view_lines(df).collect())
    assert bad == sorted([("en %FF 300 1", "bad_title"), ("en :CATEGORY:Fungi 12x0 1", "bad_views"),
                          ("en T 12x 1", "bad_views"), ("broken", "short")])


def test_page_content_latest_request_wins(spark):
    def body(pages):
        return json.dumps({"query": {"pages": pages}})
    df = spark.createDataFrame([
        (1, 0, body({"5": {"revisions": [{"*": "old"}]}, "6": {"missing": ""}})),
        (2, 0, body({"5": {"revisions": [{"*": "new"}, {"*": "older"}]}})),
        (3, 0, '{"query": {"pages"'), (4, 0, None), (5, 1, body({"5": {"revisions": []}}))],
        "request_no bigint, language int, body string")
    rows, skipped = lines.extract_page_content(df)
    assert sorted(map(tuple, rows.collect())) == [(0, 5, "new")]
    assert skipped.collect()[0][0] == 2


def test_page_listed_twice_in_one_response(spark):
    # Made-up response whose pages object names page 5 twice.
    body = ('{"query": {"pages": {"5": {"revisions": [{"*": "first"}]}, "6": {"missing": ""}, '
            '"5": {"revisions": [{"*": "second"}]}, "7": {"revisions": [{"*": "x"}]}, '
            '"7": {"missing": ""}}}}')
    df = spark.createDataFrame([(1, 0, body)], "request_no bigint, language int, body string")
    rows, _ = lines.extract_page_content(df)
    assert sorted(map(tuple, rows.collect())) == [(0, 5, "second"), (0, 7, "x")]
