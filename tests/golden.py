"""A tiny bilingual wiki whose results were worked out by hand.

English categories Life and Technology are roots; Organisms and Fungi form
a cycle; Eukaryotes sits under a diamond (Organisms, Ecology); Stubs is
hidden in English only; Baking is unlinked, so its edges dangle.  English
Bread (21) and Chinese 酵母 (21) share an id.  All rows are made up.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

EN_PAGES = [(1, 14, "Life"), (2, 14, "Technology"), (3, 14, "Organisms"), (4, 14, "Ecology"),
            (5, 14, "Eukaryotes"), (6, 14, "Fungi"), (7, 14, "Stubs"), (8, 14, "Baking"),
            (20, 0, "Yeast"), (21, 0, "Bread"), (22, 0, "C++"), (23, 0, "Orphan"),
            (24, 0, "Yeasts"), (25, 1, "Yeasts")]
ZH_PAGES = [(101, 14, "生命"), (102, 14, "技术"), (103, 14, "生物"), (104, 14, "生态学"),
            (105, 14, "真核生物"), (106, 14, "真菌"), (107, 14, "小作品"), (21, 0, "酵母"),
            (121, 0, "面包"), (122, 0, "C++"), (124, 0, "酵母菌")]
LANGLINKS = ([(i, "zh", "Category:" + t) for i, t in
              [(1, "生命"), (2, "技术"), (3, "生物"), (4, "生态学"), (5, "真核生物"), (6, "真菌"),
               (7, "小作品")]]
             + [(20, "zh", "酵母"), (21, "zh", "面包"), (22, "zh", "C++"), (23, "zh", "孤儿"),
                (8, "zh", ""), (21, "fr", "Pain")])
EN_MEMBERS = {3: ["Life", "Fungi"], 4: ["Life"], 5: ["Organisms", "Ecology"], 6: ["Eukaryotes"],
              7: ["Hidden_categories"], 8: ["Technology"],
              20: ["Technology", "Eukaryotes", "Fungi", "Stubs"], 21: ["Fungi", "Baking"],
              22: ["Technology"]}
ZH_MEMBERS = {103: ["生命"], 105: ["生物"], 106: ["真核生物"], 21: ["真菌", "生物"], 122: ["技术"]}
REDIRECTS = [(0, 24, 0, "Yeast"), (0, 25, 1, "Yeast"), (1, 124, 0, "酵母")]
ROOTS = [(0, 1), (0, 2), (1, 101), (1, 102)]
MARKERS = [(0, "Hidden_categories"), (1, "隐藏分类")]
TEXTS = [(0, 20, "Yeast", "A single-celled fungus."), (1, 21, "酵母", "单细胞真菌")]
VIEW_FILES = {
    "en-20120101-000000": ["en Yeast 150 1", "en Yeasts 200 1", "en Bread 99 1", "en C++ 100 1",
                           "en :Category:Fungi 120 1", "broken"],
    "en-20120101-010000": ["en Yeast 100 1", "en Bread 99 1"],
    "zh-20120101-000000": ["zh %E9%85%B5%E6%AF%8D 300 1"],
}
HASHTAGS = ["YEAST 12", "面包 7", "c++ 3", "nothing 1"]
KEYWORDS = [(0, "1,yeast,news"), (0, "2,C++,news"), (0, "3,nothing,news"), (1, "1,面包,news")]
HOT_LINES = ["20|Yeast|2012-11-11,Unknown", "23|Orphan|Unknown"]
REPORT_LINE = ("20|Yeast|2012-11-11,Unknown|酵母|2:Technology:技术:0||1:Life:生命:3|"
               "3:Organisms:生物:2, 4:Ecology:生态学:1|Yeasts, Yeasts|酵母菌")


def _body(page_id: int, title: str, text: str) -> str:
    return json.dumps({"query": {"pages": {str(page_id): {
        "pageid": page_id, "ns": 0, "title": title, "revisions": [{"*": text}]}}}},
        ensure_ascii=False)


def write_golden(spark: SparkSession, folder: str, excluded: tuple[str, ...] = ()) -> str:
    """Write the mini wiki's input tables below ``folder`` and return it."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))

    pages = [(0, i, ns, t) for i, ns, t in EN_PAGES] + [(1, i, ns, t) for i, ns, t in ZH_PAGES]
    save("wiki_page", pages, "language int, page_id bigint, page_namespace int, page_title string")
    save("langlink", LANGLINKS, "ll_from bigint, ll_lang string, ll_title string")
    kinds = {(0, i): ns for i, ns, _ in EN_PAGES} | {(1, i): ns for i, ns, _ in ZH_PAGES}
    links = [(lang, member, cat, "subcat" if kinds[(lang, member)] == 14 else "page")
             for lang, table in ((0, EN_MEMBERS), (1, ZH_MEMBERS))
             for member, cats in table.items() for cat in cats]
    save("category_link", links, "language int, cl_from bigint, cl_to string, cl_type string")
    save("page_redirect", REDIRECTS, "language int, rd_from bigint, rd_namespace int, rd_title string")
    save("root_category", ROOTS, "language int, id bigint")
    save("hidden_marker", MARKERS, "language int, title string")
    save("excluded_line", [(n + 1, line) for n, line in enumerate(excluded)],
         "line_no bigint, line string")
    save("content_response", [(n + 1, lang, _body(i, t, x)) for n, (lang, i, t, x) in enumerate(TEXTS)],
         "request_no bigint, language int, body string")
    from datetime import datetime
    views = [(name, datetime(2012, 1, 1, n), line)
             for n, (name, lines) in enumerate(VIEW_FILES.items()) for line in lines]
    save("view_line", views, "file_name string, file_modified timestamp, line string")
    save("hashtag_line", [(n + 1, "twitter", line) for n, line in enumerate(HASHTAGS)],
         "line_no bigint, source string, line string")
    save("keyword_line", [(n + 1, lang, line) for n, (lang, line) in enumerate(KEYWORDS)],
         "line_no bigint, language int, line string")
    save("hot_page_line", [(n + 1, line) for n, line in enumerate(HOT_LINES)],
         "line_no bigint, line string")
    return folder
