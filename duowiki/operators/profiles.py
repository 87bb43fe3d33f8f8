"""Bilingual page profiles and the trending-page enrichment built on them.

Every list in a profile is aggregated to one row per (language, id) before
it is joined, so the joins never multiply rows, and all joins share the key
(language, id): Spark shuffles each input once by that key and then joins
the co-partitioned sides without moving them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_ENTRY = "struct<id:bigint,title:string,translation:string>"
RANKED_ENTRY = "struct<id:bigint,title:string,translation:string,repeat_count:bigint>"


def _empty(type_name: str):
    return F.array().cast(f"array<{type_name}>")


def lookup_pages(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Every paired page with its smallest counterpart id and that
    counterpart's own title.
    Columns: id, language, type, title, translation_id, translation_title."""
    best = pairs.groupBy("language", "id").agg(F.min("translation_id").alias("translation_id"))
    other = pages.select((F.lit(1) - F.col("language")).alias("language"),
                         F.col("id").alias("translation_id"),
                         F.col("title").alias("translation_title"))
    return (best.join(pages.select("language", "id", "type", "title"), ["language", "id"])
            .join(other, ["language", "translation_id"], "left")
            .select("id", "language", "type", "title", "translation_id", "translation_title"))


def bilingual_content(found: DataFrame, content: DataFrame) -> DataFrame:
    """The page's text and its counterpart's; either may be null.
    Columns: language, id, translation_id, content, translation_content."""
    own = content.select("language", F.col("page_id").alias("id"), "content")
    other = content.select((F.lit(1) - F.col("language")).alias("language"),
                           F.col("page_id").alias("translation_id"),
                           F.col("content").alias("translation_content"))
    return (found.select("language", "id", "translation_id")
            .join(own, ["language", "id"], "left")
            .join(other, ["language", "translation_id"], "left")
            .select("language", "id", "translation_id", "content", "translation_content"))


def _articles(found: DataFrame) -> DataFrame:
    return found.filter(F.col("type") == 0).select("language", "id")


def direct_categories(found: DataFrame, memberships: DataFrame, levelled: DataFrame,
                      max_level: int = 4) -> DataFrame:
    """Each article's own categories split by level 1..``max_level``, sorted
    by id; other levels are ignored and lists are never null.
    Columns: language, id, direct_l1 .. direct_l<max_level>."""
    cats = levelled.filter(F.col("level").between(1, max_level)).select(
        "language", F.col("id").alias("category_id"), "level",
        F.struct(F.col("id"), "title", "translation").alias("entry"))
    rows = (memberships.join(_articles(found).withColumnRenamed("id", "page_id"),
                             ["language", "page_id"], "left_semi")
            .join(cats, ["language", "category_id"]))
    lists = rows.groupBy("language", F.col("page_id").alias("id")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("level") == n, F.col("entry")))).alias(f"l{n}")
        for n in range(1, max_level + 1)])
    return (_articles(found).join(lists, ["language", "id"], "left")
            .select("language", "id", *[
                F.coalesce(F.col(f"l{n}"), _empty(CATEGORY_ENTRY)).alias(f"direct_l{n}")
                for n in range(1, max_level + 1)]))


def indirect_categories(found: DataFrame, memberships: DataFrame, ancestors: DataFrame,
                        pages: DataFrame) -> DataFrame:
    """Deep categories (levels 3-7) of each article rolled up to their level-1
    and level-2 ancestors.  Each ancestor row of each category adds 1 to the
    article's count for both ancestors, so the level-1 and level-2 counts of
    one article have equal sums.
    Columns: language, page_id, level, category_id, title, translation, repeat_count."""
    up = ancestors.select("language", F.col("subcategory_id").alias("category_id"),
                          F.array(F.struct(F.lit(1).alias("level"),
                                           F.col("l1_category_id").alias("category_id")),
                                  F.struct(F.lit(2).alias("level"),
                                           F.col("l2_category_id").alias("category_id"))
                                  ).alias("up"))
    rows = (memberships.join(_articles(found).withColumnRenamed("id", "page_id"),
                             ["language", "page_id"], "left_semi")
            .join(up, ["language", "category_id"])
            .select("language", "page_id", F.explode("up").alias("a"))
            .select("language", "page_id", F.col("a.level").alias("level"),
                    F.col("a.category_id").alias("category_id")))
    counted = rows.groupBy("language", "page_id", "level", "category_id").agg(
        F.count("*").alias("repeat_count"))
    names = pages.select("language", F.col("id").alias("category_id"), "title", "translation")
    return (counted.join(names, ["language", "category_id"], "left")
            .select("language", "page_id", F.col("level").cast("int"), "category_id",
                    "title", "translation", F.col("repeat_count").cast("bigint")))


def redirect_aliases(found: DataFrame, redirects: DataFrame) -> DataFrame:
    """Titles of the redirects into each page and into its counterpart,
    sorted, duplicates kept, never null.
    Columns: language, id, aliases, translation_aliases."""
    per_target = (redirects.filter(F.col("id") != F.col("redirect_id"))
                  .groupBy("language", F.col("redirect_id").alias("id"))
                  .agg(F.sort_array(F.collect_list("title")).alias("aliases")))
    other = per_target.select((F.lit(1) - F.col("language")).alias("language"),
                              F.col("id").alias("translation_id"),
                              F.col("aliases").alias("translation_aliases"))
    return (found.select("language", "id", "translation_id")
            .join(per_target, ["language", "id"], "left")
            .join(other, ["language", "translation_id"], "left")
            .select("language", "id",
                    F.coalesce("aliases", _empty("string")).alias("aliases"),
                    F.coalesce("translation_aliases", _empty("string"))
                    .alias("translation_aliases")))


def indirect_lists(indirect: DataFrame) -> DataFrame:
    """Level-1 and level-2 indirect categories of each page as sorted lists.
    Columns: language, id, indirect_l1, indirect_l2."""
    entry = F.struct(F.col("category_id").alias("id"), "title", "translation", "repeat_count")
    return indirect.groupBy("language", F.col("page_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.when(F.col("level") == 1, entry))).alias("indirect_l1"),
        F.sort_array(F.collect_list(F.when(F.col("level") == 2, entry))).alias("indirect_l2"))


def page_profiles(found: DataFrame, direct: DataFrame, indirect: DataFrame,
                  aliases: DataFrame, content: DataFrame | None = None) -> DataFrame:
    """The full profile of each paired page.  ``content`` (from
    ``bilingual_content``) may be left out when the texts are not needed.
    Columns: id, language, title, translation_id, translation_title,
    [content, translation_content,] aliases, translation_aliases,
    direct_l1..direct_l4, indirect_l1, indirect_l2."""
    out = (found.join(aliases.drop("translation_id"), ["language", "id"], "left")
           .join(direct, ["language", "id"], "left")
           .join(indirect_lists(indirect), ["language", "id"], "left"))
    text_cols = []
    if content is not None:
        out = out.join(content.drop("translation_id"), ["language", "id"], "left")
        text_cols = ["content", "translation_content"]
    lists = [F.coalesce(F.col(f"direct_l{n}"), _empty(CATEGORY_ENTRY)).alias(f"direct_l{n}")
             for n in range(1, 5)]
    lists += [F.coalesce(F.col(c), _empty(RANKED_ENTRY)).alias(c)
              for c in ("indirect_l1", "indirect_l2")]
    return out.select("id", "language", "title", "translation_id", "translation_title",
                      *text_cols,
                      F.coalesce("aliases", _empty("string")).alias("aliases"),
                      F.coalesce("translation_aliases", _empty("string"))
                      .alias("translation_aliases"),
                      *lists)


def _ranked(col_name: str):
    return F.transform(F.col(col_name), lambda e: F.struct(
        e["id"].alias("id"), e["title"].alias("title"), e["translation"].alias("translation"),
        F.lit(0).cast("bigint").alias("repeat_count")))


def english_ids(hot: DataFrame) -> DataFrame:
    """The distinct English page ids of a trending list: language, id."""
    return hot.select(F.lit(0).alias("language"), F.col("page_id").alias("id")).distinct()


def enrich_hot_pages(hot: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each trending line of a known English page with the page's Chinese
    title, direct and indirect level-1/2 categories and aliases.  Unknown ids
    are dropped; repeated lines are kept.  Direct entries get repeat count 0.
    Columns: line_no, page_id, line, zh_title, direct_l1, direct_l2,
    indirect_l1, indirect_l2, aliases, zh_aliases."""
    en = profiles.filter(F.col("language") == 0).select(
        F.col("id").alias("page_id"), F.col("translation_title").alias("zh_title"),
        _ranked("direct_l1").alias("direct_l1"), _ranked("direct_l2").alias("direct_l2"),
        "indirect_l1", "indirect_l2", "aliases",
        F.col("translation_aliases").alias("zh_aliases"))
    return hot.join(en, "page_id").select(
        "line_no", "page_id", "line", "zh_title", "direct_l1", "direct_l2",
        "indirect_l1", "indirect_l2", "aliases", "zh_aliases")


def _entries(col_name: str):
    parts = F.transform(F.col(col_name), lambda e: F.concat_ws(
        ":", F.coalesce(e["id"].cast("string"), F.lit("")), F.coalesce(e["title"], F.lit("")),
        F.coalesce(e["translation"], F.lit("")),
        F.coalesce(e["repeat_count"].cast("string"), F.lit(""))))
    return F.array_join(parts, ", ")


def hot_page_report_lines(enriched: DataFrame) -> DataFrame:
    """The report line of each enriched trending line: the raw line, the
    Chinese title, the four category lists (``id:title:translation:count``
    joined by ', ') and the two alias lists, separated by '|'.  Nothing is
    escaped and null is written as empty text.
    Columns: line_no, report_line."""
    fields = [F.col("line"), F.coalesce(F.col("zh_title"), F.lit(""))]
    fields += [_entries(c) for c in ("direct_l1", "direct_l2", "indirect_l1", "indirect_l2")]
    fields += [F.array_join("aliases", ", "), F.array_join("zh_aliases", ", ")]
    return enriched.select("line_no", F.concat_ws("|", *fields).alias("report_line"))


def topic_membership(found: DataFrame, memberships: DataFrame, levelled: DataFrame,
                     indirect: DataFrame) -> DataFrame:
    """Which top-level topics (level-1 categories) each paired article falls
    under: directly, or through an indirect level-1 ancestor.
    Columns: language, root_id, page_id (distinct)."""
    roots = levelled.filter(F.col("level") == 1).select(
        "language", F.col("id").alias("category_id"))
    direct = (memberships.join(_articles(found).withColumnRenamed("id", "page_id"),
                               ["language", "page_id"], "left_semi")
              .join(roots, ["language", "category_id"], "left_semi")
              .select("language", F.col("category_id").alias("root_id"), "page_id"))
    deep = indirect.filter(F.col("level") == 1).select(
        "language", F.col("category_id").alias("root_id"), "page_id")
    return direct.unionByName(deep).distinct()


def topic_article_counts(membership: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct paired articles per language and top-level topic.
    Columns: language, root_id, title, article_count."""
    names = pages.select("language", F.col("id").alias("root_id"), "title")
    return (membership.groupBy("language", "root_id").agg(F.count("*").alias("article_count"))
            .join(names, ["language", "root_id"], "left")
            .select("language", "root_id", "title", F.col("article_count").cast("bigint")))


def topic_view_totals(membership: DataFrame, totals: DataFrame, pages: DataFrame) -> DataFrame:
    """Article count and summed views per language and top-level topic; an
    article under several topics counts fully in each.
    Columns: language, root_id, title, article_count, view_count."""
    counts = totals.select("language", F.col("id").alias("page_id"), "view_count")
    names = pages.select("language", F.col("id").alias("root_id"), "title")
    return (membership.join(counts, ["language", "page_id"], "left")
            .groupBy("language", "root_id")
            .agg(F.count("*").alias("article_count"),
                 F.sum(F.coalesce("view_count", F.lit(0))).alias("view_count"))
            .join(names, ["language", "root_id"], "left")
            .select("language", "root_id", "title", F.col("article_count").cast("bigint"),
                    F.col("view_count").cast("bigint")))
