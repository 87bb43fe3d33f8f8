"""Cross-language comparisons of categorisation, and explorations of the
English root categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duowiki.session import materialise, materialise_counted

EN, ZH = 0, 1

DIVERGENCE_COLUMNS = [
    "en_page_id", "en_title", "zh_page_id", "zh_title", "en_category_count",
    "en_category_differ_count", "zh_category_count", "zh_category_differ_count",
    "shared_category_count",
]


def category_divergence(pairs: DataFrame, translated_edges: DataFrame) -> DataFrame:
    """For each paired Chinese article, its categories mapped to English ids
    against its English counterpart's categories.

    Lists keep duplicates; the differ counts count list entries (duplicates
    included) missing from the other list, the shared count distinct values
    in both.  Only paired categories count; an article with none gets zeros.
    Columns: DIVERGENCE_COLUMNS.
    """
    base = pairs.filter((F.col("language") == ZH) & (F.col("type") == 0)).select(
        F.col("translation_id").alias("en_page_id"), F.col("translation").alias("en_title"),
        F.col("id").alias("zh_page_id"), F.col("title").alias("zh_title"))
    en_lists = (translated_edges.filter(F.col("language") == EN)
                .groupBy(F.col("page_id").alias("en_page_id"))
                .agg(F.collect_list("category_id").alias("en")))
    zh_lists = (translated_edges.filter(F.col("language") == ZH)
                .groupBy(F.col("page_id").alias("zh_page_id"))
                .agg(F.collect_list("category_translation_id").alias("zh")))
    empty = F.array().cast("array<bigint>")
    joined = (base.join(en_lists, "en_page_id", "left").join(zh_lists, "zh_page_id", "left")
              .withColumn("en", F.coalesce("en", empty))
              .withColumn("zh", F.coalesce("zh", empty)))
    return joined.select(
        "en_page_id", "en_title", "zh_page_id", "zh_title",
        F.size("en").alias("en_category_count"),
        F.size(F.filter("en", lambda x: ~F.array_contains(F.col("zh"), x)))
        .alias("en_category_differ_count"),
        F.size("zh").alias("zh_category_count"),
        F.size(F.filter("zh", lambda x: ~F.array_contains(F.col("en"), x)))
        .alias("zh_category_differ_count"),
        F.size(F.array_intersect("en", "zh")).alias("shared_category_count"))


def divergence_summary(divergence: DataFrame) -> DataFrame:
    """Compared articles, and those with any English-only, any Chinese-only or
    any shared category.
    Columns: page_count, en_differ_pages, zh_differ_pages, shared_pages."""
    return divergence.agg(
        F.count("*").cast("bigint").alias("page_count"),
        F.count_if(F.col("en_category_differ_count") > 0).cast("bigint").alias("en_differ_pages"),
        F.count_if(F.col("zh_category_differ_count") > 0).cast("bigint").alias("zh_differ_pages"),
        F.count_if(F.col("shared_category_count") > 0).cast("bigint").alias("shared_pages"))


def _en_roots(roots: DataFrame) -> DataFrame:
    return roots.filter(F.col("language") == EN).select(F.col("id").alias("page_id")).distinct()


def _en_pages(page: DataFrame) -> DataFrame:
    return page.filter(F.col("language") == EN).select("page_id", "page_title")


def root_translation_coverage(roots: DataFrame, page: DataFrame, langlink: DataFrame) -> DataFrame:
    """Every English root with its title and raw Chinese link, null where
    there is none.  Columns: root_id, title, zh_link."""
    zh = langlink.filter(F.col("ll_lang") == "zh").select(
        F.col("ll_from").alias("page_id"), F.col("ll_title").alias("zh_link"))
    return (_en_roots(roots).join(_en_pages(page), "page_id", "left")
            .join(zh, "page_id", "left")
            .select(F.col("page_id").alias("root_id"), F.col("page_title").alias("title"),
                    "zh_link"))


def _root_titles(roots: DataFrame, page: DataFrame) -> DataFrame:
    return (_en_pages(page).join(_en_roots(roots), "page_id", "left_semi")
            .select(F.col("page_title").alias("cl_to")).distinct())


def _en_links(category_link: DataFrame) -> DataFrame:
    return category_link.filter(F.col("language") == EN).select("cl_from", "cl_to", "cl_type")


def root_subcategories(roots: DataFrame, page: DataFrame, category_link: DataFrame,
                       langlink: DataFrame | None = None) -> DataFrame:
    """Subcategory links directly under the English roots; with ``langlink``
    only those whose child has a Chinese link (an empty one counts).
    Columns: root_title, subcategory_id, subcategory_title."""
    links = (_en_links(category_link).filter(F.col("cl_type") == "subcat")
             .join(_root_titles(roots, page), "cl_to", "left_semi")
             .select("cl_to", "cl_from").distinct())
    if langlink is not None:
        zh = langlink.filter(F.col("ll_lang") == "zh").select(F.col("ll_from").alias("cl_from"))
        links = links.join(zh, "cl_from", "left_semi")
    return (links.join(_en_pages(page).withColumnRenamed("page_id", "cl_from"), "cl_from")
            .select(F.col("cl_to").alias("root_title"), F.col("cl_from").alias("subcategory_id"),
                    F.col("page_title").alias("subcategory_title")))


def two_hop_members(roots: DataFrame, page: DataFrame, category_link: DataFrame,
                    via: str = "page", langlink: DataFrame | None = None) -> DataFrame:
    """Links into any category titled like a direct member of an English
    root, the first hop following links of type ``via`` ('page' or
    'subcat').  With ``langlink`` only members that have a Chinese link, even
    an empty one.  Columns: cl_from, cl_to, cl_type."""
    members = (_en_links(category_link).filter(F.col("cl_type") == via)
               .join(_root_titles(roots, page), "cl_to", "left_semi")
               .select(F.col("cl_from").alias("page_id")).distinct()
               .join(_en_pages(page), "page_id")
               .select(F.col("page_title").alias("cl_to")).distinct())
    links = _en_links(category_link)
    if langlink is not None:
        zh = langlink.filter(F.col("ll_lang") == "zh").select(F.col("ll_from").alias("cl_from"))
        links = links.join(zh, "cl_from", "left_semi")
    return (links.join(members, "cl_to", "left_semi")
            .select("cl_from", "cl_to", "cl_type").distinct())


def divergence_by_topic(divergence: DataFrame, membership: DataFrame, pages: DataFrame) -> DataFrame:
    """The comparisons summed per top-level topic of the English article; an
    article under several topics counts fully in each.  ``differ_share`` is the
    share of all listed categories that only one edition has, null if none is
    listed.
    Columns: root_id, title, compared_count, the five counts of
    DIVERGENCE_COLUMNS, differ_share."""
    counts = DIVERGENCE_COLUMNS[4:]
    topics = membership.filter(F.col("language") == EN).select("root_id", F.col("page_id").alias("en_page_id"))
    names = pages.filter(F.col("language") == EN).select(F.col("id").alias("root_id"), "title")
    sums = (divergence.join(topics, "en_page_id").groupBy("root_id")
            .agg(F.count("*").alias("compared_count"), *[F.sum(c).alias(c) for c in counts]))
    differ = F.col("en_category_differ_count") + F.col("zh_category_differ_count")
    listed = F.col("en_category_count") + F.col("zh_category_count")
    return (sums.join(names, "root_id", "left")
            .select("root_id", "title", "compared_count", *counts,
                    F.when(listed > 0, differ / listed).alias("differ_share")))


def suggest_missing_categories(divergence: DataFrame, translated_edges: DataFrame,
                               memberships: DataFrame, pages: DataFrame) -> DataFrame:
    """Categories that an article lacks though its counterpart has them, for
    both languages.  Categories without a counterpart propose nothing.
    Columns: language, page_id, title, category_id, category_title."""
    en, zh = F.col("en_page_id"), F.col("zh_page_id")
    both = F.array(*[F.struct(F.lit(giver).alias("language"), a.alias("page_id"), b.alias("receiver"))
                     for giver, a, b in ((EN, en, zh), (ZH, zh, en))])
    proposed = (divergence.select(F.inline(both)).join(translated_edges, ["language", "page_id"])
                .select((F.lit(1) - F.col("language")).alias("language"), F.col("receiver").alias("page_id"),
                        F.col("category_translation_id").alias("category_id")).distinct())
    titles = pages.select("language", F.col("id").alias("page_id"), "title")
    category_titles = pages.select("language", F.col("id").alias("category_id"), F.col("title").alias("category_title"))
    return (proposed.join(memberships, ["language", "page_id", "category_id"], "left_anti")
            .join(titles, ["language", "page_id"], "left").join(category_titles, ["language", "category_id"], "left")
            .select("language", "page_id", "title", "category_id", "category_title"))


def category_overlaps(memberships: DataFrame, found: DataFrame) -> DataFrame:
    """How many articles each English and Chinese category share, and their
    Jaccard similarity; pairs that share none are left out.

    Categories meet only in the articles they share, so the work grows with the
    categories of an article, not with the number of category pairs.
    Columns: category_id, zh_category_id, shared_count, similarity.
    """
    articles = found.filter((F.col("language") == EN) & (F.col("type") == 0)).select("id", "translation_id")
    own = memberships.filter(F.col("language") == EN).select(F.col("page_id").alias("id"), "category_id")
    other = memberships.filter(F.col("language") == ZH).select(
        F.col("page_id").alias("translation_id"), F.col("category_id").alias("zh_category_id"))
    a = own.join(articles.select("id"), "id", "left_semi")
    b = articles.join(other, "translation_id").select("id", "zh_category_id").distinct()
    shared = a.join(b, "id").groupBy("category_id", "zh_category_id").agg(F.count("*").alias("shared_count"))
    union = F.col("n") + F.col("m") - F.col("shared_count")
    return (shared.join(a.groupBy("category_id").agg(F.count("*").alias("n")), "category_id")
            .join(b.groupBy("zh_category_id").agg(F.count("*").alias("m")), "zh_category_id")
            .select("category_id", "zh_category_id", "shared_count", (F.col("shared_count") / union).alias("similarity")))


def matched_one_to_one(pairs: DataFrame, left: str, right: str, *order: Column) -> DataFrame:
    """The pairs that are left when, going down ``order``, each pair is kept
    unless its ``left`` or ``right`` was kept before.

    A pair that comes first for both of its ends is kept in any case, so each
    round keeps all of these at once and drops the pairs they rule out.  ``order``
    must tell all pairs apart."""
    rest, size = materialise_counted(pairs.withColumn("_rank", F.struct(*order)))
    kept = rest.limit(0)
    while size:
        firsts = rest
        for end in (left, right):
            least = rest.groupBy(end).agg(F.min("_rank").alias("_rank"))
            firsts = firsts.join(least, [end, "_rank"], "left_semi")
        firsts = materialise(firsts)
        kept = kept.unionByName(firsts)
        rest, size = materialise_counted(rest.join(firsts.select(left), left, "left_anti").join(firsts.select(right), right, "left_anti"))
    return kept.drop("_rank")


def align_categories(memberships: DataFrame, found: DataFrame, links: DataFrame, page: DataFrame) -> DataFrame:
    """Match English and Chinese categories one to one by the articles they
    hold: the most similar pairs first, then those that share more articles,
    then smaller ids.  ``linked`` tells which matches the dump links.
    Columns: category_id, title, zh_category_id, zh_title, shared_count, similarity, linked."""
    matched = matched_one_to_one(
        category_overlaps(memberships, found), "category_id", "zh_category_id",
        (-F.col("similarity")).alias("a"), (-F.col("shared_count")).alias("b"), "category_id", "zh_category_id")
    names = page.filter(F.col("page_namespace") == 14).select("language", "page_id", "page_title")
    en_names, zh_names = (names.filter(F.col("language") == language).select(F.col("page_id").alias(key), F.col("page_title").alias(title))
                          for language, key, title in ((EN, "category_id", "title"), (ZH, "zh_category_id", "zh_title")))
    linked = (links.filter(F.col("namespace") == 14).select(F.col("en_id").alias("category_id"), "zh_title").distinct()
              .withColumn("linked", F.lit(True)))
    return (matched.join(en_names, "category_id").join(zh_names, "zh_category_id")
            .join(linked, ["category_id", "zh_title"], "left")
            .select("category_id", "title", "zh_category_id", "zh_title", "shared_count", "similarity",
                    F.coalesce("linked", F.lit(False)).alias("linked")))


def suggest_category_links(memberships: DataFrame, found: DataFrame, links: DataFrame, page: DataFrame) -> DataFrame:
    """For each English category without a Chinese link, the unlinked Chinese
    category whose articles are most nearly the same: by Jaccard similarity,
    then more shared articles, then the smaller id.
    Columns: category_id, title, zh_category_id, zh_title, shared_count, similarity.
    """
    names = page.filter(F.col("page_namespace") == 14).select(
        "language", F.col("page_id").alias("category_id"), F.col("page_title").alias("title"))
    en_names = names.filter(F.col("language") == EN).drop("language").join(
        links.select(F.col("en_id").alias("category_id")), "category_id", "left_anti")
    zh_names = names.filter(F.col("language") == ZH).drop("language").join(
        links.filter(F.col("namespace") == 14).select(F.col("zh_title").alias("title")), "title", "left_anti")
    scored = (category_overlaps(memberships, found).join(en_names.select("category_id"), "category_id", "left_semi")
              .join(zh_names.select(F.col("category_id").alias("zh_category_id")), "zh_category_id", "left_semi"))
    best = scored.groupBy("category_id").agg(F.max(F.struct(
        "similarity", "shared_count", (-F.col("zh_category_id")).alias("least"))).alias("best"))
    return (best.select("category_id", (-F.col("best.least")).alias("zh_category_id"), "best.shared_count", "best.similarity")
            .join(en_names, "category_id")
            .join(zh_names.select(F.col("category_id").alias("zh_category_id"), F.col("title").alias("zh_title")), "zh_category_id")
            .select("category_id", "title", "zh_category_id", "zh_title", "shared_count", "similarity"))
