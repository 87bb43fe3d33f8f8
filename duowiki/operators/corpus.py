"""The bilingual corpus: linked pages of both editions and their category edges.

Language 0 is English and 1 is Chinese.  A page id is unique only within one
language, so every join on an id also matches ``language``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duowiki.functions import loose_form, remove_first, title_key

EN, ZH = 0, 1
ARTICLE_NS, CATEGORY_NS = 0, 14
MAX_TITLE_CHARS = 191


def page_type(namespace):
    """0 for an article (namespace 0), 1 for a category (namespace 14)."""
    return F.when(namespace == CATEGORY_NS, F.lit(1)).otherwise(F.lit(0))


def language_links(page: DataFrame, langlink: DataFrame, target: str = "zh",
                   normalize_spaces: bool = False) -> DataFrame:
    """English articles and categories with a non-empty link to ``target``.

    ``zh_title`` is the link title with its first ``Category:`` removed.
    With ``normalize_spaces`` spaces in the link title become '_', as page
    titles store them.
    Columns: en_id, namespace, en_title, zh_title.
    """
    en = (page.filter((F.col("language") == EN)
                      & F.col("page_namespace").isin(ARTICLE_NS, CATEGORY_NS))
          .select(F.col("page_id").alias("en_id"),
                  F.col("page_namespace").alias("namespace"),
                  F.col("page_title").alias("en_title")))
    links = (langlink.filter((F.col("ll_lang") == target) & (F.col("ll_title") != ""))
             .select(F.col("ll_from").alias("en_id"), "ll_title"))
    zh_title = remove_first(F.col("ll_title"), "Category:")
    if normalize_spaces:
        zh_title = F.translate(zh_title, " ", "_")
    return en.join(links, "en_id").select("en_id", "namespace", "en_title",
                                          zh_title.alias("zh_title"))


def hidden_categories(category_link: DataFrame, markers: DataFrame) -> DataFrame:
    """Direct members of each language's hidden-category marker.

    Columns: language, id.  The marker table holds one title per language.
    """
    m = markers.select("language", F.col("title").alias("cl_to"))
    return (category_link.join(m, ["language", "cl_to"], "left_semi")
            .select("language", F.col("cl_from").alias("id")).distinct())


def linked_pages(links: DataFrame, page: DataFrame) -> DataFrame:
    """Linked pages of both languages before the hidden and length filters.

    English rows come from the links; a Chinese page is linked when its
    namespace and exact title match a link.  Its translation is the English
    title of the smallest English id among those links.
    Columns: id, language, type, title, translation, namespace.
    """
    en_rows = links.select(
        F.col("en_id").alias("id"), F.lit(EN).alias("language"),
        page_type(F.col("namespace")).alias("type"),
        F.col("en_title").alias("title"), F.col("zh_title").alias("translation"),
        "namespace")
    targets = (links.groupBy("namespace", F.col("zh_title").alias("title"))
               .agg(F.min_by("en_title", "en_id").alias("translation")))
    zh = page.filter(F.col("language") == ZH).select(
        F.col("page_id").alias("id"), F.col("page_namespace").alias("namespace"),
        F.col("page_title").alias("title"))
    zh_rows = zh.join(targets, ["namespace", "title"]).select(
        "id", F.lit(ZH).alias("language"), page_type(F.col("namespace")).alias("type"),
        "title", "translation", "namespace")
    return en_rows.unionByName(zh_rows)


def bilingual_pages(linked: DataFrame, hidden: DataFrame,
                    max_title_chars: int = MAX_TITLE_CHARS) -> DataFrame:
    """The page table of the corpus: linked pages minus hidden ones and those
    whose title or translation is longer than ``max_title_chars`` characters.

    Columns: id, language, type, title, translation.
    """
    kept = linked.filter((F.char_length("title") <= max_title_chars)
                         & (F.char_length("translation") <= max_title_chars))
    return (kept.join(hidden, ["language", "id"], "left_anti")
            .select("id", "language", "type", "title", "translation"))


def page_category_edges(linked: DataFrame, page: DataFrame, category_link: DataFrame,
                        hidden: DataFrame) -> DataFrame:
    """Category memberships of linked articles, resolved to category page ids.

    Taken from the linked pages before their filters; categories need not be
    linked; hidden categories are dropped.
    Columns: language, page_id, category_id.
    """
    articles = linked.filter(F.col("type") == 0).select("language", F.col("id").alias("cl_from"))
    categories = page.filter(F.col("page_namespace") == CATEGORY_NS).select(
        "language", F.col("page_title").alias("cl_to"), F.col("page_id").alias("category_id"))
    edges = (category_link.join(articles, ["language", "cl_from"])
             .join(categories, ["language", "cl_to"])
             .select("language", F.col("cl_from").alias("page_id"), "category_id"))
    return (edges.join(hidden.withColumnRenamed("id", "category_id"),
                       ["language", "category_id"], "left_anti")
            .select("language", "page_id", "category_id").distinct())


def subcategory_edges(linked: DataFrame, page: DataFrame, category_link: DataFrame,
                      hidden: DataFrame) -> DataFrame:
    """Parent-to-child category edges under every linked category.

    The child is any namespace-14 member (linked or not) that is not hidden.
    Columns: language, category_id, subcategory_id.
    """
    parents = linked.filter(F.col("type") == 1).select(
        "language", F.col("title").alias("cl_to"), F.col("id").alias("category_id"))
    children = page.filter(F.col("page_namespace") == CATEGORY_NS).select(
        "language", F.col("page_id").alias("cl_from"))
    edges = (category_link.join(parents, ["language", "cl_to"])
             .join(children, ["language", "cl_from"])
             .select("language", "category_id", F.col("cl_from").alias("subcategory_id")))
    return (edges.join(hidden.withColumnRenamed("id", "subcategory_id"),
                       ["language", "subcategory_id"], "left_anti")
            .select("language", "category_id", "subcategory_id").distinct())


def translation_pairs(pages: DataFrame, accents: bool = True) -> DataFrame:
    """Pair each page with the pages of the other language whose title key
    equals the key of its translation, of the same type.

    With ``accents`` false accents don't matter either, as in the original
    tables' collation; each page is then paired with the smallest id only.
    Columns: id, language, type, title, translation, translation_id.
    """
    a = pages.select("*", (F.lit(1) - F.col("language")).alias("pair_language"),
                     title_key(F.col("translation"), accents).alias("key"))
    b = pages.select("type", F.col("language").alias("pair_language"),
                     title_key(F.col("title"), accents).alias("key"),
                     F.col("id").alias("translation_id"))
    if not accents:
        b = b.groupBy("type", "pair_language", "key").agg(F.min("translation_id").alias("translation_id"))
    return a.join(b, ["type", "pair_language", "key"]).select(
        "id", "language", "type", "title", "translation", "translation_id")


def translated_category_edges(memberships: DataFrame, pairs: DataFrame) -> DataFrame:
    """Memberships annotated with the category's id in the other language.

    Columns: language, page_id, category_id, category_translation_id.
    """
    cat_pairs = pairs.select("language", F.col("id").alias("category_id"),
                             F.col("translation_id").alias("category_translation_id"))
    return memberships.join(cat_pairs, ["language", "category_id"]).select(
        "language", "page_id", "category_id", "category_translation_id")


def redirect_table(pages: DataFrame, page: DataFrame, redirect: DataFrame,
                   match_namespace: bool = False,
                   max_title_chars: int = MAX_TITLE_CHARS) -> DataFrame:
    """One self row per corpus page plus one row per redirect into it.

    A redirect whose target title is the exact title of corpus pages points at
    the one with the smallest (type, id); only one hop is followed.  With
    ``match_namespace`` the redirect's target namespace must also match the
    page's.  A redirect row replaces the self row of the same id.
    Columns: id, language, title, redirect_title, redirect_id.
    """
    keys = ["language", "rd_title"]
    targets = pages.select("language", F.col("title").alias("rd_title"), "type", "id")
    if match_namespace:
        targets = targets.withColumn(
            "rd_namespace", F.when(F.col("type") == 0, F.lit(ARTICLE_NS)).otherwise(F.lit(CATEGORY_NS)))
        keys.append("rd_namespace")
    best = (targets.groupBy(*keys).agg(F.min(F.struct("type", "id")).alias("t"))
            .select(*keys, F.col("t.id").alias("redirect_id")))
    sources = page.select("language", F.col("page_id").alias("id"), F.col("page_title").alias("title"))
    redirects = (redirect.select("language", F.col("rd_from").alias("id"), "rd_namespace", "rd_title")
                 .join(best, keys)
                 .join(sources, ["language", "id"])
                 .select("id", "language", "title", F.col("rd_title").alias("redirect_title"),
                         "redirect_id"))
    selves = (pages.select("id", "language", "title", F.col("title").alias("redirect_title"),
                           F.col("id").alias("redirect_id"))
              .join(redirects.select("language", "id"), ["language", "id"], "left_anti")
              .select("id", "language", "title", "redirect_title", "redirect_id"))
    return (redirects.unionByName(selves)
            .filter(F.char_length("title") <= max_title_chars))


def pages_missing_content(pages: DataFrame, content: DataFrame) -> DataFrame:
    """Corpus pages (articles and categories) that have no text yet.

    Columns: language, id.
    """
    loaded = content.select("language", F.col("page_id").alias("id"))
    return pages.select("language", "id").join(loaded, ["language", "id"], "left_anti")


def redirect_chains(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Double redirects: a redirect whose target title is itself a redirect page.

    Columns: language, redirect_id, via_redirect_id, final_title.
    """
    second = (redirect.select("language", F.col("rd_from").alias("via_redirect_id"),
                              F.col("rd_title").alias("final_title"))
              .join(page.select("language", F.col("page_id").alias("via_redirect_id"),
                                F.col("page_title").alias("rd_title")),
                    ["language", "via_redirect_id"]))
    first = redirect.select("language", F.col("rd_from").alias("redirect_id"), "rd_title")
    return (first.join(second, ["language", "rd_title"])
            .filter(F.col("redirect_id") != F.col("via_redirect_id"))
            .select("language", "redirect_id", "via_redirect_id", "final_title").distinct())


def _references(langlink: DataFrame, category_link: DataFrame, redirect: DataFrame) -> DataFrame:
    """The references of the raw dumps and where they lead: a language link to
    the Chinese page of the referring page's namespace (null here), a category
    link to a category, a redirect to its own namespace.
    Columns: source, language, from_id, title, to_language, to_namespace, to_title."""
    def references(source, language, from_id, title, to_language, to_namespace, to_title):
        return [F.lit(source).alias("source"), language.alias("language"), F.col(from_id).alias("from_id"),
                F.col(title).alias("title"), to_language.alias("to_language"),
                to_namespace.cast("int").alias("to_namespace"), to_title.alias("to_title")]

    own = F.col("language")
    return (langlink.filter((F.col("ll_lang") == "zh") & (F.col("ll_title") != ""))
            .select(*references("langlink", F.lit(EN), "ll_from", "ll_title", F.lit(ZH), F.lit(None),
                                remove_first(F.col("ll_title"), "Category:")))
            .unionByName(category_link.select(*references("category_link", own, "cl_from", "cl_to", own,
                                                          F.lit(CATEGORY_NS), F.col("cl_to"))))
            .unionByName(redirect.select(*references("page_redirect", own, "rd_from", "rd_title", own,
                                                     F.col("rd_namespace"), F.col("rd_title")))).distinct())


def _broken_references(page: DataFrame, langlink: DataFrame, category_link: DataFrame, redirect: DataFrame) -> DataFrame:
    """The rows of ``_references`` with a missing end, and which end it is."""
    sources = page.select("language", F.col("page_id").alias("from_id"), F.col("page_namespace").alias("from_namespace"))
    targets = page.select(F.col("language").alias("to_language"), F.col("page_namespace").alias("to_namespace"),
                          F.col("page_title").alias("to_title")).distinct().withColumn("exists", F.lit(True))
    known = (_references(langlink, category_link, redirect).join(sources, ["language", "from_id"], "left")
             .withColumn("to_namespace", F.coalesce("to_namespace", "from_namespace")))
    missing = F.when(F.col("from_namespace").isNull(), "source").when(F.col("exists").isNull(), "target")
    return (known.join(targets, ["to_language", "to_namespace", "to_title"], "left")
            .withColumn("missing", missing).filter(F.col("missing").isNotNull()))


def audit_dump_links(page: DataFrame, langlink: DataFrame, category_link: DataFrame,
                     redirect: DataFrame) -> DataFrame:
    """References of the raw dumps with a missing end: ``missing`` is 'source'
    if the referring page does not exist, otherwise 'target'.  A language link
    leads to the Chinese page of the same namespace, a category link to a
    category, a redirect to its own namespace; titles compare exactly.
    Columns: source, language, from_id, title, missing.
    """
    return (_broken_references(page, langlink, category_link, redirect)
            .select("source", "language", "from_id", "title", "missing").distinct())


def repair_dump_links(page: DataFrame, langlink: DataFrame, category_link: DataFrame,
                      redirect: DataFrame) -> DataFrame:
    """For references whose target is missing, the page they mean when case,
    accents and spacing don't matter: the smallest id among the pages that the
    reference could lead to.  A leading '分类:' of a language link is ignored;
    a category or redirect never means itself.
    Columns: source, language, from_id, title, page_id, page_title."""
    keys = ["source", "language", "from_id", "title"]
    form = ["to_language", "to_namespace", "form"]
    across = F.col("source") == "langlink"
    meant = F.when(across, F.regexp_replace("to_title", "^分类:", "")).otherwise(F.col("to_title"))
    broken = (_broken_references(page, langlink, category_link, redirect).filter("missing = 'target'")
              .select(*keys, "to_language", "to_namespace", loose_form(meant).alias("form")).filter(F.col("form") != ""))
    pages = page.select(F.col("language").alias("to_language"), F.col("page_namespace").alias("to_namespace"),
                        loose_form(F.col("page_title")).alias("form"), "page_id", "page_title").distinct()
    # Of pages with equal forms the first two are enough: one may be the referring page.
    place = F.row_number().over(Window.partitionBy(*form).orderBy("page_id"))
    firsts = pages.withColumn("place", place).filter("place <= 2").drop("place")
    return (broken.join(firsts, form).filter(across | (F.col("page_id") != F.col("from_id")))
            .groupBy(*keys).agg(F.min(F.struct("page_id", "page_title")).alias("found"))
            .select(*keys, "found.page_id", "found.page_title"))
