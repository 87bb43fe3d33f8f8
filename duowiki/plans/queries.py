"""One entry point per query: ``f(spark, location) -> DataFrame``.

``location`` is the folder holding the raw input tables
(``<location>/<table>.parquet``).  Each function states what it returns; the
work itself lives in ``duowiki.operators`` and ``duowiki.sources``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.operators import analysis, communities, graph, hierarchy, matching, profiles, related, views
from duowiki.operators import corpus as corpus_ops
from duowiki.plans import jobs
from duowiki.plans.corpus import Corpus
from duowiki.session import fresh_dir, materialise
from duowiki.sources import lines
from duowiki.sources.tables import read_source_tables as _read_source_tables


def _c(spark: SparkSession, location: str) -> Corpus:
    return Corpus(spark, location)


log = logging.getLogger("duowiki")


def _reported(name: str, rows: DataFrame, skipped: DataFrame) -> DataFrame:
    """Log how many input lines a reader skipped, and return its rows."""
    log.info("%s: skipped %d lines", name, skipped.collect()[0][0])
    return rows


# -- sources ------------------------------------------------------------------

def read_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Row counts per language of the four dump tables, read with their
    declared schemas; a missing table or column fails naming it."""
    return _read_source_tables(spark, location)


def read_hashtags(spark: SparkSession, location: str) -> DataFrame:
    """Tags of both lists, numbered per source; blank lines are counted."""
    return _reported("read_hashtags", *lines.read_hashtags(_c(spark, location).inputs.hashtag_line))


def read_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Keywords (field 2) of both keyword lists; short lines are counted."""
    c = _c(spark, location)
    return _reported("read_keywords", c.keywords, c.keywords_skipped)


def read_excluded_ids(spark: SparkSession, location: str) -> DataFrame:
    """The set of excluded category ids; non-integer lines are counted."""
    c = _c(spark, location)
    return _reported("read_excluded_ids", c.excluded, c.excluded_skipped)


def read_hot_pages(spark: SparkSession, location: str) -> DataFrame:
    """Valid trending-page lines with their page id; bad lines are counted."""
    return _reported("read_hot_pages", *lines.read_hot_pages(_c(spark, location).inputs.hot_page_line))


def read_page_views(spark: SparkSession, location: str) -> DataFrame:
    """Parsed view-log lines at or above the view threshold."""
    return _c(spark, location).views


def quarantine_bad_view_lines(spark: SparkSession, location: str) -> DataFrame:
    """Malformed view-log lines with their reason, written aside (by reason)
    with a count per reason."""
    return jobs.quarantine_view_lines(spark, location, fresh_dir(spark, "quarantine"))[0]


def extract_page_content(spark: SparkSession, location: str) -> DataFrame:
    """Page texts from the stored API responses; bad bodies are counted."""
    c = _c(spark, location)
    return _reported("extract_page_content", c.content, c.content_skipped)


# -- corpus -------------------------------------------------------------------

def language_links(spark: SparkSession, location: str) -> DataFrame:
    """English pages with a non-empty Chinese link."""
    return _c(spark, location).links


def hidden_categories(spark: SparkSession, location: str) -> DataFrame:
    """Hidden category ids per language."""
    return _c(spark, location).hidden


def bilingual_pages(spark: SparkSession, location: str) -> DataFrame:
    """The bilingual page table."""
    return _c(spark, location).pages


def page_category_edges(spark: SparkSession, location: str) -> DataFrame:
    """Category memberships of the linked articles."""
    return _c(spark, location).memberships


def subcategory_edges(spark: SparkSession, location: str) -> DataFrame:
    """Parent-to-child edges under the linked categories."""
    return _c(spark, location).subcategories


def translation_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Pages paired with their counterparts."""
    return _c(spark, location).pairs


def translated_category_edges(spark: SparkSession, location: str) -> DataFrame:
    """Memberships with the category's id in the other language."""
    return _c(spark, location).translated_edges


def redirect_table(spark: SparkSession, location: str) -> DataFrame:
    """Self rows and one-hop redirects into the bilingual pages."""
    return _c(spark, location).redirects()


def redirect_table_by_namespace(spark: SparkSession, location: str) -> DataFrame:
    """As redirect_table, redirects counted only into their own namespace."""
    return _c(spark, location).redirects(match_namespace=True)


def redirect_chains(spark: SparkSession, location: str) -> DataFrame:
    """Double redirects."""
    c = _c(spark, location)
    return corpus_ops.redirect_chains(c.page, c.inputs.page_redirect)


def audit_dump_links(spark: SparkSession, location: str) -> DataFrame:
    """Language links, category links and redirects of the dumps that lead
    from or to a missing page."""
    c = _c(spark, location)
    return corpus_ops.audit_dump_links(c.page, c.inputs.langlink, c.category_link, c.inputs.page_redirect)


def repair_dump_links(spark: SparkSession, location: str) -> DataFrame:
    """The pages that references with a missing target mean."""
    c = _c(spark, location)
    return corpus_ops.repair_dump_links(c.page, c.inputs.langlink, c.category_link, c.inputs.page_redirect)


def translation_pairs_any_accent(spark: SparkSession, location: str) -> DataFrame:
    """Pages paired by titles that may differ in case and accents."""
    return corpus_ops.translation_pairs(_c(spark, location).pages, accents=False)


def link_hashtags_any_accent(spark: SparkSession, location: str) -> DataFrame:
    """Tags linked to titles that may differ in case and accents."""
    c = _c(spark, location)
    return matching.link_hashtags(lines.read_hashtags(c.inputs.hashtag_line)[0], c.pages, accents=False)


def pages_missing_content(spark: SparkSession, location: str) -> DataFrame:
    """Bilingual pages with no loaded text."""
    c = _c(spark, location)
    return corpus_ops.pages_missing_content(c.pages, c.content)


# -- hierarchy ----------------------------------------------------------------

def category_levels(spark: SparkSession, location: str) -> DataFrame:
    """Bilingual pages with the level of each category."""
    return _c(spark, location).levelled


def category_ancestors(spark: SparkSession, location: str) -> DataFrame:
    """Level-2 ancestors of deep categories, one carried down per step."""
    return _c(spark, location).ancestors("one")


def category_ancestors_carry_all(spark: SparkSession, location: str) -> DataFrame:
    """Level-2 ancestors of deep categories, all carried down."""
    return _c(spark, location).ancestors("all")


def category_level_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Categories per language and level."""
    return hierarchy.level_histogram(_c(spark, location).levelled)


def category_closure(spark: SparkSession, location: str) -> DataFrame:
    """Ancestor-descendant pairs of the subcategory graph with distances."""
    return hierarchy.category_closure(_c(spark, location).subcategories)


def category_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Categories on cycles, grouped into strongly connected components."""
    return hierarchy.category_cycles(_c(spark, location).subcategories)


# -- profiles -----------------------------------------------------------------

def lookup_pages(spark: SparkSession, location: str) -> DataFrame:
    """Paired pages with counterpart id and title."""
    return _c(spark, location).found


def bilingual_content(spark: SparkSession, location: str) -> DataFrame:
    """Own and counterpart texts of each paired page."""
    return _c(spark, location).bilingual_content


def direct_categories(spark: SparkSession, location: str) -> DataFrame:
    """Each paired article's categories split by level 1 to 4."""
    return _c(spark, location).direct


def indirect_categories(spark: SparkSession, location: str) -> DataFrame:
    """Each paired article's deep categories rolled up to levels 1 and 2."""
    return _c(spark, location).settled().indirect


def redirect_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Alias titles of each paired page and of its counterpart."""
    return _c(spark, location).aliases


def page_profiles(spark: SparkSession, location: str) -> DataFrame:
    """The full profile of every paired page."""
    return _c(spark, location).settled().profiles(with_content=True)


def find_pages_by_id(spark: SparkSession, location: str) -> DataFrame:
    """The full profiles of the pages that hashtags name."""
    c = _c(spark, location).settled()
    wanted = link_hashtags(spark, location).select("language", F.col("wiki_page_id").alias("id")).distinct()
    return c.profiles(with_content=True, wanted=wanted)


def enrich_hot_pages(spark: SparkSession, location: str) -> DataFrame:
    """Trending English pages with titles, categories and aliases."""
    c = _c(spark, location).settled()
    hot = lines.read_hot_pages(c.inputs.hot_page_line)[0]
    return profiles.enrich_hot_pages(hot, c.profiles(with_content=False, wanted=profiles.english_ids(hot)))


def topic_article_counts(spark: SparkSession, location: str) -> DataFrame:
    """Paired articles per top-level topic."""
    c = _c(spark, location).settled()
    return profiles.topic_article_counts(c.topics, c.pages)


# -- views --------------------------------------------------------------------

def page_view_totals(spark: SparkSession, location: str) -> DataFrame:
    """Views per bilingual page under its exact title."""
    return _c(spark, location).view_totals


def page_view_totals_via_redirects(spark: SparkSession, location: str) -> DataFrame:
    """Views per bilingual page with alias views credited."""
    return _c(spark, location).view_totals_via_redirects


def top_viewed_pages(spark: SparkSession, location: str) -> DataFrame:
    """The 100 most viewed bilingual articles per language."""
    return views.top_viewed_pages(_c(spark, location).view_totals_via_redirects)


def untranslated_popular_pages(spark: SparkSession, location: str) -> DataFrame:
    """The 100 most viewed English articles with no Chinese link."""
    return views.untranslated_popular_pages(_c(spark, location).untranslated)


def untranslated_popular_topics(spark: SparkSession, location: str) -> DataFrame:
    """Viewed English articles with no Chinese link, counted with their views
    per top-level topic, to choose what to translate."""
    c = _c(spark, location)
    articles = materialise(c.untranslated.filter(F.col("view_count") > 0))
    as_linked = articles.select(F.lit(0).alias("language"), F.lit(0).alias("type"), F.col("page_id").alias("id"))
    memberships = corpus_ops.page_category_edges(as_linked, c.page, c.category_link, c.hidden)
    return views.untranslated_popular_topics(articles, memberships, c.levelled, c.ancestors(), c.pages)


def approx_distinct_viewed_titles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct viewed titles per language and day."""
    c = _c(spark, location)
    return views.approx_distinct_viewed_titles(
        lines.read_page_views(c.inputs.view_line, keep=("file_name",)))


def approx_top_viewed_titles(spark: SparkSession, location: str) -> DataFrame:
    """Titles holding a large share of their language's views."""
    return views.heavy_viewed_titles(_c(spark, location).views)


def topic_view_totals(spark: SparkSession, location: str) -> DataFrame:
    """Articles and views per top-level topic."""
    c = _c(spark, location).settled()
    return profiles.topic_view_totals(c.topics, c.view_totals_via_redirects, c.pages)


def page_view_trend(spark: SparkSession, location: str) -> DataFrame:
    """Views per bilingual article and day, alias views credited."""
    return _c(spark, location).view_trend


# -- analysis -----------------------------------------------------------------

def category_divergence(spark: SparkSession, location: str) -> DataFrame:
    """Per paired Chinese article, how its categories differ from its English
    counterpart's."""
    return _c(spark, location).divergence


def divergence_summary(spark: SparkSession, location: str) -> DataFrame:
    """Counts of articles with differing and shared categories."""
    return analysis.divergence_summary(_c(spark, location).divergence)


def root_translation_coverage(spark: SparkSession, location: str) -> DataFrame:
    """English roots with their Chinese link."""
    c = _c(spark, location)
    return analysis.root_translation_coverage(c.roots, c.page, c.inputs.langlink)


def root_subcategories(spark: SparkSession, location: str) -> DataFrame:
    """Subcategory links directly under the English roots."""
    c = _c(spark, location)
    return analysis.root_subcategories(c.roots, c.page, c.category_link)


def root_subcategories_translated(spark: SparkSession, location: str) -> DataFrame:
    """As root_subcategories, children with a Chinese link only."""
    c = _c(spark, location)
    return analysis.root_subcategories(c.roots, c.page, c.category_link, c.inputs.langlink)


def two_hop_members(spark: SparkSession, location: str) -> DataFrame:
    """Links into categories titled like a 'page' member of a root."""
    c = _c(spark, location)
    return analysis.two_hop_members(c.roots, c.page, c.category_link, via="page")


def two_hop_members_via_subcat(spark: SparkSession, location: str) -> DataFrame:
    """Links into the subcategories directly under the roots."""
    c = _c(spark, location)
    return analysis.two_hop_members(c.roots, c.page, c.category_link, via="subcat")


def two_hop_members_translated(spark: SparkSession, location: str) -> DataFrame:
    """The two-hop links whose member page has a Chinese link."""
    c = _c(spark, location)
    return analysis.two_hop_members(c.roots, c.page, c.category_link, via="page", langlink=c.inputs.langlink)


# -- matching and graph ---------------------------------------------------------

def link_hashtags(spark: SparkSession, location: str) -> DataFrame:
    """Each hashtag linked to at most one bilingual page."""
    c = _c(spark, location)
    tags = lines.read_hashtags(c.inputs.hashtag_line)[0]
    return matching.link_hashtags(tags, c.pages)


def hashtag_topic_counts(spark: SparkSession, location: str) -> DataFrame:
    """Linked hashtags and their articles per top-level topic and source."""
    c = _c(spark, location).settled()
    tags = lines.read_hashtags(c.inputs.hashtag_line)[0]
    return matching.hashtag_topic_counts(matching.link_hashtags(tags, c.pages), c.topics, c.pages)


def match_title_exact(spark: SparkSession, location: str) -> DataFrame:
    """Paired articles whose title is a keyword."""
    c = _c(spark, location)
    return matching.match_title_exact(c.keywords, c.searched)


def match_title_partial(spark: SparkSession, location: str) -> DataFrame:
    """Paired articles whose title contains a keyword's tokens."""
    c = _c(spark, location)
    return matching.match_title_partial(c.keywords, c.searched)


def match_content(spark: SparkSession, location: str) -> DataFrame:
    """Paired articles whose text contains a keyword's tokens."""
    c = _c(spark, location)
    return matching.match_content(c.keywords, c.searched, c.content)


def match_keywords(spark: SparkSession, location: str) -> DataFrame:
    """All three matching modes for both languages."""
    return _c(spark, location).hits(matching.MODE_EXACT | matching.MODE_PARTIAL
                                    | matching.MODE_CONTENT)


def keyword_vertices(spark: SparkSession, location: str) -> DataFrame:
    """Keyword vertices of the exact-title hits."""
    return graph.keyword_vertices(_c(spark, location).default_hits)


def page_vertices(spark: SparkSession, location: str) -> DataFrame:
    """Page vertices of the exact-title hits."""
    return graph.page_vertices(_c(spark, location).default_hits)


def match_edges(spark: SparkSession, location: str) -> DataFrame:
    """Page-to-keyword edges of the exact-title hits."""
    return graph.match_edges(_c(spark, location).default_hits)


def category_membership(spark: SparkSession, location: str) -> DataFrame:
    """Category edges of every page vertex."""
    c = _c(spark, location)
    return c.membership(c.default_hits)


def prune_unshared_categories(spark: SparkSession, location: str) -> DataFrame:
    """Category edges of categories shared by two or more pages."""
    c = _c(spark, location)
    return graph.prune_unshared_categories(c.membership(c.default_hits))


def keyword_graph_vertices(spark: SparkSession, location: str) -> DataFrame:
    """Vertex table of the pruned keyword graph."""
    c = _c(spark, location)
    hits = c.default_hits
    kept = graph.prune_unshared_categories(c.membership(hits))
    return graph.graph_vertices(graph.keyword_vertices(hits), graph.page_vertices(hits), kept)


def keyword_graph_edges(spark: SparkSession, location: str) -> DataFrame:
    """Edge table of the pruned keyword graph."""
    c = _c(spark, location)
    hits = c.default_hits
    kept = graph.prune_unshared_categories(c.membership(hits))
    return graph.graph_edges(graph.match_edges(hits), kept)


def rank_pages_from_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Vertices of the pruned keyword graph by their ties to all keywords."""
    c = _c(spark, location)
    hits = c.default_hits
    kept = materialise(graph.prune_unshared_categories(c.membership(hits)))
    vertices = graph.graph_vertices(graph.keyword_vertices(hits), graph.page_vertices(hits), kept)
    return graph.rank_vertices(materialise(vertices), graph.graph_edges(graph.match_edges(hits), kept))


def keyword_graph_connections(spark: SparkSession, location: str) -> DataFrame:
    """English-Chinese keyword pairs joined by a shared page or category."""
    return graph.keyword_connections(keyword_graph_edges(spark, location))


def divergence_by_topic(spark: SparkSession, location: str) -> DataFrame:
    """Category differences between the editions per English top-level topic."""
    c = _c(spark, location).settled()
    return analysis.divergence_by_topic(c.divergence, c.topics, c.pages)


def suggest_missing_categories(spark: SparkSession, location: str) -> DataFrame:
    """Categories that only the counterpart of an article has, for editors."""
    c = _c(spark, location)
    return analysis.suggest_missing_categories(c.divergence, c.translated_edges, c.memberships, c.pages)


def suggest_category_links(spark: SparkSession, location: str) -> DataFrame:
    """The likeliest Chinese category of each English one without a link."""
    c = _c(spark, location)
    return analysis.suggest_category_links(c.memberships, c.found, c.links, c.page)


def align_categories(spark: SparkSession, location: str) -> DataFrame:
    """Both editions' categories matched one to one by their articles."""
    c = _c(spark, location)
    return analysis.align_categories(materialise(c.memberships), materialise(c.found), c.links, c.page)


def related_articles(spark: SparkSession, location: str) -> DataFrame:
    """The ten articles that share most of each article's categories."""
    c = _c(spark, location)
    for name in ("pages", "memberships", "pairs"):  # read several times below
        setattr(c, name, materialise(getattr(c, name)))
    found = materialise(c.found)
    titles = found.filter((F.col("language") == 0) & (F.col("type") == 0)).select("id", "title")
    return related.related_articles(related.article_categories(found, c.memberships, c.translated_edges), titles)


def topic_communities(spark: SparkSession, location: str) -> DataFrame:
    """Articles and categories of both editions in topics found by their links."""
    c = _c(spark, location)
    return communities.topic_communities(c.pages, c.found, c.memberships)


def compare_reader_interest(spark: SparkSession, location: str) -> DataFrame:
    """How much English and Chinese readers view each paired article."""
    c = _c(spark, location)
    return views.compare_reader_interest(c.found, c.view_totals_via_redirects)


def find_interest_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Periods in which articles drew unusually many views."""
    return views.interest_bursts(materialise(_c(spark, location).view_trend))


def suggest_hashtag_links(spark: SparkSession, location: str) -> DataFrame:
    """The pages that misspelt tags mean."""
    c = _c(spark, location)
    tags, pages = materialise(lines.read_hashtags(c.inputs.hashtag_line)[0]), materialise(c.pages)
    return matching.suggest_hashtag_links(tags, matching.link_hashtags(tags, pages), pages)


# -- whole jobs ----------------------------------------------------------------
# Each run saves into a new store below the session's shared folder.


def hot_page_report(spark: SparkSession, location: str) -> DataFrame:
    """Enrich the trending list and write the report; returns its lines."""
    return jobs.hot_page_report(spark, location, fresh_dir(spark, "hot-page-report"))[0]


def build_hot_page_list(spark: SparkSession, location: str) -> DataFrame:
    """Write the list of each day's most viewed English articles; returns it."""
    return jobs.build_hot_page_list(spark, location, fresh_dir(spark, "hot-page-list"))[0]


# Re-exported so that callers find every query in one module.
__all__ = [name for name in dir() if not name.startswith("_")
           and name not in {"DataFrame", "SparkSession", "F", "Corpus", "analysis", "communities", "graph",
                            "hierarchy", "matching", "profiles", "related", "views", "lines",
                            "annotations", "jobs", "fresh_dir", "materialise", "TableStore", "corpus_ops", "logging",
                            "log"}]
