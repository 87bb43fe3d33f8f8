"""The derived tables of one input folder, wired together lazily.

``Corpus(spark, location)`` exposes every derived table as a property.  A
property builds its DataFrame on first use and returns the same object
afterwards, so a query that uses a table twice gets one logical plan for it
and Spark reuses the shuffle.  Only the hierarchy searches execute eagerly
(each round is checkpointed); everything else is a lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.operators import analysis, corpus, graph, hierarchy, matching, profiles, views
from duowiki.session import materialise
from duowiki.sources import lines
from duowiki.sources.tables import Inputs

EN = 0
READ_OFTEN = ("pages", "memberships", "subcategories", "found")


class Corpus:
    """Derived tables of the bilingual wiki whose raw inputs lie in ``location``."""

    def __init__(self, spark: SparkSession, location: str, inputs: Inputs | None = None):
        self.spark = spark
        self.location = location
        self.inputs = inputs or Inputs(spark, location)

    def settled(self) -> Corpus:
        """This corpus with the tables saved that levels, profiles and topics
        read many times, so that none of them is derived again."""
        for name in READ_OFTEN:
            setattr(self, name, materialise(getattr(self, name)))
        return self

    # -- cleaned inputs ---------------------------------------------------
    @cached_property
    def page(self) -> DataFrame:
        """wiki_page with repeated rows removed.  Rows that share language and
        id are exact copies, so a distinct over all columns leaves one per id."""
        return self.inputs.wiki_page.distinct()

    @cached_property
    def category_link(self) -> DataFrame:
        """category_link with repeated rows removed (copies are exact)."""
        return self.inputs.category_link.distinct()

    @cached_property
    def roots(self) -> DataFrame:
        return self.inputs.root_category.distinct()

    # -- the bilingual corpus ---------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return corpus.language_links(self.page, self.inputs.langlink)

    @cached_property
    def hidden(self) -> DataFrame:
        return corpus.hidden_categories(self.category_link, self.inputs.hidden_marker)

    @cached_property
    def linked(self) -> DataFrame:
        return corpus.linked_pages(self.links, self.page)

    @cached_property
    def pages(self) -> DataFrame:
        return corpus.bilingual_pages(self.linked, self.hidden)

    @cached_property
    def memberships(self) -> DataFrame:
        return corpus.page_category_edges(self.linked, self.page, self.category_link, self.hidden)

    @cached_property
    def subcategories(self) -> DataFrame:
        return corpus.subcategory_edges(self.linked, self.page, self.category_link, self.hidden)

    @cached_property
    def pairs(self) -> DataFrame:
        return corpus.translation_pairs(self.pages)

    @cached_property
    def translated_edges(self) -> DataFrame:
        return corpus.translated_category_edges(self.memberships, self.pairs)

    def redirects(self, match_namespace: bool = False) -> DataFrame:
        if match_namespace:
            return self._redirects_by_namespace
        return self._redirects

    @cached_property
    def _redirects(self) -> DataFrame:
        return corpus.redirect_table(self.pages, self.page, self.inputs.page_redirect)

    @cached_property
    def _redirects_by_namespace(self) -> DataFrame:
        return corpus.redirect_table(self.pages, self.page, self.inputs.page_redirect,
                                     match_namespace=True)

    # -- hierarchy ----------------------------------------------------------
    @cached_property
    def levelled(self) -> DataFrame:
        return hierarchy.category_levels(self.pages, self.subcategories, self.roots)

    def ancestors(self, carry: str = "one") -> DataFrame:
        if carry == "all":
            return self._ancestors_all
        return self._ancestors_one

    @cached_property
    def _ancestors_one(self) -> DataFrame:
        return hierarchy.category_ancestors(self.levelled, self.subcategories, self.roots)

    @cached_property
    def _ancestors_all(self) -> DataFrame:
        return hierarchy.category_ancestors(self.levelled, self.subcategories, self.roots,
                                            carry="all")

    # -- texts ----------------------------------------------------------------
    @cached_property
    def _content(self):
        return lines.extract_page_content(self.inputs.content_response)

    @property
    def content(self) -> DataFrame:
        return self._content[0]

    @property
    def content_skipped(self) -> DataFrame:
        return self._content[1]

    # -- profiles -------------------------------------------------------------
    @cached_property
    def found(self) -> DataFrame:
        return profiles.lookup_pages(self.pairs, self.pages)

    @cached_property
    def aliases(self) -> DataFrame:
        return profiles.redirect_aliases(self.found, self.redirects())

    @cached_property
    def direct(self) -> DataFrame:
        return profiles.direct_categories(self.found, self.memberships, self.levelled)

    @cached_property
    def indirect(self) -> DataFrame:
        return profiles.indirect_categories(self.found, self.memberships, self.ancestors(),
                                            self.pages)

    @cached_property
    def bilingual_content(self) -> DataFrame:
        return profiles.bilingual_content(self.found, self.content)

    def profiles(self, with_content: bool = True, wanted: DataFrame | None = None) -> DataFrame:
        """Profiles of all paired pages, or only of the ``wanted`` (language,
        id), which are picked before anything is looked up for them."""
        if wanted is not None:
            narrow = Corpus(self.spark, self.location, self.inputs)
            narrow.pages, narrow.memberships, narrow.subcategories = self.pages, self.memberships, self.subcategories
            narrow.found = self.found.join(wanted, ["language", "id"], "left_semi")
            return narrow.profiles(with_content)
        return profiles.page_profiles(self.found, self.direct, self.indirect, self.aliases,
                                      self.bilingual_content if with_content else None)

    @cached_property
    def topics(self) -> DataFrame:
        return profiles.topic_membership(self.found, self.memberships, self.levelled,
                                         self.indirect)

    # -- views ------------------------------------------------------------------
    @cached_property
    def views(self) -> DataFrame:
        return lines.read_page_views(self.inputs.view_line)

    @cached_property
    def view_totals(self) -> DataFrame:
        return views.page_view_totals(self.pages, self.views)

    @cached_property
    def view_totals_via_redirects(self) -> DataFrame:
        return views.page_view_totals_via_redirects(self.pages, self.views, self.redirects())

    @cached_property
    def view_trend(self) -> DataFrame:
        dated = lines.read_page_views(self.inputs.view_line, keep=("file_name",))
        return views.page_view_trend(dated, self.pages, self.redirects())

    @cached_property
    def untranslated(self) -> DataFrame:
        return views.untranslated_pages(self.page, self.inputs.langlink, self.inputs.page_redirect, self.views)

    # -- analysis ---------------------------------------------------------------
    @cached_property
    def divergence(self) -> DataFrame:
        return analysis.category_divergence(self.pairs, self.translated_edges)

    # -- keywords and graph -------------------------------------------------------
    @cached_property
    def _keywords(self):
        return lines.read_keywords(self.inputs.keyword_line)

    @property
    def keywords(self) -> DataFrame:
        return self._keywords[0]

    @property
    def keywords_skipped(self) -> DataFrame:
        """One-row count of keyword lines with too few fields."""
        return self._keywords[1]

    @cached_property
    def _excluded(self):
        return lines.read_excluded_ids(self.inputs.excluded_line)

    @property
    def excluded(self) -> DataFrame:
        return self._excluded[0]

    @property
    def excluded_skipped(self) -> DataFrame:
        """One-row count of excluded-id lines that are not integers."""
        return self._excluded[1]

    @cached_property
    def searched(self) -> DataFrame:
        """The articles that keywords are searched in, materialised once:
        every matching mode reads them several times."""
        return materialise(matching.searched_pages(self.found, self.aliases))

    def hits(self, modes: int = matching.MODE_EXACT, keywords: DataFrame | None = None) -> DataFrame:
        kws = self.keywords if keywords is None else keywords
        content = self.content if modes & matching.MODE_CONTENT else None
        return matching.match_keywords(kws, self.searched, content, modes)

    @cached_property
    def en_categories(self) -> DataFrame:
        """English category pages: id, title."""
        return self.page.filter((F.col("language") == EN) & (F.col("page_namespace") == 14)).select(
            F.col("page_id").alias("id"), F.col("page_title").alias("title"))

    def membership(self, hits: DataFrame) -> DataFrame:
        en_members = self.memberships.filter(F.col("language") == EN)
        return graph.category_membership(graph.page_vertices(hits), en_members,
                                         self.en_categories, self.excluded)

    def unpruned_graph(self, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
        member = self.membership(hits)
        vertices = graph.graph_vertices(graph.keyword_vertices(hits), graph.page_vertices(hits),
                                        member)
        return vertices, graph.graph_edges(graph.match_edges(hits), member)

    @cached_property
    def default_hits(self) -> DataFrame:
        """Exact-title hits of all keywords, materialised once: every graph
        table is built from them."""
        return materialise(self.hits(matching.MODE_EXACT))
