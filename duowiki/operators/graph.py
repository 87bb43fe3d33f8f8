"""The keyword-page-category graph as vertex and edge tables.

Vertices: keywords (``k:<language>:<keyword>``), page pairs (``p:<en_id>``)
and English categories (``c:<id>``).  Edges: page to keyword, one per match
type, and page to category.  A category attached to a single page of the
graph is pruned when the graph is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.session import materialise

BELONGS = "BELONGS_TO_CATEGORY"
MIN_PAGES = 2
STEPS = 8  # steps of a walk in one plan

VERTEX_COLUMNS = {
    "vertex_id": "string", "label": "string", "name": "string", "language": "int",
    "en_id": "bigint", "zh_id": "bigint", "en_title": "string", "zh_title": "string",
    "redirected_titles": "array<string>", "category_id": "bigint", "title": "string",
}
EDGE_COLUMNS = {"src": "string", "dst": "string", "type": "string", "score": "int"}


def _keyword_id(language, keyword):
    return F.concat(F.lit("k:"), language.cast("string"), F.lit(":"), keyword)


def _page_id(en_id):
    return F.concat(F.lit("p:"), en_id.cast("string"))


def _category_id(cid):
    return F.concat(F.lit("c:"), cid.cast("string"))


def keyword_vertices(hits: DataFrame) -> DataFrame:
    """One vertex per (language, keyword) with a hit.
    Columns: vertex_id, label, name, language."""
    return (hits.select("language", "keyword").distinct()
            .select(_keyword_id(F.col("language"), F.col("keyword")).alias("vertex_id"),
                    F.when(F.col("language") == 0, F.lit("EnKeyword"))
                    .otherwise(F.lit("ZhKeyword")).alias("label"),
                    F.col("keyword").alias("name"), F.col("language").cast("int")))


def page_vertices(hits: DataFrame) -> DataFrame:
    """One vertex per matched English page id, merging the English and
    Chinese hits of the pair.
    Columns: vertex_id, en_id, zh_id, en_title, zh_title, redirected_titles."""
    # A page has one row here, not one for every keyword that it holds.
    pages = hits.select("en_id", "zh_id", "language", "title", "redirected_titles").distinct()
    g = pages.groupBy("en_id").agg(
        F.min("zh_id").alias("zh_id"),
        F.min(F.when(F.col("language") == 0, F.col("title"))).alias("en_title"),
        F.min(F.when(F.col("language") == 1, F.struct("zh_id", "title"))).alias("zh"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("redirected_titles"))))
        .alias("redirected_titles"))
    return g.select(_page_id(F.col("en_id")).alias("vertex_id"), "en_id", "zh_id", "en_title",
                    F.col("zh.title").alias("zh_title"), "redirected_titles")


def match_edges(hits: DataFrame) -> DataFrame:
    """One page-to-keyword edge per match type, with the best score.
    Columns: src, dst, type, score."""
    return (hits.groupBy("en_id", "language", "keyword", "match_type")
            .agg(F.max("score").alias("score"))
            .select(_page_id(F.col("en_id")).alias("src"),
                    _keyword_id(F.col("language"), F.col("keyword")).alias("dst"),
                    F.col("match_type").alias("type"), F.col("score").cast("int")))


def category_membership(pages_hit: DataFrame, memberships: DataFrame, categories: DataFrame,
                        excluded: DataFrame) -> DataFrame:
    """The direct English categories of every page vertex, except excluded
    ids.  ``memberships`` has page_id, category_id (English); ``categories``
    has id, title.  Columns: src, dst, type, category_id, category_title."""
    rows = (pages_hit.select(F.col("en_id").alias("page_id"))
            .join(memberships.select("page_id", "category_id"), "page_id")
            .join(excluded.select(F.col("id").alias("category_id")), "category_id", "left_anti")
            .join(categories.select(F.col("id").alias("category_id"),
                                    F.col("title").alias("category_title")),
                  "category_id", "left")
            .select("page_id", "category_id", "category_title").distinct())
    return rows.select(_page_id(F.col("page_id")).alias("src"),
                       _category_id(F.col("category_id")).alias("dst"),
                       F.lit(BELONGS).alias("type"), "category_id", "category_title")


def prune_unshared_categories(membership: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Keep the category edges of categories with at least ``min_pages``
    distinct pages; one pass.  Columns as ``category_membership``."""
    shared = (membership.groupBy("category_id").agg(F.countDistinct("src").alias("n"))
              .filter(F.col("n") >= min_pages).select("category_id"))
    return membership.join(shared, "category_id", "left_semi").select(
        "src", "dst", "type", "category_id", "category_title")


def _conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                       for c, t in columns.items()])


def category_vertices(membership: DataFrame) -> DataFrame:
    """One vertex per category of the membership edges."""
    return (membership.groupBy("category_id").agg(F.min("category_title").alias("title"))
            .select(_category_id(F.col("category_id")).alias("vertex_id"),
                    F.lit("Category").alias("label"), "category_id", "title"))


def graph_vertices(kw_vertices: DataFrame, pg_vertices: DataFrame,
                   membership: DataFrame) -> DataFrame:
    """The vertex table: keywords, pages and the categories of ``membership``.
    Columns: VERTEX_COLUMNS."""
    pages = pg_vertices.withColumn("label", F.lit("Page"))
    return (_conform(kw_vertices, VERTEX_COLUMNS)
            .unionByName(_conform(pages, VERTEX_COLUMNS))
            .unionByName(_conform(category_vertices(membership), VERTEX_COLUMNS)))


def graph_edges(m_edges: DataFrame, membership: DataFrame) -> DataFrame:
    """The edge table: match edges with their score, category edges without.
    Columns: EDGE_COLUMNS."""
    cats = membership.select("src", "dst", "type")
    return _conform(m_edges, EDGE_COLUMNS).unionByName(_conform(cats, EDGE_COLUMNS))


def pruned(vertices: DataFrame, edges: DataFrame, min_pages: int = MIN_PAGES) -> tuple[DataFrame, DataFrame]:
    """Read a stored (unpruned) graph with pruning applied: category edges of
    categories with fewer than ``min_pages`` pages are dropped, and so are
    category vertices left without an edge.  Page and keyword vertices stay."""
    cat_edges = edges.filter(F.col("type") == BELONGS)
    shared = (cat_edges.groupBy("dst").agg(F.countDistinct("src").alias("n"))
              .filter(F.col("n") >= min_pages).select("dst"))
    kept_edges = (edges.filter(F.col("type") != BELONGS)
                  .unionByName(cat_edges.join(shared, "dst", "left_semi")
                               .select(*EDGE_COLUMNS)))
    kept_vertices = (vertices.filter(F.col("label") != "Category")
                     .unionByName(vertices.filter(F.col("label") == "Category")
                                  .join(shared.withColumnRenamed("dst", "vertex_id"),
                                        "vertex_id", "left_semi")
                                  .select(*VERTEX_COLUMNS)))
    return kept_vertices, kept_edges


def merge_into(old_vertices: DataFrame | None, old_edges: DataFrame | None,
               vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a run's graph into a stored one: new vertices and edges are
    added, and the properties of existing ones are overwritten by the run's.
    Identity is vertex_id for vertices and (src, dst, type) for edges; a run's
    graph holds each once, as ``graph_vertices`` and ``graph_edges`` give them."""
    if old_vertices is None:
        return vertices, edges

    def upsert(old: DataFrame, new: DataFrame, keys: list[str], columns) -> DataFrame:
        kept = old.join(new.select(*keys), keys, "left_anti")
        return kept.select(*columns).unionByName(new.select(*columns))

    return (upsert(old_vertices, vertices, ["vertex_id"], list(VERTEX_COLUMNS)),
            upsert(old_edges, edges, ["src", "dst", "type"], list(EDGE_COLUMNS)))


def keyword_connections(edges: DataFrame) -> DataFrame:
    """English and Chinese keyword pairs that reach a common page (through
    match edges) or a common category (through one of their pages' category
    edges), with the number of common vertices of that kind.
    Columns: en_keyword, zh_keyword, via, shared_count."""
    matches = (edges.filter(F.col("type") != BELONGS)
               .select(F.col("src").alias("page"), F.col("dst").alias("kw"))
               .filter(F.col("kw").startswith("k:"))
               .select("page", F.split("kw", ":", 3).alias("k"))
               .select("page", F.get("k", 1).cast("int").alias("language"),
                       F.get("k", 2).alias("keyword")).distinct())
    cats = (edges.filter(F.col("type") == BELONGS)
            .select(F.col("src").alias("page"), F.col("dst").alias("vertex")))
    reach_page = matches.select("language", "keyword", F.col("page").alias("vertex"),
                                F.lit("page").alias("via"))
    reach_cat = (matches.join(cats, "page").select("language", "keyword", "vertex",
                                                   F.lit("category").alias("via")))
    reach = reach_page.unionByName(reach_cat).distinct()
    en = reach.filter(F.col("language") == 0).select(
        F.col("keyword").alias("en_keyword"), "vertex", "via")
    zh = reach.filter(F.col("language") == 1).select(
        F.col("keyword").alias("zh_keyword"), "vertex", "via")
    return (en.join(zh, ["vertex", "via"])
            .groupBy("en_keyword", "zh_keyword", "via")
            .agg(F.count("*").cast("bigint").alias("shared_count")))


def rank_vertices(vertices: DataFrame, edges: DataFrame, restart: float = 0.15, precision: float = 1e-5) -> DataFrame:
    """How closely each vertex is tied to the keywords: the share of time that a
    walk spends there which follows edges in both directions, and begins anew at
    a random keyword with the chance ``restart`` in each step.

    Scores grow from nothing, ``STEPS`` steps to a saved round, until no score
    changes by more than ``precision`` of itself in one.  Edges with a missing
    end are left out.
    Columns: vertex_id, label, title, score."""
    ends = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    known = vertices.select(F.col("vertex_id").alias("b")).distinct()
    both = ends.union(ends.select("b", "a")).filter("a <> b").distinct().join(known, "b", "left_semi")
    both = both.join(known.withColumnRenamed("b", "a"), "a", "left_semi")
    degree = both.groupBy("a").agg(F.count("*").alias("degree"))
    links = materialise(both.join(degree, "a").select("a", F.col("b").alias("vertex_id"), ((1 - restart) / F.col("degree")).alias("weight")))
    starts = vertices.select("vertex_id", F.col("label").isin("EnKeyword", "ZhKeyword").cast("int").alias("keyword"))
    count = starts.agg(F.sum("keyword")).first()[0]
    starts = materialise(starts.select("vertex_id", (F.col("keyword") * restart / (count or 1)).alias("base")))
    scores, moving = starts.select("vertex_id", F.col("base").alias("score")), bool(count)
    while moving:
        for _ in range(STEPS):
            before = scores
            passed = (links.join(scores.withColumnRenamed("vertex_id", "a"), "a").groupBy("vertex_id")
                      .agg(F.sum(F.col("score") * F.col("weight")).alias("passed")))
            scores = starts.join(passed, "vertex_id", "left").select("vertex_id", (F.col("base") + F.coalesce("passed", F.lit(0.0))).alias("score"))
        change = scores.join(before.withColumnRenamed("score", "last"), "vertex_id")
        scores = materialise(change.select("vertex_id", "score", "last"))
        moving = not scores.filter(F.col("score") - F.col("last") > precision * F.col("score")).isEmpty()
        scores = scores.select("vertex_id", "score")
    title = F.coalesce("name", "title", "en_title", "zh_title").alias("title")
    return vertices.join(scores, "vertex_id").select("vertex_id", "label", title, "score")
