"""Whole jobs that read the raw inputs, save derived tables into a table
store and return the rows they computed.

Every job takes the input folder and a ``TableStore``; ``force`` decides
whether an existing table is replaced.  Counts of skipped input lines are
returned in a report dictionary next to the rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.operators import analysis, corpus, graph, hierarchy, hierarchy_update, matching, profiles, search, views
from duowiki.plans.corpus import Corpus
from duowiki.session import materialise
from duowiki.sources import dump, lines, sinks
from duowiki.sources.store import TableStore
from duowiki.sources.tables import read_source_tables

log = logging.getLogger("duowiki")


def _count(df: DataFrame) -> int:
    return int(df.collect()[0][0])


def build_bilingual_corpus(spark: SparkSession, location: str, store: TableStore,
                           force: bool = False) -> tuple[DataFrame, dict]:
    """Validate the dumps, build the bilingual corpus and save the tables
    pages, page_categories and category_subcategories.  Existing tables are
    kept unless ``force``.  Returns the freshly computed page rows."""
    counts = read_source_tables(spark, location)
    c = Corpus(spark, location)
    written = {
        "pages": store.write(c.pages, "pages", force),
        "page_categories": store.write(c.memberships, "page_categories", force),
        "category_subcategories": store.write(c.subcategories, "category_subcategories", force),
    }
    report = {"written": written,
              "input_rows": {(r.language, r.table_name): r.row_count for r in counts.collect()}}
    log.info("build_bilingual_corpus: %s", report)
    return c.pages, report


def _saved_corpus(spark: SparkSession, location: str, store: TableStore) -> None:
    if not (store.exists("pages") and store.exists("page_categories")
            and store.exists("category_subcategories")):
        build_bilingual_corpus(spark, location, store, force=False)


PAGE_COLUMNS = ["id", "language", "type", "title", "translation"]


def level_category_hierarchy(spark: SparkSession, location: str, store: TableStore,
                             force: bool = False) -> tuple[DataFrame, dict]:
    """Level the saved corpus from the roots, add the level column to the
    saved pages table and save main_category_subcategories (kept unless
    ``force``).  Returns the ancestor rows."""
    _saved_corpus(spark, location, store)
    saved = store.read("pages")
    edges = store.read("category_subcategories")
    roots = Corpus(spark, location).roots
    levelled = hierarchy.category_levels(saved.select(*PAGE_COLUMNS), edges, roots)
    rest = [c for c in saved.columns if c not in PAGE_COLUMNS and c != "level"]
    with_level = saved.select(*PAGE_COLUMNS, *rest).join(
        levelled.select("language", "id", "level"), ["language", "id"], "left")
    store.write(with_level.select(*PAGE_COLUMNS, "level", *rest), "pages", force=True)
    ancestors = hierarchy.category_ancestors(levelled, edges, roots)
    written = store.write(ancestors, "main_category_subcategories", force)
    return ancestors, {"written": written}


def save_hierarchy(pages: DataFrame, edges: DataFrame, roots: DataFrame, store: TableStore) -> None:
    """Search the whole category graph and save what ``update_hierarchy`` needs:
    hierarchy_edges, hierarchy_levels (of all categories reached, also those
    outside ``pages``), hierarchy_pages and hierarchy_ancestors."""
    levels = hierarchy.reached_levels(edges, roots)
    levelled = hierarchy.with_levels(pages, levels)
    store.write(edges, "hierarchy_edges", force=True)
    store.write(levels, "hierarchy_levels", force=True)
    store.write(levelled.filter("type = 1").select("language", "id", "level"), "hierarchy_pages", force=True)
    store.write(hierarchy.category_ancestors(levelled, edges, roots), "hierarchy_ancestors", force=True)


def update_hierarchy(pages: DataFrame, edges: DataFrame, roots: DataFrame, store: TableStore) -> tuple[DataFrame, dict]:
    """Bring the saved hierarchy up to date with a new dump's pages and edges
    and report the categories whose level changed.  The roots must be those it
    was saved with.  Running it again with the same dump reports nothing.
    Columns: language, id, title, old_level, new_level."""
    def plain(rows: DataFrame) -> DataFrame:
        return rows.select("language", F.col("category_id").alias("src"), F.col("subcategory_id").alias("dst")).distinct()

    new_edges = materialise(plain(edges))
    added, removed = hierarchy_update.edge_changes(plain(store.read("hierarchy_edges")), new_edges)
    levels = hierarchy_update.update_levels(store.read("hierarchy_levels"), new_edges, added, removed)
    before = store.read("hierarchy_pages").select("language", "id", "level")
    categories = pages.filter("type = 1").select("language", "id", "title").distinct()
    after = materialise(categories.join(levels, ["language", "id"], "left").select("language", "id", "level"))
    ancestors = hierarchy_update.update_ancestors(store.read("hierarchy_ancestors"), before, after, new_edges, added, removed, roots)
    changes = materialise(hierarchy_update.level_changes(before, after).join(categories, ["language", "id"])
                          .select("language", "id", "title", "old_level", "new_level"))
    store.write(ancestors, "hierarchy_ancestors", force=True)
    store.write(levels, "hierarchy_levels", force=True)
    store.write(after, "hierarchy_pages", force=True)
    store.write(edges, "hierarchy_edges", force=True)  # last: until then a new run finds the same changes
    return changes, {}


def distinct_titles_any_period(spark: SparkSession, location: str, store: TableStore) -> tuple[DataFrame, dict]:
    """Save a summary of each day's viewed titles as title_sketches (kept if it
    exists) and estimate every period between two days from the summaries."""
    logs = lines.read_page_views(Corpus(spark, location).inputs.view_line, keep=("file_name",))
    written = store.write(views.title_sketches(logs), "title_sketches")
    return views.distinct_titles_by_period(store.read("title_sketches")), {"written": written}


def build_redirect_table(spark: SparkSession, location: str, store: TableStore,
                         force: bool = False) -> tuple[DataFrame, dict]:
    """Build the redirect table of the saved corpus and save it as
    redirections (kept unless ``force``)."""
    _saved_corpus(spark, location, store)
    c = Corpus(spark, location)
    pages = store.read("pages").select(*PAGE_COLUMNS)
    rows = corpus.redirect_table(pages, c.page, c.inputs.page_redirect)
    return rows, {"written": store.write(rows, "redirections", force)}


def build_translation_tables(spark: SparkSession, location: str,
                             store: TableStore) -> tuple[DataFrame, dict]:
    """Save the page pairs (pages2) and the memberships annotated with the
    category's translated id (page_categories2); both are replaced."""
    _saved_corpus(spark, location, store)
    pages = store.read("pages").select(*PAGE_COLUMNS)
    pairs = corpus.translation_pairs(pages)
    translated = corpus.translated_category_edges(store.read("page_categories"), pairs)
    store.write(pairs, "pages2", force=True)
    store.write(translated, "page_categories2", force=True)
    return translated, {}


def load_page_content(spark: SparkSession, location: str, store: TableStore,
                      force: bool = False) -> tuple[DataFrame, dict]:
    """Extract the texts of corpus pages from the stored responses and save
    them as page_content (kept unless ``force``).  Bad bodies are counted."""
    _saved_corpus(spark, location, store)
    c = Corpus(spark, location)
    pages = store.read("pages").select("language", F.col("id").alias("page_id"))
    rows = c.content.join(pages, ["language", "page_id"], "left_semi")
    written = store.write(rows, "page_content", force)
    report = {"written": written, "skipped_bodies": _count(c.content_skipped)}
    log.info("load_page_content: %s", report)
    return rows, report


def link_hashtags_job(spark: SparkSession, location: str,
                      store: TableStore) -> tuple[DataFrame, dict]:
    """Read both tag lists, link them to the corpus and replace the tables
    hashtags and hashtag_links."""
    c = Corpus(spark, location)
    tags, skipped = lines.read_hashtags(c.inputs.hashtag_line)
    tags = materialise(tags)
    links = matching.link_hashtags(tags, c.pages)
    store.write(tags, "hashtags", force=True, partition_by=("source",))
    store.write(links, "hashtag_links", force=True, partition_by=("source",))
    report = {"skipped_lines": _count(skipped)}
    log.info("link_hashtags_job: %s", report)
    return links, report


def total_page_views(spark: SparkSession, location: str, store: TableStore,
                     view_lines: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Count the views of every log file not counted before into the saved
    pages table's view_count.

    Counts per file and title, and the names of the counted files, are appended
    together as one batch of the append-only table view_counts_by_title.  Titles
    are credited to pages on reading, so a rebuilt corpus loses no views, and a file is
    marked processed exactly when its counts are saved, and a run writes only
    the files it counted; a re-run over the same files finds nothing new and
    leaves the counts unchanged.  The processed file names are also saved as
    view_files.
    """
    _saved_corpus(spark, location, store)
    c = Corpus(spark, location)
    logs = c.inputs.view_line if view_lines is None else view_lines
    saved = store.read("pages")
    pages = saved.select(*PAGE_COLUMNS)
    old = store.read_all("view_counts_by_title")
    fresh = logs
    if old is not None:
        done = old.select("file_name").distinct()
        fresh = logs.join(done, "file_name", "left_anti")
    parsed = lines.read_page_views(fresh, keep=("file_name",))
    per_file = parsed.groupBy("file_name", "language", "title").agg(
        F.sum("views").cast("bigint").alias("views"))
    markers = fresh.select("file_name").distinct().select(
        "file_name", F.lit(None).cast("int").alias("language"),
        F.lit(None).cast("string").alias("title"), F.lit(0).cast("bigint").alias("views"))
    batch = store.append(per_file.unionByName(markers), "view_counts_by_title")
    counted = store.read_all("view_counts_by_title")
    totals = (counted.filter(F.col("title").isNotNull()).groupBy("language", "title")
              .agg(F.sum("views").alias("views"))
              .join(views.credited_by_title(pages), ["language", "title"])
              .groupBy("language", "id").agg(F.sum("views").alias("view_count")))
    rest = [col for col in saved.columns if col not in PAGE_COLUMNS and col != "view_count"]
    updated = (saved.select(*PAGE_COLUMNS, *rest).join(totals, ["language", "id"], "left")
               .select(*PAGE_COLUMNS, *rest,
                       F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count")))
    store.write(updated, "pages", force=True)
    store.write(counted.select("file_name").distinct(), "view_files", force=True, partition_by=())
    result = store.read("pages").select(*PAGE_COLUMNS, "view_count")
    return result, {"batch": batch}


def quarantine_view_lines(spark: SparkSession, location: str,
                          path: str) -> tuple[DataFrame, dict]:
    """Set aside the malformed view-log lines: write them, partitioned by
    reason, under ``path`` and report how many lines each reason holds."""
    rows = lines.quarantine_view_lines(Corpus(spark, location).inputs.view_line)
    rows.write.mode("errorifexists").partitionBy("reason").parquet(path)
    saved = (spark.read.schema("file_name string, line string, reason string").parquet(path)
             .select("file_name", "line", "reason"))
    counts = {r.reason: r["count"] for r in saved.groupBy("reason").count().collect()}
    log.info("quarantine_view_lines: %s", counts)
    return saved, {"lines_per_reason": counts}


def category_divergence_report(spark: SparkSession, location: str, store: TableStore,
                               csv_path: str) -> tuple[DataFrame, dict]:
    """Build the translation tables, compare each paired article's categories,
    write the comparison as CSV and report the summary counts."""
    translated, _ = build_translation_tables(spark, location, store)
    pairs = store.read("pages2")
    rows = analysis.category_divergence(pairs, store.read("page_categories2"))
    rows = materialise(rows)
    sinks.write_divergence_csv(rows, csv_path, analysis.DIVERGENCE_COLUMNS)
    summary = analysis.divergence_summary(rows).collect()[0].asDict()
    log.info("category_divergence_report: %s", summary)
    return rows, {"summary": summary}


def hot_page_report(spark: SparkSession, location: str, report_path: str) -> tuple[DataFrame, dict]:
    """Read the trending list, enrich each known page and write the
    pipe-separated report in input order."""
    c = Corpus(spark, location).settled()
    hot, skipped = lines.read_hot_pages(c.inputs.hot_page_line)
    enriched = profiles.enrich_hot_pages(hot, c.profiles(with_content=False, wanted=profiles.english_ids(hot)))
    report_lines = materialise(profiles.hot_page_report_lines(enriched))
    sinks.write_lines(report_lines, "report_line", "line_no", report_path)
    report = {"skipped_lines": _count(skipped)}
    log.info("hot_page_report: %s", report)
    return report_lines, report


def build_hot_page_list(spark: SparkSession, location: str, path: str) -> tuple[DataFrame, dict]:
    """Make the trending-page list from the view logs and write it below
    ``path``, in the layout that ``hot_page_report`` reads."""
    hot = materialise(views.hot_page_list(Corpus(spark, location).view_trend))
    sinks.write_lines(hot, "line", "page_id", path)
    return hot, {}


# What the dump tables have in common, by table: namespace, title and kind.
_REFERENCES = {
    "page": ("page_id", "page_namespace", "page_title", None),
    "categorylinks": ("cl_from", None, "cl_to", "cl_type"),
    "langlinks": ("ll_from", None, "ll_title", "ll_lang"),
    "redirect": ("rd_from", "rd_namespace", "rd_title", None),
}


def import_sql_dumps(spark: SparkSession, dumps: dict[tuple[int, str], str],
                     store: TableStore) -> tuple[DataFrame, dict]:
    """Load dump files, named by (language, dump table), into one typed table
    per dump table, and replace those in the store.  Returns the saved rows of
    all tables in one layout: source, language, id, namespace, title, kind."""
    loaded = []
    for table, fields in _REFERENCES.items():
        parts = [dump.read_sql_dump(spark, path, table, language=language)
                 for (language, name), path in sorted(dumps.items()) if name == table]
        if not parts:
            continue
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        store.write(rows, table, force=True)
        columns = [F.lit(None) if field is None else F.col(field) for field in fields]
        loaded.append(store.read(table).select(
            F.lit(table).alias("source"), F.col("language").cast("int").alias("language"),
            *[c.cast(kind).alias(name) for c, name, kind in
              zip(columns, ("id", "namespace", "title", "kind"), ("bigint", "int", "string", "string"))]))
    result = loaded[0]
    for part in loaded[1:]:
        result = result.unionByName(part)
    return result, {"tables": len(loaded)}


def build_search_index(spark: SparkSession, location: str, store: TableStore,
                       force: bool = False) -> tuple[DataFrame, dict]:
    """Index the words of all searched articles' titles and texts and save the
    index as search_index (kept unless ``force``).  Rows are sorted by token, so
    a search reads only the parts of the files that can hold its tokens.
    Returns the saved index; ``search_saved_index`` searches it."""
    c = Corpus(spark, location)
    articles = c.found.filter(F.col("type") == 0).select("language", "id", "title").distinct()
    articles = materialise(articles)
    index = search.index_pages(matching.page_titles(articles), matching.page_texts(articles, c.content))
    by_token = index.repartitionByRange("language", "field", "token", "page_id").sortWithinPartitions("field", "token", "page_id")
    written = store.write(by_token, "search_index", force)
    return store.read("search_index").select(*index.columns), {"written": written}


def search_saved_index(spark: SparkSession, location: str, store: TableStore, keywords: DataFrame) -> DataFrame:
    """The pages whose title or text holds a keyword (keyword, language), from
    the saved index.  No text is read or split."""
    return matching.match_index(keywords, Corpus(spark, location).searched, store.read("search_index"))


def store_graph(store: TableStore, vertices: DataFrame, edges: DataFrame,
                rebuild: bool = False) -> None:
    """Upsert a graph into the store's graph_vertices and graph_edges tables
    (unpruned), writing a new snapshot of both; ``rebuild`` starts from an
    empty graph.  Merging the same graph again leaves the rows unchanged."""
    old_v = old_e = None
    if not rebuild and store.exists("graph_vertices") and store.exists("graph_edges"):
        old_v, old_e = store.read("graph_vertices"), store.read("graph_edges")
    new_v, new_e = graph.merge_into(old_v, old_e, vertices, edges)
    store.write(new_v, "graph_vertices", force=True, partition_by=())
    store.write(new_e, "graph_edges", force=True, partition_by=())


def read_graph(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The stored graph with pruning applied."""
    return graph.pruned(store.read("graph_vertices"), store.read("graph_edges"))


def build_keyword_graph(spark: SparkSession, location: str, store: TableStore, rebuild: bool = False,
                        modes: int = matching.MODE_EXACT) -> tuple[DataFrame, dict]:
    """Match the keyword lists to pages by the matching ``modes``, save the hits
    as keyword_hits, build the graph, merge it into the store unpruned and return
    the stored edges read with pruning."""
    c = Corpus(spark, location)
    report = {"skipped_keyword_lines": _count(c.keywords_skipped),
              "skipped_id_lines": _count(c.excluded_skipped)}
    store.write(c.hits(modes), "keyword_hits", force=True, partition_by=())
    vertices, edges = c.unpruned_graph(store.read("keyword_hits"))
    store_graph(store, vertices, edges, rebuild)
    log.info("build_keyword_graph: %s", report)
    return read_graph(store)[1], report


def merge_graph(spark: SparkSession, location: str, store: TableStore) -> tuple[DataFrame, dict]:
    """Rebuild the store from the English keywords' graph, then merge the
    graph of all keywords twice; the stored graph equals the graph of all
    keywords."""
    c = Corpus(spark, location)
    english = c.keywords.filter(F.col("language") == 0)
    en_hits = materialise(c.hits(keywords=english))
    store_graph(store, *c.unpruned_graph(en_hits), rebuild=True)
    all_hits = c.default_hits
    store_graph(store, *c.unpruned_graph(all_hits))
    store_graph(store, *c.unpruned_graph(all_hits))
    return read_graph(store)[1], {"versions": store.version_count("graph_edges")}
