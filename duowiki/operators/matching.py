"""Linking hashtags and keywords to bilingual pages.

Text search is a join on tokens (see ``search``), never a ``contains`` predicate,
which Spark can only plan as a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duowiki.functions import loose_form, normal_form, title_key
from duowiki.operators.search import search_index, search_texts

EXACT = "EXACT_MATCH_TITLE"
PARTIAL = "PARTIAL_MATCH_TITLE"
CONTENT = "PARTIAL_MATCH_CONTENT"
MODE_EXACT, MODE_PARTIAL, MODE_CONTENT = 1, 2, 4

HIT_COLUMNS = ["keyword", "language", "match_type", "en_id", "zh_id", "title", "score",
               "redirected_titles"]


def link_hashtags(hashtags: DataFrame, pages: DataFrame, accents: bool = True) -> DataFrame:
    """Link each tag to the page of any language or type whose title key
    equals the tag's key, taking the smallest (language, type, id).  With
    ``accents`` false accents don't matter.  The link keeps the tag's own text;
    unmatched tags give no row.
    Columns: source, hashtag_id, wiki_page_id, language, wiki_page_title, score."""
    best = (pages.groupBy(title_key(F.col("title"), accents).alias("key"))
            .agg(F.min(F.struct("language", "type", "id")).alias("p")))
    return (hashtags.withColumn("key", title_key(F.col("name"), accents)).join(best, "key")
            .select("source", F.col("id").alias("hashtag_id"),
                    F.col("p.id").alias("wiki_page_id"), F.col("p.language").alias("language"),
                    F.col("name").alias("wiki_page_title"), F.lit(1).alias("score")))


def suggest_hashtag_links(hashtags: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """For tags without a link, the page whose title differs least once case,
    accents, spaces and signs are ignored: by at most two characters, and at
    most a quarter of the tag's.  Ties go to the smallest (language, type, id).

    A tag is cut into one part more than it may have errors, so a title that
    fits holds one of the parts unchanged, at most that many places away.  Tags
    and titles are joined on these parts and their lengths, and only then
    compared as a whole.
    Columns: source, hashtag_id, name, wiki_page_id, language, title, distance."""
    def form(col: str) -> Column:
        return F.regexp_replace(loose_form(F.col(col)), r"[^\p{L}\p{N}]", "")

    tags = (hashtags.select("source", F.col("id").alias("hashtag_id"), "name")
            .join(links.select("source", "hashtag_id"), ["source", "hashtag_id"], "left_anti")
            .withColumn("tag_form", form("name")).filter(F.col("tag_form") != ""))
    length = F.length("tag_form")
    forms = tags.select("tag_form", length.alias("length"), F.least(F.lit(2), F.floor(length / 4)).cast("int").alias("errors")).distinct()
    first = lambda part: F.floor(part * F.col("length") / (F.col("errors") + 1)).cast("int")
    parts = (forms.withColumn("part", F.explode(F.sequence(F.lit(0), "errors")))
             .withColumn("start", first(F.col("part"))).withColumn("end", first(F.col("part") + 1))
             .select("*", F.substring("tag_form", F.col("start") + 1, F.col("end") - F.col("start")).alias("piece")))
    # The places where titles must hold the parts, for every tag length that occurs.
    places = (parts.select("length", "errors", "part", "start", "end").distinct()
              .select("*", F.explode(F.sequence(-F.col("errors"), "errors")).alias("longer"))
              .select("*", F.explode(F.sequence(-F.col("errors"), "errors")).alias("shift"))
              .filter((F.col("start") + F.col("shift") >= 0) & (F.col("length") + F.col("longer") > 0))
              .withColumn("title_length", F.col("length") + F.col("longer")))
    titles = pages.withColumn("form", form("title")).groupBy("form").agg(F.min(F.struct("language", "type", "id", "title")).alias("page"))
    held = (titles.select("form", F.length("form").alias("title_length")).join(places, "title_length")
            .select("form", "length", "part", F.substring("form", F.col("start") + F.col("shift") + 1, F.col("end") - F.col("start")).alias("piece"))
            .distinct())
    near = (parts.select("tag_form", "length", "errors", "part", "piece").join(held, ["length", "part", "piece"])
            .select("tag_form", "form", "errors").distinct()
            .withColumn("distance", F.levenshtein("tag_form", "form")).filter(F.col("distance") <= F.col("errors")))
    best = (near.join(titles, "form").groupBy("tag_form").agg(F.min(F.struct("distance", "page")).alias("best")))
    return tags.join(best, "tag_form").select(
        "source", "hashtag_id", "name", F.col("best.page.id").alias("wiki_page_id"), "best.page.language", "best.page.title", "best.distance")


def searched_pages(found: DataFrame, aliases: DataFrame) -> DataFrame:
    """The paired articles keywords are searched in, with both ids placed by
    language and their alias titles.
    Columns: language, id, title, en_id, zh_id, redirected_titles."""
    arts = found.filter(F.col("type") == 0)
    en = F.col("language") == 0
    return (arts.join(aliases.select("language", "id", F.col("aliases").alias("redirected_titles")),
                      ["language", "id"], "left")
            .select("language", "id", "title",
                    F.when(en, F.col("id")).otherwise(F.col("translation_id")).alias("en_id"),
                    F.when(en, F.col("translation_id")).otherwise(F.col("id")).alias("zh_id"),
                    F.coalesce("redirected_titles", F.array().cast("array<string>"))
                    .alias("redirected_titles")))


def _as_hits(matched: DataFrame, match_type: str) -> DataFrame:
    return matched.select("keyword", "language", F.lit(match_type).alias("match_type"),
                          "en_id", "zh_id", "title", F.lit(1).alias("score"), "redirected_titles")


def _hits(matched: DataFrame, searched: DataFrame, match_type: str) -> DataFrame:
    return _as_hits(matched.join(searched, ["language", "id"]), match_type)


def match_title_exact(keywords: DataFrame, searched: DataFrame) -> DataFrame:
    """Pages whose whole title, in normal form, is the keyword's normal form,
    in the keyword's language.  Columns: HIT_COLUMNS."""
    kw = keywords.select("keyword", "language").distinct().withColumn(
        "norm", normal_form(F.col("keyword")))
    titles = searched.select("language", "id", normal_form(F.col("title")).alias("norm"))
    matched = kw.join(titles, ["language", "norm"]).select("keyword", "language", "id")
    return _hits(matched, searched, EXACT)


def page_titles(searched: DataFrame) -> DataFrame:
    """The titles of the searched pages, as texts."""
    return searched.select("language", "id", F.col("title").alias("text"))


def page_texts(searched: DataFrame, content: DataFrame) -> DataFrame:
    """The texts of the searched pages that have one."""
    return (content.select("language", F.col("page_id").alias("id"), F.col("content").alias("text"))
            .join(searched.select("language", "id"), ["language", "id"], "left_semi"))


def match_title_partial(keywords: DataFrame, searched: DataFrame) -> DataFrame:
    """Pages whose title contains the keyword's tokens consecutively.
    Columns: HIT_COLUMNS."""
    return _as_hits(search_texts(keywords, searched.withColumn("text", F.col("title"))), PARTIAL)


def match_content(keywords: DataFrame, searched: DataFrame, content: DataFrame) -> DataFrame:
    """Pages whose text contains the keyword's tokens consecutively; pages
    without text are never hit.  Columns: HIT_COLUMNS."""
    texts = page_texts(searched, content).join(searched, ["language", "id"])
    return _as_hits(search_texts(keywords, texts), CONTENT)


def match_index(keywords: DataFrame, searched: DataFrame, index: DataFrame) -> DataFrame:
    """The hits of ``match_title_partial`` and ``match_content`` together, from a
    saved word index instead of the texts.  Columns: HIT_COLUMNS."""
    return (_hits(search_index(keywords, index, "title"), searched, PARTIAL)
            .unionByName(_hits(search_index(keywords, index, "content"), searched, CONTENT)))


def match_keywords(keywords: DataFrame, searched: DataFrame, content: DataFrame | None = None,
                   modes: int = MODE_EXACT) -> DataFrame:
    """Union of the matching modes selected by the bit mask ``modes``
    (1 exact title, 2 partial title, 4 content).  Columns: HIT_COLUMNS."""
    parts = []
    if modes & MODE_EXACT:
        parts.append(match_title_exact(keywords, searched))
    if modes & MODE_PARTIAL:
        parts.append(match_title_partial(keywords, searched))
    if modes & MODE_CONTENT:
        if content is None:
            raise ValueError("content matching needs the page texts")
        parts.append(match_content(keywords, searched, content))
    if not parts:
        raise ValueError("modes selects no matching mode")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hashtag_topic_counts(links: DataFrame, topics: DataFrame, pages: DataFrame) -> DataFrame:
    """How many linked hashtags, and how many distinct linked articles, fall
    under each top-level topic, per tag source.  ``topics`` maps articles to
    their top-level topics (language, root_id, page_id); a tag whose article
    sits under several topics counts in each.
    Columns: source, language, root_id, title, tag_count, page_count."""
    under = links.select("source", "language", F.col("wiki_page_id").alias("page_id")).join(
        topics, ["language", "page_id"])
    names = pages.select("language", F.col("id").alias("root_id"), "title")
    return (under.groupBy("source", "language", "root_id")
            .agg(F.count("*").alias("tag_count"), F.countDistinct("page_id").alias("page_count"))
            .join(names, ["language", "root_id"], "left")
            .select("source", "language", "root_id", "title", F.col("tag_count").cast("bigint"),
                    F.col("page_count").cast("bigint")))
