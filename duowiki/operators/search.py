"""Search for word sequences, in texts or in saved postings.

In texts, every stretch of tokens that is as long as some keyword is looked up
in the keyword list, so hits arise where a text is read and needn't be moved.

Postings say which tokens a text holds, and where, and answer any later keyword
list.  There a keyword is looked up by the one of its tokens that the fewest
texts hold, so common words never meet all keywords that share them.  Its other
tokens are then looked up in the texts found so, at the places where they must
stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.functions import tokens
from duowiki.session import materialise, materialise_counted

# A list of this many tokens or keywords takes about 50 MB when it is sent to every task.
BROADCAST_TOKENS = 1_000_000


def postings(docs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The places of every token in the text of ``docs`` (language, id, text
    and, if they have them, further columns that tell texts apart), counted
    from 1; rows that repeat a text change nothing.  With ``only`` (language, token) other tokens are left out before
    anything is shuffled.
    Columns: those of ``docs`` without text, token, positions."""
    keys = [c for c in docs.columns if c != "text"]
    placed = docs.select(*keys, F.posexplode(tokens(F.col("text"))).alias("at", "token"))
    if only is not None:
        placed = placed.join(only, ["language", "token"], "left_semi")
    return placed.groupBy(*keys, "token").agg(F.array_sort(F.collect_set(F.col("at") + 1)).alias("positions"))


def keyword_tokens(keywords: DataFrame) -> DataFrame:
    """The distinct tokens of a keyword list, marked for broadcast if they are
    few.  Columns: language, token."""
    found, rows = materialise_counted(
        keywords.select("language", F.explode(tokens(F.col("keyword"))).alias("token")).distinct())
    return F.broadcast(found) if rows <= BROADCAST_TOKENS else found


def find_keywords(keywords: DataFrame, posted: DataFrame) -> DataFrame:
    """Texts that hold all tokens of a keyword one after the other, in the
    keyword's language.  ``posted`` has language, id, token and positions, of
    the keywords' tokens at least.  A keyword without tokens finds nothing.
    Columns: keyword, language, id."""
    terms = (keywords.select("keyword", "language").distinct().withColumn("terms", tokens(F.col("keyword"))))
    held = posted.groupBy("language", "token").agg(F.count("*").alias("texts"))
    rarest = (terms.select("*", F.posexplode("terms").alias("offset", "token")).join(held, ["language", "token"])
              .groupBy("keyword", "language", "terms")
              .agg(F.min(F.struct("texts", "token", "offset")).alias("rarest"), F.count("*").alias("known"))
              .filter(F.col("known") == F.size("terms"))
              .select("keyword", "language", "terms", "rarest.token", "rarest.offset"))
    found = posted.join(rarest, ["language", "token"])
    one = found.filter(F.size("terms") == 1).select("keyword", "language", "id")
    starts = (found.filter(F.size("terms") > 1)
              .select("keyword", "language", "id", "terms", "offset", F.explode("positions").alias("place"))
              .select("keyword", "language", "id", "terms", (F.col("place") - F.col("offset")).alias("start")))
    rest = (starts.select("keyword", "language", "id", "start", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "token"))
            .join(posted, ["language", "id", "token"])
            .filter(F.array_contains("positions", F.col("start") + F.col("offset")))
            .groupBy("keyword", "language", "id", "start", "size").agg(F.count("*").alias("standing"))
            .filter(F.col("standing") == F.col("size")))
    return one.unionByName(rest.select("keyword", "language", "id").distinct())


def search_texts(keywords: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts that hold all tokens of a keyword one after the other, in the
    keyword's language.  ``docs`` has language, id, text and any further columns;
    repeated rows change nothing.  A keyword without tokens finds nothing.
    Columns: keyword, those of ``docs`` without text."""
    phrases, rows = materialise_counted(
        keywords.select("language", "keyword", tokens(F.col("keyword")).alias("terms")).distinct()
        .select("language", "keyword", F.array_join("terms", " ").alias("phrase"), F.size("terms").alias("length"))
        .filter(F.col("length") > 0))
    lengths = phrases.groupBy("language").agg(F.collect_set("length").alias("lengths"))
    keys = [c for c in docs.columns if c != "text"]
    # Small texts can give very many hits, so they are dealt to all tasks whatever their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = (docs.repartition(tasks, "language", "id").distinct()
                 .select(*keys, tokens(F.col("text")).alias("words")).join(F.broadcast(lengths), "language")
                 .select(*keys, "words", F.explode("lengths").alias("length")).filter(F.size("words") >= F.col("length"))
                 .select(*keys, F.transform(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                                            lambda at: F.array_join(F.slice("words", at, F.col("length")), " ")).alias("phrases"))
                 .select(*keys, F.explode_outer(F.array_distinct("phrases")).alias("phrase")))
    listed = phrases.select("language", "keyword", "phrase")
    return (stretches.join(F.broadcast(listed) if rows <= BROADCAST_TOKENS else listed, ["language", "phrase"])
            .select("keyword", *keys))


def search_index(keywords: DataFrame, index: DataFrame, field: str) -> DataFrame:
    """As ``find_keywords``, over one field of a saved index."""
    wanted = (index.filter(F.col("field") == field).join(keyword_tokens(keywords), ["language", "token"], "left_semi")
              .select("language", F.col("page_id").alias("id"), "token", "positions"))
    return find_keywords(keywords, materialise(wanted))


def index_pages(titles: DataFrame, texts: DataFrame) -> DataFrame:
    """The word index of page titles and texts, both with language, id, text.
    Columns: language, page_id, field, token, positions."""
    docs = titles.withColumn("field", F.lit("title")).unionByName(texts.withColumn("field", F.lit("content")))
    return postings(docs).select("language", F.col("id").alias("page_id"), "field", "token", "positions")
