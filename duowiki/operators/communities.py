"""Topics that emerge from the links between articles and categories.

Topics are communities of high modularity: groups with more links inside than
their sizes would give by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duowiki.session import materialise, materialise_counted


def _moved(rows: DataFrame, moves: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with communities that ``moves`` (old, new) merged renamed."""
    for c in columns:
        rows = (rows.join(moves.withColumnRenamed("old", c), c, "left")
                .withColumn(c, F.coalesce("new", c)).drop("new"))
    return rows


def _merges(edges: DataFrame, degrees: DataFrame, total: int, resolution: float) -> DataFrame:
    """Merges (old, new) of communities that together raise the modularity.

    Each community picks the neighbour that gains most.  Where two pick each
    other, the larger takes in the smaller, and also the others that picked it and
    would gain even if all of these were in it already.
    """
    def gain(size: Column) -> Column:
        return F.col("weight") * float(total) - F.col("size") * size * resolution

    sides = [degrees.select(F.col("node").alias(end), F.col("degree").cast("double").alias(size)) for end, size in (("a", "size"), ("b", "other_size"))]
    pair = F.least("a", "b"), F.greatest("a", "b")
    best = (edges.join(sides[0], "a").join(sides[1], "b").withColumn("gain", gain(F.col("other_size"))).filter("gain > 0")
            .groupBy("a").agg(F.max(F.struct("gain", -pair[0], -pair[1], "b", "weight", "size", "other_size")).alias("best"))
            .select("a", "best.b", "best.weight", "best.size", "best.other_size"))
    best = materialise(best)
    larger = (F.col("size") > F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("a") < F.col("b")))
    takers = best.filter(larger).select(F.col("a").alias("b"), F.col("b").alias("partner"))
    takers = takers.join(best.select(F.col("a").alias("partner"), "b"), ["partner", "b"], "left_semi")
    joining = best.join(takers, "b")
    sizes = joining.groupBy("b").agg(F.sum("size").alias("joining_size"))
    return (joining.join(sizes, "b").filter((F.col("a") == F.col("partner")) | (gain(F.col("other_size") + F.col("joining_size")) > 0))
            .select(F.col("a").alias("old"), F.col("b").alias("new")))


def communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Group the nodes of a graph between pages and categories: ``links`` has
    page, category (ids that differ between the two) and weight, a whole number.

    Each page starts with the category that it is most closely tied to, and
    communities merge until no merge raises the modularity.  The result depends on
    the links alone.  A higher ``resolution`` gives smaller communities.
    Columns: node, community (the id of one of its categories).
    """
    links = materialise(links.groupBy("page", "category").agg(F.sum("weight").alias("weight")))
    total = 2 * (links.agg(F.sum("weight")).first()[0] or 0)
    pages, categories = (links.groupBy(F.col(c).alias("node")).agg(F.sum("weight").alias("degree")) for c in ("page", "category"))
    tie = F.struct("weight", -F.col("degree"), -F.col("category"))
    first = (links.join(categories.withColumnRenamed("node", "category"), "category").groupBy("page")
             .agg(F.max_by("category", tie).alias("community")))
    first = materialise(first.withColumnRenamed("page", "node").unionByName(categories.select("node", F.col("node").alias("community"))))
    start = first.select(F.col("node").alias("old"), F.col("community").alias("new"))

    ends = links.select(F.col("page").alias("a"), F.col("category").alias("b"), "weight")
    edges, degrees, moves = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")), pages.union(categories), start
    merged, more = categories.select("node", F.col("node").alias("community")), total
    while more:
        edges = materialise(_moved(edges, moves, "a", "b").filter("a <> b").groupBy("a", "b").agg(F.sum("weight").alias("weight")))
        degrees = materialise(_moved(degrees, moves, "node").groupBy("node").agg(F.sum("degree").alias("degree")))
        merged = materialise(_moved(merged, moves, "community"))
        moves, more = materialise_counted(_merges(edges, degrees, total, resolution))
    return first.join(merged.select(F.col("node").alias("community"), F.col("community").alias("last")), "community").select(
        "node", F.col("last").alias("community"))


def topic_communities(pages: DataFrame, found: DataFrame, memberships: DataFrame) -> DataFrame:
    """The topic of each bilingual page and category that has a link to another.

    A page and its counterpart are one node, whose links in both editions count.
    A topic bears the title of its category with most links (ties: smallest id),
    in English where it has one.
    Columns: language, id, type, title, topic_language, topic_id (language and id
    of that category), topic_title, topic_size.
    """
    # English pages have even node numbers, Chinese pages without a counterpart odd ones.
    counterpart = found.filter("language = 1").select("language", "id", (F.col("translation_id") * 2).alias("node"))
    own = F.col("id") * 2 + F.col("language")
    nodes = materialise(pages.select("language", "id", "type", "title").distinct().join(counterpart, ["language", "id"], "left")
                        .withColumn("node", F.coalesce("node", own)))
    ends = nodes.select("language", "id", "node").distinct()
    links = (memberships.join(ends.select("language", F.col("id").alias("page_id"), F.col("node").alias("page")), ["language", "page_id"])
             .join(ends.select("language", F.col("id").alias("category_id"), F.col("node").alias("category")), ["language", "category_id"])
             .select("page", "category", F.lit(1).alias("weight")))
    links = materialise(links)
    grouped = materialise(communities(links))
    members = nodes.join(grouped, "node")
    linked = links.groupBy(F.col("category").alias("node")).agg(F.count("*").alias("links"))
    names = members.join(linked, "node").groupBy("community").agg(
        F.max_by(F.struct("node", "title"), F.struct("links", -F.col("node"), -F.col("language"))).alias("topic"))
    sizes = members.groupBy("community").agg(F.count("*").alias("topic_size"))
    return (members.join(names, "community").join(sizes, "community")
            .select("language", "id", "type", "title", F.pmod("topic.node", F.lit(2)).cast("int").alias("topic_language"),
                    F.shiftright("topic.node", 1).alias("topic_id"),
                    F.col("topic.title").alias("topic_title"), "topic_size"))
