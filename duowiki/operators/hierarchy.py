"""The category hierarchy: levels from the roots, level-2 ancestors, closure
and cycles of the subcategory graph.

All of them are breadth-first searches written as a loop of joins.  Each
round's new rows are checkpointed (to the session's reliable checkpoint
folder), so the plan of round n does not carry the lineage of rounds 1..n-1
and a lost executor only recomputes one round.  The loop stops when a round
finds nothing new; the driver only holds the round counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.session import materialise, materialise_counted

MAX_LEVEL = 7


def _settle(df: DataFrame) -> DataFrame:
    """Materialise one round and cut its lineage."""
    return materialise(df)


def _edge_list(edges: DataFrame) -> DataFrame:
    return edges.select("language", F.col("category_id").alias("src"),
                        F.col("subcategory_id").alias("dst")).distinct()


def reached_levels(edges: DataFrame, roots: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Shortest level of every category reachable from the roots.

    Level 1 is the roots; a category first reached after n edges has level
    n + 1.  Visited categories are never expanded again, so cycles end.
    Columns: language, id, level.
    """
    e = _settle(_edge_list(edges))
    frontier = _settle(roots.select("language", "id").distinct()
                       .withColumn("level", F.lit(1)))
    rounds = [frontier]
    for level in range(2, max_level + 1):
        visited = rounds[0]
        for r in rounds[1:]:
            visited = visited.unionByName(r)
        nxt = (frontier.select("language", F.col("id").alias("src"))
               .join(e, ["language", "src"])
               .select("language", F.col("dst").alias("id")).distinct()
               .join(visited.select("language", "id"), ["language", "id"], "left_anti")
               .withColumn("level", F.lit(level)))
        nxt, size = materialise_counted(nxt)
        if size == 0:
            break
        rounds.append(nxt)
        frontier = nxt
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def category_levels(pages: DataFrame, edges: DataFrame, roots: DataFrame,
                    max_level: int = MAX_LEVEL) -> DataFrame:
    """Add ``level`` to the page table: the category's shortest distance
    from its language's roots plus one, up to ``max_level``.

    Articles, unreachable and deeper categories get null.  The search runs
    over all edges, including those through categories outside the table.
    The result is materialised, since every later hierarchy step reads it.
    Columns: id, language, type, title, translation, level.
    """
    return with_levels(pages, reached_levels(edges, roots, max_level))


def with_levels(pages: DataFrame, levels: DataFrame) -> DataFrame:
    """As ``category_levels``, from the rows of ``reached_levels``."""
    return _settle(pages.join(levels, ["language", "id"], "left")
                   .select("id", "language", "type", "title", "translation",
                           F.when(F.col("type") == 1, F.col("level")).cast("int").alias("level")))


def category_ancestors(levelled: DataFrame, edges: DataFrame, roots: DataFrame,
                       carry: str = "one", max_level: int = MAX_LEVEL) -> DataFrame:
    """Level-2 ancestors of the categories at levels 3..max_level.

    Only edges that go down exactly one level are followed.  A category gets
    one row per level-2 ancestor carried by its parents; with ``carry='one'``
    it passes only the smallest of them on to its own children, with
    ``carry='all'`` every one.  The root of a level-2 ancestor is the
    smallest root with an edge to it.  ``levelled`` is read several times,
    so pass a materialised table (``category_levels`` returns one).
    Columns: l1_category_id, l2_category_id, language, level, subcategory_id.
    """
    if carry not in ("one", "all"):
        raise ValueError("carry must be 'one' or 'all'")
    lv = levelled.filter((F.col("type") == 1) & F.col("level").isNotNull()).select(
        "language", "id", "level")
    e = _settle(_edge_list(edges))
    parent_lv = lv.select("language", F.col("id").alias("src"), F.col("level").alias("src_level"))
    child_lv = lv.select("language", F.col("id").alias("dst"), F.col("level").alias("dst_level"))
    down = (e.join(parent_lv, ["language", "src"]).join(child_lv, ["language", "dst"])
            .filter(F.col("dst_level") == F.col("src_level") + 1)
            .select("language", "src", "dst", F.col("dst_level").alias("level")))
    down = _settle(down.filter(F.col("level") >= 3))

    root_ids = roots.select("language", F.col("id").alias("src")).distinct()
    level2 = lv.filter(F.col("level") == 2).select("language", F.col("id").alias("dst"))
    root_of = (e.join(root_ids, ["language", "src"], "left_semi")
               .join(level2, ["language", "dst"], "left_semi")
               .groupBy("language", F.col("dst").alias("l2_category_id"))
               .agg(F.min("src").alias("l1_category_id")))

    carried = lv.filter(F.col("level") == 2).select(
        "language", F.col("id").alias("src"), F.col("id").alias("l2_category_id"))
    found = []
    for level in range(3, max_level + 1):
        step = (down.filter(F.col("level") == level)
                .join(carried, ["language", "src"])
                .select("language", F.col("dst").alias("subcategory_id"), "l2_category_id")
                .distinct())
        step, size = materialise_counted(step.withColumn("level", F.lit(level)))
        if size == 0:
            break
        found.append(step)
        if carry == "one":
            carried = step.groupBy("language", F.col("subcategory_id").alias("src")).agg(
                F.min("l2_category_id").alias("l2_category_id"))
        else:
            carried = step.select("language", F.col("subcategory_id").alias("src"),
                                  "l2_category_id")
    if not found:
        return (root_of.limit(0).select(
            F.col("l1_category_id").cast("bigint"), F.col("l2_category_id").cast("bigint"),
            F.col("language").cast("int"), F.lit(0).alias("level"),
            F.lit(0).cast("bigint").alias("subcategory_id")))
    rows = found[0]
    for step in found[1:]:
        rows = rows.unionByName(step)
    return (rows.join(root_of, ["language", "l2_category_id"], "left")
            .select("l1_category_id", "l2_category_id", "language",
                    F.col("level").cast("int").alias("level"), "subcategory_id"))


def category_closure(edges: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair of the subcategory graph with the
    least number of edges between them; no depth limit.

    Semi-naive iteration: round d extends only the pairs first found in
    round d - 1 by one edge and keeps the pairs not seen before.  There are as
    many rounds as the longest distance, so no table is broadcast in them: each
    broadcast would pass through the driver.
    Columns: language, ancestor_id, descendant_id, distance.
    """
    e = _settle(_edge_list(edges))
    delta = _settle(e.withColumn("distance", F.lit(1)))
    found = [delta]
    distance = 1
    while True:
        distance += 1
        seen = found[0]
        for r in found[1:]:
            seen = seen.unionByName(r)
        nxt = (delta.select("language", "src", F.col("dst").alias("mid"))
               .join(e.withColumnRenamed("src", "mid").hint("merge"), ["language", "mid"])
               .select("language", "src", "dst").distinct()
               .join(seen.select("language", "src", "dst").hint("merge"), ["language", "src", "dst"],
                     "left_anti")
               .withColumn("distance", F.lit(distance)))
        nxt, size = materialise_counted(nxt)
        if size == 0:
            break
        found.append(nxt)
        delta = nxt
    out = found[0]
    for r in found[1:]:
        out = out.unionByName(r)
    return out.select("language", F.col("src").alias("ancestor_id"),
                      F.col("dst").alias("descendant_id"),
                      F.col("distance").cast("int").alias("distance"))


def cycle_core(edges: DataFrame) -> DataFrame:
    """The edges left after repeatedly removing categories with no incoming
    or no outgoing edge; no such category can lie on a cycle.
    Columns: language, src, dst.
    """
    e, size = materialise_counted(_edge_list(edges))
    while True:
        has_in = e.select("language", F.col("dst").alias("node")).distinct()
        has_out = e.select("language", F.col("src").alias("node")).distinct()
        both = has_in.join(has_out, ["language", "node"], "left_semi")
        kept = (e.join(both.withColumnRenamed("node", "src"), ["language", "src"], "left_semi")
                .join(both.withColumnRenamed("node", "dst"), ["language", "dst"], "left_semi"))
        kept, now = materialise_counted(kept.select("language", "src", "dst"))
        e = kept
        if now == size:
            return e
        size = now


def _min_colour(nodes: DataFrame, e: DataFrame) -> DataFrame:
    """Colour every node with the smallest id among the nodes that reach it
    (itself included), by pushing colours along the edges to a fixpoint.
    Columns: language, id, colour."""
    colour = materialise(nodes.select("language", "id", F.col("id").alias("colour")))
    while True:
        pushed = (e.join(colour.withColumnRenamed("id", "src"), ["language", "src"])
                  .groupBy("language", F.col("dst").alias("id"))
                  .agg(F.min("colour").alias("pushed")))
        merged = (colour.join(pushed, ["language", "id"], "left")
                  .select("language", "id", F.least("colour", F.coalesce("pushed", "colour"))
                          .alias("colour"), (F.col("pushed") < F.col("colour")).alias("lower")))
        merged, _ = materialise_counted(merged)
        changed = merged.filter(F.col("lower")).count()
        colour = merged.select("language", "id", "colour")
        if changed == 0:
            return colour


def _components_of_roots(colour: DataFrame, e: DataFrame) -> DataFrame:
    """The strongly connected component of every colour root (a node whose
    colour is its own id): the nodes of that colour that reach the root,
    found by walking the edges backwards inside the colour.
    Columns: language, id, component_id."""
    member = materialise(colour.filter(F.col("id") == F.col("colour"))
                         .select("language", "id", F.col("colour").alias("component_id")))
    frontier = member
    found = [member]
    while True:
        seen = found[0]
        for part in found[1:]:
            seen = seen.unionByName(part)
        back = (e.join(frontier.withColumnRenamed("id", "dst"), ["language", "dst"])
                .select("language", F.col("src").alias("id"), "component_id")
                .join(colour, ["language", "id"])
                .filter(F.col("colour") == F.col("component_id"))
                .select("language", "id", "component_id").distinct()
                .join(seen.select("language", "id"), ["language", "id"], "left_anti"))
        back, size = materialise_counted(back)
        if size == 0:
            break
        found.append(back)
        frontier = back
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def category_cycles(edges: DataFrame) -> DataFrame:
    """Categories on a directed cycle, grouped into strongly connected
    components; component_id is the component's smallest id.

    Sources and sinks are trimmed away first.  On the remaining core the
    components are found by forward-backward colouring: every node takes the
    smallest id that reaches it, and each colour root's component is the set
    of same-coloured nodes that reach the root.  Those components are
    removed and the rest is coloured again until no node is left.  Every
    step is a join along the edges, so no pairs of categories are ever
    listed, however large a component is.  A category is on a cycle when
    its component has two or more members or it has an edge to itself.
    Columns: language, category_id, component_id, component_size.
    """
    e = cycle_core(edges)
    self_loops = e.filter(F.col("src") == F.col("dst")).select(
        "language", F.col("src").alias("id")).distinct()
    nodes = materialise(e.select("language", F.col("src").alias("id")).distinct())
    found = []
    while True:
        if nodes.isEmpty():
            break
        colour = _min_colour(nodes, e)
        comps = _components_of_roots(colour, e)
        found.append(comps)
        nodes, _ = materialise_counted(nodes.join(comps.select("language", "id"),
                                                  ["language", "id"], "left_anti"))
        e, _ = materialise_counted(
            e.join(nodes.withColumnRenamed("id", "src"), ["language", "src"], "left_semi")
            .join(nodes.withColumnRenamed("id", "dst"), ["language", "dst"], "left_semi")
            .select("language", "src", "dst"))
    if not found:
        return self_loops.select("language", F.col("id").alias("category_id"),
                                 F.col("id").alias("component_id"),
                                 F.lit(1).cast("bigint").alias("component_size")).limit(0)
    members = found[0]
    for part in found[1:]:
        members = members.unionByName(part)
    sizes = members.groupBy("language", "component_id").agg(F.count("*").alias("component_size"))
    looped = self_loops.withColumn("looped", F.lit(True))
    return (members.join(sizes, ["language", "component_id"])
            .join(looped, ["language", "id"], "left")
            .filter((F.col("component_size") >= 2) | F.col("looped").isNotNull())
            .select("language", F.col("id").alias("category_id"), "component_id",
                    F.col("component_size").cast("bigint")))


def level_histogram(levelled: DataFrame) -> DataFrame:
    """Number of categories per language and level, unlevelled ones as a
    null level.  Columns: language, level, category_count."""
    return (levelled.filter(F.col("type") == 1).groupBy("language", "level")
            .agg(F.count("*").alias("category_count")))
