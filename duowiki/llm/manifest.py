"""A Merkle manifest of a table: one digest for the whole, one for each
language, and for each row the siblings that prove it belongs there.

Leaves stand in trees, one per language, in order of their ids; every
``FANOUT`` neighbours have a parent.  A parent is one row: conditional
aggregates spread its children into the columns c0, c1 and so on.  The columns
in a row hash to the parent's digest, and all but a child's own column are that
child's siblings.  So each level costs one aggregation on the way up and one
join on the way down, and no group is larger than the fanout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duowiki.llm.saved import saved

FANOUT = 8
_SLOTS = [f"c{i}" for i in range(FANOUT)]


def record_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of the values in a row: ``-`` for a null,
    otherwise the number of UTF-8 bytes, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(leaves: DataFrame, *order: Column) -> DataFrame:
    """Add each leaf's place in its ``tree``, from 0, and the tree's number of
    leaves, ``n``.  Leaves are sorted over all partitions; only the counts per
    partition and tree are summed up tree by tree."""
    rows = saved(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("shard", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "shard").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "shard", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.join(starts, ["tree", "shard"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "shard", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by height, leaves first: tree, place, n (nodes of
    the tree at this height), digest and, above the leaves, the child columns."""
    levels = [leaves]
    tallest = leaves.agg(F.max("n")).first()[0] or 0
    while tallest > 1:
        slot = F.col("place") % FANOUT
        spread = [F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
        parents = (levels[-1].filter("n > 1")
                   .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n"))
                   .agg(*spread).withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256)))
        levels.append(saved(parents, "parents"))
        tallest = -(-tallest // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: tree and digest."""
    tops = levels[0].filter("n = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.filter("n = 1").select("tree", "digest"))
    return tops


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with all columns of ``tops``, found by tree.  ``path``, which
    is there the way from the tree's top on, now starts at the leaf: for each
    step the digests left of the node and those right of it."""
    slot = F.col("place") % FANOUT
    step = F.struct(F.concat_ws("", *[F.when(slot > i, F.col(f"parent.{c}")) for i, c in enumerate(_SLOTS)]).alias("left"),
                    F.concat_ws("", *[F.when(slot < i, F.col(f"parent.{c}")) for i, c in enumerate(_SLOTS)]).alias("right"))
    found = tops.columns[1:]
    above = None
    for level in reversed(levels):
        own = level.columns
        reached = level.filter("n = 1").join(tops, "tree").select(*own, *found)
        if above is not None:
            parents = above.select("tree", F.col("place").alias("up"), F.struct(*_SLOTS, *found).alias("parent"))
            path = F.concat(F.array(step), F.col("parent.path")).alias("path")
            below = (level.filter("n > 1").withColumn("up", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "up"])
                     .select(*own, *[path if c == "path" else F.col(f"parent.{c}").alias(c) for c in found]))
            reached = reached.unionByName(below)
        above = reached
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove every row of ``leaves``, which has doc_id, lang, leaf (the row's
    digest) and any other columns.

    Returns those columns in a struct ``row``, with ``subroot`` (the digest of
    the row's language), ``root`` (of all languages, null first, then by their
    bytes) and ``path``, for ``proof`` and ``folded``.  Rows with a null doc_id
    come first in their language; rows that repeat a doc_id are ordered by
    their digests and all count.  An empty table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    levels = _levels(_numbered(rows, F.col("row.doc_id"), F.col("digest")))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    top_levels = _levels(_numbered(subroots, F.col("language")))
    end = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(top_levels).select("tree", F.col("digest").alias("root"), end.alias("path"))
    tops = _with_paths(top_levels, root).select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, saved(tops, "subroots")).select("row", "subroot", "root", "path")


def proof(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path.  It is the
    manifest's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
