"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.llm.saved import saved


def _to_least(edges: DataFrame, parts: int) -> DataFrame:
    """Edges (u, v) with the least of u and all its neighbours v.

    The neighbours of a node are dealt to ``parts`` parts, which pass their
    least ones up and get that of the node back, so no task sees them all.
    """
    part = F.pmod(F.xxhash64("v"), F.lit(parts)).alias("part")
    edges = edges.select("u", "v", part)
    of_part = edges.groupBy("u", "part").agg(F.min("v").alias("least"))
    of_node = of_part.groupBy("u").agg(F.least("u", F.min("least")).alias("least"))
    return edges.join(of_part.select("u", "part").join(of_node, "u"), ["u", "part"])


def _pairs(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """Two edges (u, v) of each row, from the named pairs of columns."""
    return df.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in columns])))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (u, v): the smallest node
    that links lead to.

    Each round hangs the larger neighbours of a node, and then the smaller
    ones, under the least of them, until every component is a star.  Loops
    and repeated edges do no harm.  Each round is saved, and only a count and
    a checksum reach the driver.
    """
    edges = saved(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        parts = 1 + math.isqrt(state[0])
        large = _to_least(_pairs(edges, ("u", "v"), ("v", "u")), parts).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        edges = saved(_pairs(_to_least(large, parts), ("v", "least"), ("u", "least")).filter("u <> v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
