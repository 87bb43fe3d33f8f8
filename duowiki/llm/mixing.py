"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duowiki.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    All targets together are ``share`` times all sizes, dealt by weight.  A
    source is clamped at ``max_epochs`` times its size, and what it cannot
    take goes to the others by weight, until no target is above its clamp.
    Only the common level, target per weight, travels to the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, None
    while level != before:
        clamped = cap <= F.col("weight") * F.lit(level)
        full, free = sources.agg(F.sum(F.when(clamped, cap)),
                                 F.sum(F.when(~clamped, F.col("weight")))).first()
        before = level
        level = max(level, (total - (full or 0.0)) / free) if free else float("inf")
        if level == float("inf"):
            break
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: int = 2,
        seed: int = 17) -> DataFrame:
    """Decide how often a training mix takes each document.

    Sources in code-point order, null last, take ``weights`` in turn.  A
    source's documents are taken whole as often as its target allows; the
    fraction that is left takes one more copy of the first documents in a
    seeded order, up to half a document from the target.  Returns one row per
    row of ``docs``: doc_id, source, size, source_size, target, copies, taken.

    Null texts and texts without words have size 0 and are taken 0 times
    unless whole copies are due.  Rows that repeat a doc_id count each.  The
    order is cut into buckets, so no task sorts more than one bucket of a
    source; only the table of sources (one row each) is ranked as a whole.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                  .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS))),
                  "sizes")
    buckets = saved(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "buckets")
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_turn = F.array(*[F.lit(float(w)) for w in weights])
    targets = water_fill(saved(sources.withColumn("weight", F.get(by_turn, turn)), "sources"),
                         share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
            .withColumnRenamed("source", "_source").withColumnRenamed("bucket", "_bucket")
            .join(targets, F.col("_source").eqNullSafe(F.col("source")))
            .select("_source", "_bucket", "before", "source_size", "target"))
    order = (Window.partitionBy("source", "bucket").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    extra = (F.col("size") > 0) & (middle <= F.col("target") - F.col("whole") * F.col("source_size"))
    return (sized.withColumn("upto", F.sum("size").over(order))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .withColumn("whole", whole)
            .withColumn("copies", (F.col("whole") + extra.cast("int")).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
