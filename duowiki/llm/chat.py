"""Chat formatting of logged conversations without their earlier snapshots.

Services often log a conversation anew after every turn, so the log holds all
its beginnings as conversations of their own.  Only the longest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duowiki.llm.saved import saved

PART_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"
SUMS = ["n", "h0", "h1", "h2", "h3"]


def _part() -> Column:
    return F.floor(F.coalesce(F.col("turn"), F.lit(0)) / PART_TURNS)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each turn of each conversation the count and hash of all turns up
    to it: conv_id, turn, n, h0 to h3.

    The hash is a sum over turns, so it rolls from one turn to the next, and
    the sums of whole parts carry over to later parts: no task ever sorts more
    than one part of a conversation.
    """
    halves = []
    for seed in (1, 2):
        h = F.xxhash64(F.lit(seed), F.coalesce("turn", F.lit(-1)), F.col("turn").isNull(), F.coalesce("role", F.lit("")),
                       F.col("role").isNull(), F.coalesce("text", F.lit("")), F.col("text").isNull())
        halves += [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)]
    rows = turns.select("conv_id", "turn", _part().alias("part"), F.lit(1).cast("bigint").alias("n"),
                        *[h.alias(name) for h, name in zip(halves, SUMS[1:])])
    rows = rows.groupBy("conv_id", "part", "turn").agg(*[F.sum(c).alias(c) for c in SUMS])
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(c) for c in SUMS])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in SUMS])
    upto = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("conv_id", "part", "turn", *[F.sum(c).over(upto).alias(c) for c in SUMS])
            .join(before, ["conv_id", "part"])
            .select("conv_id", "turn", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in SUMS]))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: conv_id, n_turns, first and
    last turn, and n_logged, how many conversations hold the same turns.  Of
    those the smallest conv_id stands for all."""
    prefixes = saved(prefix_hashes(turns), "prefixes")
    whole = prefixes.groupBy("conv_id").agg(
        F.max("n").alias("n"), F.max_by(F.struct(*SUMS[1:]), "n").alias("hash"),
        F.min(F.coalesce("turn", F.lit(0))).alias("first_turn"), F.max(F.coalesce("turn", F.lit(0))).alias("last_turn"))
    same = whole.groupBy("n", "hash").agg(F.min(F.struct("conv_id", "first_turn", "last_turn")).alias("kept"),
                                          F.count("*").alias("n_logged"))
    # A beginning is a prefix that its own conversation goes beyond.  It is
    # made distinct first: a common greeting opens very many conversations.
    last = whole.select("conv_id", F.col("n").alias("n_all"))
    begun = (prefixes.join(last, "conv_id").filter(F.col("n") < F.col("n_all"))
             .select("n", F.struct(*SUMS[1:]).alias("hash")).distinct())
    return same.join(begun, ["n", "hash"], "left_anti").select("kept.*", F.col("n").alias("n_turns"), "n_logged")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations: conv_id, part, n_parts, n_turns,
    n_logged and text, in which each turn stands between markers.

    A conversation of many turns comes in parts of up to ``PART_TURNS`` turn
    numbers; its text is that of its parts in order.  Turns are ordered by
    number (null first), then role and text; a turn logged twice is rendered
    twice.  A null role is written as ``unknown``, a null text as empty.  Rows
    without a conv_id belong to no conversation and are left out.
    """
    turns = turns.filter("conv_id is not null").select("conv_id", F.col("turn").cast("bigint"), "role", "text")
    parts = F.sequence(F.floor(F.col("first_turn") / PART_TURNS), F.floor(F.col("last_turn") / PART_TURNS))
    kept = (maximal_conversations(turns).withColumn("n_parts", F.size(parts)).withColumn("part", F.explode(parts))
            .select("conv_id", "part", "n_parts", "n_turns", "n_logged"))
    line = F.concat(F.lit(START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(f"{END}\n"))
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-2 ** 63)).alias("turn"), "role", line.alias("line"))))
    return (turns.withColumn("part", _part()).join(kept, ["conv_id", "part"])
            .groupBy("conv_id", "part", "n_parts", "n_turns", "n_logged")
            .agg(F.array_join(F.transform(ordered, lambda t: t["line"]), "").alias("text")))
