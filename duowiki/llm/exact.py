"""Exact duplicates of texts, found by merging sorted digest runs in a tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duowiki.llm.saved import saved

WHITE_RUN = r"[\x20\x09-\x0D]+"
FAN_BITS = 3
PIECE_RECORDS, MERGED_RECORDS = 4096, 65_536
PIECE = "source bigint, share bigint, first binary, records binary"

# One text in a run: its SHA-256 and length, the smallest id of its copies,
# and how many copies there are, with an id and without.
RECORD = np.dtype([("key", "S40"), ("keep_id", "<i8"), ("with_id", "<i8"), ("without_id", "<i8")])


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into one with a single record per key, which has the
    smallest id and all copies."""
    records = np.concatenate(runs)
    records = records[np.argsort(records["key"], kind="stable")]  # a merge sort, which takes runs as they are
    first = np.flatnonzero(np.append(True, records["key"][1:] != records["key"][:-1]))
    merged = records[first]
    merged["keep_id"] = np.minimum.reduceat(records["keep_id"], first)
    for copies in ("with_id", "without_id"):
        merged[copies] = np.add.reduceat(records[copies], first)
    return merged


def merge_pieces(pieces: Iterable[tuple[object, np.ndarray]]) -> Iterator[tuple[object, np.ndarray]]:
    """Merge the runs of each node from their pieces (node, records), which
    come in order of node and first key.

    What lies before the first key of the next piece is complete, so only the
    pieces that the runs have open are held.
    """
    node, open_runs, held = None, [], 0
    for next_node, records in pieces:
        if open_runs and node != next_node:
            yield node, merge(open_runs)
            open_runs, held = [], 0
        elif held >= MERGED_RECORDS:
            merged = merge(open_runs)
            complete = np.searchsorted(merged["key"], records["key"][0])
            if complete:
                yield node, merged[:complete]
            open_runs, held = [merged[complete:]], 0
        node = next_node
        open_runs.append(records)
        held += len(records)
    if open_runs:
        yield node, merge(open_runs)


def cut(source: int, records: np.ndarray, bits: int) -> pa.RecordBatch:
    """A sorted run as pieces, none of which crosses the border between two
    shares: the ranges of keys that begin with the same ``bits`` bits."""
    share = np.ascontiguousarray(records["key"]).view(">u8")[::5].astype(np.uint64) >> np.uint64(64 - bits)
    borders = np.flatnonzero(np.append(True, share[1:] != share[:-1]))
    starts = np.union1d(borders, np.arange(0, len(records), PIECE_RECORDS))
    parts = np.split(records, starts[1:])
    return pa.RecordBatch.from_arrays([
        pa.array([source] * len(parts), pa.int64()), pa.array(share[starts].astype(np.int64)),
        pa.array([p["key"][0].ljust(40, b"\0") for p in parts], pa.binary()), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["source", "share", "first", "records"])


def _sorted_runs(prints: DataFrame) -> DataFrame:
    """One sorted run of each partition of ``prints`` (doc_id, key), in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                if len(batch):
                    made = np.zeros(len(batch), RECORD)
                    made["key"] = batch["key"].to_pylist()
                    made["without_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
                    made["with_id"] = 1 - made["without_id"]
                    made["keep_id"] = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                    yield None, made

        source = TaskContext.get().partitionId()
        for _, merged in merge_pieces(records()):
            yield cut(source, merged, FAN_BITS)

    return prints.sortWithinPartitions("key").mapInArrow(run, PIECE)


def _merged_round(runs: DataFrame, done: int) -> DataFrame:
    """Merge the runs of 2^``FAN_BITS`` neighbouring sources, share by share."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (((source, share), np.frombuffer(records, RECORD)) for batch in batches for source, share, records in
                  zip(*(batch[c].to_pylist() for c in ("source", "share", "records"))))
        for (source, _), records in merge_pieces(pieces):
            yield cut(source, records, FAN_BITS * (done + 1))

    return (runs.withColumn("source", F.shiftright("source", FAN_BITS)).repartition("source", "share")
            .sortWithinPartitions("source", "share", "first").mapInArrow(merged, PIECE))


def _copied(runs: DataFrame) -> DataFrame:
    """The texts in ``runs`` that have copies: key, keep_id, group_size."""

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch["records"].to_pylist():
                r = np.frombuffer(piece, RECORD)
                r = r[r["with_id"] + r["without_id"] > 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k.ljust(40, b"\0") for k in r["key"].tolist()], pa.binary()),
                    pa.array(r["keep_id"], mask=r["with_id"] == 0), pa.array(r["with_id"] + r["without_id"])],
                    ["key", "keep_id", "group_size"])

    return runs.mapInArrow(copied, "key binary, keep_id bigint, group_size bigint")


def merge_runs(prints: DataFrame) -> DataFrame:
    """Find the keys that several rows of ``prints`` (doc_id, key) share, with
    their smallest id and the number of rows: key, keep_id, group_size.

    Each partition sorts its keys into a run.  In each round, groups of eight
    neighbours exchange their runs: each of them takes an eighth of the range of
    keys that the group has split so far, and merges the eight sorted runs in it.
    So a round widens the set of partitions that a run stands for and narrows its
    range of keys, until each run stands for all partitions, and no task holds more
    than its share.  A text that a third of all rows share is one record of each run.
    """
    runs = saved(_sorted_runs(prints), "runs")
    sources = (runs.agg(F.max("source")).first()[0] or 0) + 1
    done = 0
    while not done or 1 << FAN_BITS * done < sources:
        done += 1
        runs = _merged_round(runs, done)
    return _copied(runs)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose normalised texts are identical.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest doc_id
    of the group), group_size, kept and text_sha256.  Texts are equal when both
    SHA-256 and length are.  Null and empty texts are one group.  A null doc_id
    is kept only if the whole group has null ids; rows that repeat a doc_id each
    count as a copy and share their fate.
    """
    text = normalised(F.col("text"))
    length = F.unhex(F.lpad(F.hex(F.length("text")), 16, "0"))
    prints = saved(docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
                   .select("doc_id", F.concat(F.unhex(F.sha2("text", 256)), length).alias("key")), "digests")
    size = F.coalesce("group_size", F.lit(1).cast("bigint"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (prints.join(merge_runs(prints), "key", "left")
            .select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256")))
