"""Removal of long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else.  Comparing all strings of that length with each other would
ship the corpus many times over, so each is filed under its anchor: the
64-byte gram in it with the smallest hash.  Equal strings have equal anchors.
Neighbouring strings mostly share theirs, and such a stretch travels as one.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.llm.saved import saved

GRAM = 64
CROWD = 4096  # distinct stretches of one anchor that a task compares by itself
CHUNK_BYTES = 1 << 20
WINDOW = 1 << 18
_HIGH = np.uint64(0xFFFFFFFF00000000)


class PrefixHash:
    """Polynomial hashes of all prefixes of some bytes, modulo 2^64, from
    which the hash of any span follows in one step."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        table, powers, self.inverse = _constants(seed, 1 << max(12, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers[:len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def _constants(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for all bytes, and the powers of a random base and of its
    inverse.  Worker processes keep them in a module of its own, since the
    functions of this package reach them anew with every task."""
    kept = sys.modules.setdefault("_kept_powers", types.ModuleType("_kept_powers")).__dict__
    if (seed, size) not in kept:
        kept[seed, size] = _drawn_constants(seed, size)
    return kept[seed, size]


def _drawn_constants(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(1000 + seed)
    base = int(draw.integers(2 ** 62, 2 ** 63)) * 2 + 1
    powers = []
    for factor in (base, pow(base, -1, 2 ** 64)):
        powers.append(np.full(size, factor, np.uint64))
        powers[-1][0] = 1
        np.multiply.accumulate(powers[-1], out=powers[-1])
    return draw.integers(0, 2 ** 64, 256, np.uint64), *powers


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings with the same anchor: hash of the
    anchor, hash of the whole stretch, first string, number of strings.

    Of equal grams the leftmost is the anchor, so that it depends on nothing
    but the string's own bytes.  Long texts are read in windows, and no stretch
    goes beyond its window.
    """
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 4
    if strings > WINDOW:
        windows = [(at, stretches(data[at:at + WINDOW + length - 1], length)) for at in range(0, strings, WINDOW)]
        return tuple(map(np.concatenate, zip(*((a, w, first + at, n) for at, (a, w, first, n) in windows))))
    hashes = PrefixHash(np.frombuffer(data, np.uint8))
    at = np.arange(len(data) - GRAM + 1)
    gram = hashes.spans(at, at + GRAM)
    width = length - GRAM + 1
    key = np.full(-(-len(at) // width) * width, 2 ** 64 - 1, np.uint64)
    key[:len(at)] = (gram & _HIGH) | at.astype(np.uint64)
    key = key.reshape(-1, width)
    to_end = np.minimum.accumulate(key[:, ::-1], 1)[:, ::-1].ravel()
    from_begin = np.minimum.accumulate(key, 1).ravel()
    anchor = (np.minimum(to_end[:strings], from_begin[width - 1:width - 1 + strings]) & ~_HIGH).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=strings)
    whole = hashes.spans(first, first + count - 1 + length)
    return gram[anchor[first]].view(np.int64), whole.view(np.int64), first, count


def repeated_strings(data: bytes, first: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``data`` that start at ``first`` are there twice.

    The suffixes are merge sorted by the hash of their first ``length`` bytes,
    which brings equal beginnings together; a second hash verifies neighbours.
    """
    codes = np.frombuffer(data, np.uint8)
    return _twice(*(PrefixHash(codes, seed).spans(first, first + length) for seed in (1, 2)))


def _twice(hashes: np.ndarray, check: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    twice = np.zeros(len(order), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice


def _stretch_table(docs: DataFrame, length: int) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "stretch", "first", "strings", "doc_id"]
        for batch in batches:
            parts = [stretches(text.as_py() or b"", length) for text in batch["text"]]
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch["doc_id"].take(pa.array(owner))], names)

    return docs.mapInArrow(listed, "anchor bigint, stretch bigint, first bigint, strings bigint, doc_id bigint")


def _compared(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Parts of the wanted stretches (doc_id, first, strings, anchor, stretch,
    crowd) that other stretches of the same anchor repeat: anchor, stretch,
    and begin and end of a part, counted from the stretch's begin.

    The stretches of an anchor meet in one task, as text.  Where they are very
    many, the hashes of their strings meet instead, dealt out by hash.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch["text"], batch["cuts"]):
                data = text.as_py()
                for c in cuts.as_py():
                    part = data[c["first"]:c["first"] + c["strings"] - 1 + length]
                    shares = 1 + c["crowd"] // CROWD
                    if shares == 1:
                        out.append((c["anchor"], 0, c["stretch"], part, None))
                        continue
                    at = np.arange(c["strings"])
                    codes = np.frombuffer(part, np.uint8)
                    hashes = np.stack([PrefixHash(codes, seed).spans(at, at + length) for seed in (1, 2)] + [at.astype(np.uint64)])
                    share = hashes[0] % np.uint64(shares)
                    out += [(c["anchor"], int(s), c["stretch"], None, hashes[:, share == s].tobytes()) for s in np.unique(share)]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                             ["anchor", "share", "stretch", "part", "hashes"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(rows: list[dict]) -> pa.RecordBatch:
            texts = [r["part"] or b"" for r in rows]
            begins = np.cumsum([0, *map(len, texts)])
            counts = np.array([max(0, len(t) - length + 1) for t in texts])
            owner = np.repeat(np.arange(len(rows)), counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            twice = repeated_strings(b"".join(texts), begins[owner] + at, length)
            shipped = [(i, np.frombuffer(r["hashes"], np.uint64).reshape(3, -1)) for i, r in enumerate(rows) if r["hashes"]]
            if shipped:
                hashes = np.hstack([h for _, h in shipped])
                owner = np.append(owner, np.repeat([i for i, _ in shipped], [h.shape[1] for _, h in shipped]))
                at = np.append(at, hashes[2].astype(np.int64))
                twice = np.append(twice, _twice(hashes[0], hashes[1]))
            owner, at = owner[twice], at[twice]
            new = np.append(True, (np.diff(owner) != 0) | (np.diff(at) > length))[:len(at)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at))[:len(first)] - 1
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[i][c] for i in owner[first]], pa.int64()) for c in ("anchor", "stretch")]
                + [pa.array(at[first]), pa.array(at[last] + length)], ["anchor", "stretch", "begin", "end"])

        rows, held = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                if held >= CHUNK_BYTES and (r["anchor"], r["share"]) != (rows[-1]["anchor"], rows[-1]["share"]):
                    yield parts(rows)
                    rows, held = [], 0
                rows.append(r)
                held += len(r["part"] or r["hashes"])
        if rows:
            yield parts(rows)

    cuts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings", "anchor", "stretch", "crowd")).alias("cuts"))
    return (docs.join(cuts, "doc_id").select("text", "cuts")
            .mapInArrow(cut, "anchor bigint, share bigint, stretch bigint, part binary, hashes binary")
            .repartition("anchor", "share").sortWithinPartitions("anchor", "share")
            .mapInArrow(compared, "anchor bigint, stretch bigint, begin bigint, end bigint"))


def repeated_parts(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, begin, end) of parts that strings found elsewhere cover; parts
    of a document may overlap.  ``docs`` has doc_id and text, as bytes."""
    table = saved(_stretch_table(docs, length), "stretches")
    # Saved, so that both sides of the join are plain shuffles, and Spark can
    # split the anchors that very many documents share.
    shared = saved(table.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "shared-anchors")
    table = saved(table.join(shared, "anchor", "left_semi"), "shared-stretches")
    kinds = saved(table.groupBy("anchor", "stretch", "strings").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("at")), "stretch-kinds")
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    wanted = kinds.join(crowds, "anchor").select("at.*", "strings", "anchor", "stretch", "crowd")
    whole = kinds.filter("n > 1").select("anchor", "stretch", F.lit(0).cast("bigint").alias("begin"),
                                         (F.col("strings") - 1 + length).alias("end"))
    covered = whole.union(saved(_compared(docs, wanted, length), "compared"))
    return table.join(covered, ["anchor", "stretch"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also
    starts elsewhere, in the same document or another.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_bytes,
    n_removed, n_spans (removed stretches), and kept, the bytes that are left,
    which may cut a character.  Null texts are empty; texts under ``length``
    stay whole, and so do those with a null doc_id.  Doc_ids must be unique:
    rows that repeat one share what is found in either.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"], batch["parts"].to_pylist()):
                data, kept, at, removed, spans = text.as_py(), [], 0, 0, 0
                for p in sorted(parts or [], key=lambda p: p["begin"]):
                    end = min(p["end"], len(data))
                    if p["begin"] > at or not spans:
                        kept.append(data[at:p["begin"]])
                        at, spans = p["begin"], spans + 1
                    removed += max(0, end - at)
                    at = max(at, end)
                rows.append((len(data), removed, spans, b"".join([*kept, data[at:]])))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    parts = repeated_parts(docs.filter("doc_id is not null"), length).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("parts"))
    return docs.join(parts, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
