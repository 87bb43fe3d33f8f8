"""Near-duplicate texts: a similarity join on word shingles, whose candidates
are pruned by an R-tree over count vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.llm.components import components
from duowiki.llm.saved import saved

BANDS, BAND_ROWS = 40, 5
GROUPS = 128
LEAF, FAN_OUT = 32, 8
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(29).integers(0, 2 ** 31, (BANDS * BAND_ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct runs of ``words`` words; of all
    words together if there are fewer; empty without words.  Letters A-Z count
    as lower case, and ASCII white space separates words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    run = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        run = (run ^ h[i:len(h) - size + 1 + i]) * _MIX
        run ^= run >> np.uint64(29)
    return np.unique(run)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set, and band hashes.

    Two sets whose Jaccard similarity is 0.85 share a band except once in
    10^10 cases, and more similar ones more surely.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                s = shingles(text.as_py(), words)
                least = np.full((len(_FACTORS), 1), 2 ** 32 - 1, np.uint32)
                low = (s >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(low), 1024):
                    least = np.minimum(least, (low[at:at + 1024] * _FACTORS).min(1, keepdims=True))
                bands = least.reshape(BANDS, BAND_ROWS)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - 2 ** 63 for i, band in enumerate(bands)] if len(s) else []
                rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), keys))
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["doc_id", "n_shingles", "set_hash", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketched, "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>")


class Block:
    """Some shingle sets, and an R-tree over their count vectors.

    Shingles are dealt into ``GROUPS`` groups, and a set's vector counts its
    shingles in each.  Two sets share at most the sum of the smaller counts.
    A node of the tree keeps the largest count in each group and the smallest
    set size below it, which bounds all pairs of sets under two nodes.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.sets = np.split(hashes, np.cumsum(sizes)[:-1])
        owner = np.repeat(np.arange(len(ids)), sizes)
        counts = np.bincount(owner * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64), minlength=len(ids) * GROUPS)
        self.levels = [(counts.reshape(-1, GROUPS).astype(np.int32), sizes)]
        step = LEAF
        while len(self.levels[-1][1]) > 1:
            most, least = self.levels[-1]
            cuts = np.arange(0, len(least), step)
            self.levels.append((np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)))
            step = FAN_OUT

    def below(self, level: int, node: int) -> range:
        step = LEAF if level == 1 else FAN_OUT
        return range(node * step, min((node + 1) * step, len(self.levels[level - 1][1])))


def candidates(a: Block, b: Block, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose bound allows a similarity of ``percent``."""
    todo = [(len(a.levels) - 1, 0, len(b.levels) - 1, 0)]
    while todo:
        level_a, i, level_b, j = todo.pop()
        rows = a.below(level_a, i) if level_a and level_a >= level_b else range(i, i + 1)
        cols = b.below(level_b, j) if level_b and level_b >= level_a else range(j, j + 1)
        next_a, next_b = level_a - (level_a > 0 and level_a >= level_b), level_b - (level_b > 0 and level_b >= level_a)
        x, n = (v[rows.start:rows.stop] for v in a.levels[next_a])
        y, m = (v[cols.start:cols.stop] for v in b.levels[next_b])
        shared = np.minimum(x[:, None], y[None]).sum(-1)
        p, q = np.nonzero((100 + percent) * shared >= percent * (n[:, None] + m[None]))
        if next_a or next_b:
            todo += [(next_a, rows.start + r, next_b, cols.start + c) for r, c in zip(p.tolist(), q.tolist())]
        elif len(p):
            yield p + rows.start, q + cols.start


def linked(a: Block, b: Block, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of two blocks as all their links would.

    Each candidate pair is verified on the whole sets, unless links found
    before already connect it.  Of two equal blocks each pair counts once.
    """
    ids = np.concatenate([a.ids, b.ids])
    shift = 0 if a is b else len(a.ids)
    group, found = np.arange(len(ids)), []
    for p, q in candidates(a, b, percent):
        for i, j in zip(p.tolist(), q.tolist()):
            if (a is b and i >= j) or group[i] == group[j + shift]:
                continue
            s, t = a.sets[i], b.sets[j]
            at = np.searchsorted(t, s)
            shared = int((t[np.minimum(at, len(t) - 1)] == s).sum())
            if 100 * shared >= percent * (len(s) + len(t) - shared):
                group[group == group[j + shift]] = group[i]
                found.append((int(ids[i]), int(ids[j + shift])))
    return found


def _blocks(clustered: DataFrame, words: int, percent: int) -> DataFrame:
    """Blocks of shingle sets in (cluster, n_shingles) order, with the links
    inside each.  Only clusters that may have more blocks keep their sets."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(whole: bool) -> pa.RecordBatch:
            sizes, hashes = np.array([len(s) for s in sets]), np.concatenate(sets)
            own = Block(np.array(ids), sizes, hashes)
            links = linked(own, own, percent) if len(ids) > 1 else []
            row = {"cluster": cluster, "block": ids[0], "least": int(sizes.min()), "most": int(sizes.max()),
                   "links": [{"u": u, "v": v} for u, v in links], "ids": None if whole else own.ids.tobytes(),
                   "sizes": None if whole else sizes.tobytes(), "hashes": None if whole else hashes.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("cluster", pa.int64()), ("block", pa.int64()), ("least", pa.int64()), ("most", pa.int64()),
                            ("links", pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())]))),
                            ("ids", pa.binary()), ("sizes", pa.binary()), ("hashes", pa.binary())])
        cluster, ids, sets, held, begun = None, [], [], 0, True  # begun: the cluster may have begun in an earlier block
        for batch in batches:
            for of, doc_id, text in zip(batch["cluster"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                if ids and (of != cluster or len(ids) >= BLOCK_DOCS or held >= BLOCK_SHINGLES):
                    yield block(whole=of != cluster and not begun)
                    begun, ids, sets, held = of == cluster, [], [], 0
                cluster = of
                ids.append(doc_id)
                sets.append(shingles(text.as_py(), words))
                held += len(sets[-1])
        if ids:
            yield block(whole=False)

    return (clustered.repartitionByRange("cluster", "n_shingles", "doc_id").sortWithinPartitions("cluster", "n_shingles", "doc_id")
            .select("cluster", "doc_id", "text").mapInArrow(
                built, "cluster bigint, block bigint, least bigint, most bigint, links array<struct<u:bigint,v:bigint>>, "
                       "ids binary, sizes binary, hashes binary"))


def _across(blocks: DataFrame, percent: int) -> DataFrame:
    """Links between different blocks of a cluster whose set sizes can match."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                a, b = (Block(np.frombuffer(r[f"ids_{s}"], np.int64), np.frombuffer(r[f"sizes_{s}"], np.int64),
                              np.frombuffer(r[f"hashes_{s}"], np.uint64)) for s in "ab")
                links = linked(a, b, percent)
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    blocks = blocks.filter("ids is not null")
    key = ["cluster", "block", "least", "most"]
    a, b = (blocks.select("cluster", *[F.col(c).alias(f"{c}_{s}") for c in key[1:]]) for s in "ab")
    pairs = a.join(b, "cluster").filter((F.col("block_a") < F.col("block_b")) & (100 * F.col("most_a") >= percent * F.col("least_b"))
                                        & (100 * F.col("most_b") >= percent * F.col("least_a")))
    pairs = pairs.select("block_a", "block_b")
    for s in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(f"block_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "sizes", "hashes")]), f"block_{s}")
    return pairs.drop("block_a", "block_b").mapInArrow(joined, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.

    Documents with equal sets are one class, represented by its smallest id.
    Classes that share a band hash form clusters, which no link leaves.  The
    texts of a cluster are cut into blocks, and pairs of blocks are joined
    through their R-trees by separate tasks, however large the cluster is.

    Documents without words link with nothing, and so do rows with a null
    doc_id.  Rows that repeat a doc_id must repeat its text too.
    """
    sketches = saved(sketch(docs, words), "sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("class"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes = saved(classes.filter("class is not null"), "classes")
    banded = classes.select("class", F.explode("bands").alias("band"))
    # Saved, so that Spark can split a band that very many classes share.
    shared = saved(banded.groupBy("band").agg(F.min("class").alias("v"), F.count("*").alias("n")).filter("n > 1"), "shared-bands")
    clusters = components(banded.join(shared, "band").select(F.col("class").alias("u"), "v"))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        classes.select(F.col("class").alias("doc_id"), "n_shingles"), "doc_id")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(members, "doc_id")
    blocks = saved(_blocks(texts, words, percent), "blocks")
    links = blocks.select(F.inline("links")).union(_across(blocks, percent))
    found = components(links)
    least = (classes.join(found, F.col("class") == F.col("node"), "left")
             .select("set_hash", F.coalesce("component", "class").alias("component")))
    return (sketches.join(least, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
