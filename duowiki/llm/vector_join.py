"""Near-duplicate embeddings, by an epsilon grid order join.

Vectors are scaled to length 1, where a least cosine is a largest distance,
epsilon.  They are ordered by the cells, epsilon wide, of a grid over their
leading principal axes and cut into blocks.  Each block knows the box that its
vectors fill on these axes.  Vectors are shipped only to blocks whose boxes are
no more than epsilon apart; within a pair of blocks the same goes for ever
shorter intervals, and at last for single vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duowiki.llm.components import components
from duowiki.llm.saved import saved

AXES = 16
SAMPLE_VECTORS = 10_000
# What a pair of blocks ships is spread over more comparisons the larger blocks are.
BLOCK_BYTES, LEAF_VECTORS = 4 << 20, 512
SLACK = 1e-6  # for rounding, where a bound decides what is compared


def principal_axes(vectors: DataFrame, n: int) -> np.ndarray:
    """Leading principal axes of about ``SAMPLE_VECTORS`` of ``n`` vectors,
    chosen by a hash of their id, as columns.  They steer the order of the
    join, not its result."""
    chosen = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))) < SAMPLE_VECTORS).select("embedding").collect()
    widths = {len(r.embedding) for r in chosen}
    if not widths:
        return np.zeros((0, AXES))
    x = np.zeros((len(chosen), max(widths)))
    for row, r in zip(x, chosen):
        row[:len(r.embedding)] = r.embedding
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(x.T.reshape(x.shape[1], -1), bias=True).reshape(x.shape[1], -1))[1][:, ::-1][:, :AXES]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision and without overflow."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def outline(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates of unit vectors on the principal axes, and the length of
    what these leave out.  Outlines are no further apart than their vectors,
    and their product is never below the cosine."""
    head = x[:, :len(axes)]
    on_axes = head @ axes[:head.shape[1]]
    return np.column_stack([on_axes, np.sqrt(np.maximum(0, 1 - (on_axes ** 2).sum(1)))])


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors with a cosine of ``least`` or more.

    Both sequences are halved again and again, and pairs of intervals whose
    boxes are more than epsilon apart are skipped.  In the shortest intervals
    only vectors with a close outline are compared whole.
    """
    reach = 2 - 2 * least + SLACK
    near_a, near_b = outline(a, axes), outline(b, axes)
    found, todo = [(np.zeros(0, np.int64),) * 2], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        x, y = near_a[i:j], near_b[k:m]
        gaps = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gaps @ gaps > reach:
            continue
        if max(j - i, m - k) <= LEAF_VECTORS:
            near = x @ y.T >= least - SLACK
            rows, columns = i + np.flatnonzero(near.any(1)), k + np.flatnonzero(near.any(0))
            p, q = np.nonzero(a[rows] @ b[columns].T >= least)
            found.append((rows[p], columns[q]))
        elif j - i >= m - k:
            todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
    return tuple(np.concatenate(side) for side in zip(*found))


def least_linked(n: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links (p, q) lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        both = np.minimum(least[p], least[q])
        np.minimum.at(least, p, both)
        np.minimum.at(least, q, both)
        least = least[least]
        if (least == before).all():
            return least


def _blocks(classes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Blocks of vectors of one label and width, in epsilon grid order."""
    names = [f"c{i}" for i in range(axes.shape[1])]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, widths = np.zeros((len(batch), len(names)), np.int32), np.array(batch["width"])
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                x = unit(np.array(batch["embedding"].take(pa.array(own)).flatten()).reshape(-1, width))
                cells[own] = np.floor(outline(x, axes)[:, :-1] / epsilon)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box = pa.list_(pa.float64())
        schema = pa.schema([("block", pa.int64()), ("label", pa.string()), ("width", pa.int64()), ("low", box), ("high", box),
                            ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())])
        rows, key = [], None

        def block() -> pa.RecordBatch:
            x = np.array([r["embedding"] for r in rows], np.float64)
            ids, copies = (np.array([r[c] for r in rows], np.int64) for c in ("vec_id", "copies"))
            near = outline(unit(x), axes)
            return pa.RecordBatch.from_pylist([{
                "block": int(ids[0]), "label": key[0], "width": key[1], "low": near.min(0), "high": near.max(0),
                "ids": ids.tobytes(), "copies": copies.tobytes(), "vectors": x.tobytes()}], schema=schema)

        for batch in batches:
            for r in batch.to_pylist():
                if rows and (key != (r["label"], r["width"]) or len(rows) * 8 * r["width"] >= BLOCK_BYTES):
                    yield block()
                    rows = []
                key = r["label"], r["width"]
                rows.append(r)
        if rows:
            yield block()

    order = ["label", "width", *names, "vec_id"]
    cells = classes.mapInArrow(placed, "vec_id bigint, copies bigint, label string, width bigint, embedding array<double>, "
                               + ", ".join(f"{n} int" for n in names))
    return cells.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "block bigint, label string, width bigint, low array<double>, high array<double>, ids binary, copies binary, vectors binary")


def block_pairs(blocks: DataFrame, least: float) -> DataFrame:
    """Pairs (block_a, block_b) of blocks whose boxes are no more than epsilon
    apart, each block with itself included.  Only boxes are shipped for it."""
    epsilon = math.sqrt(max(1e-6, 2 - 2 * least)) + SLACK
    first, last = (F.floor(F.col(side)[0] / epsilon) for side in ("low", "high"))
    a = blocks.select("label", "width", F.col("block").alias("block_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                      first.alias("first_a"), F.explode(F.sequence(first, last)).alias("cell"))
    b = blocks.select("label", "width", F.col("block").alias("block_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                      (first - 1).alias("first_b"), F.explode(F.sequence(first - 1, last + 1)).alias("cell"))

    def gaps(low: str, high: str) -> Column:
        return F.zip_with(low, high, lambda x, y: F.greatest(F.lit(0.0), x - y))

    # On each axis at most one of the two orders has a gap.
    apart = F.aggregate(F.concat(gaps("low_a", "high_b"), gaps("low_b", "high_a")), F.lit(0.0), lambda total, gap: total + gap * gap)
    # Blocks that share several cells meet in the first of them alone.
    return (a.join(b, ["label", "width", "cell"])
            .filter((F.col("block_a") <= F.col("block_b")) & (F.col("cell") == F.greatest("first_a", "first_b")) & (apart <= 2 - 2 * least + SLACK))
            .select("block_a", "block_b"))


def _links(blocks: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """For each vector and pair of blocks that links it: how many vectors it
    links there, and the smallest that these links lead to."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                sides = [unit(np.frombuffer(r[f"vectors_{s}"]).reshape(-1, r["width"])) for s in "ab"]
                ids, copies = (np.concatenate([np.frombuffer(r[f"{c}_{s}"], np.int64) for s in "ab"]) for c in ("ids", "copies"))
                p, q = close_pairs(*sides, axes, least)
                q = q + len(sides[0])
                apart = ids[p] != ids[q]
                p, q = p[apart], q[apart]
                n_links = np.bincount(p, copies[q], len(ids))
                if r["block_a"] != r["block_b"]:  # within one block both orders of a pair are found
                    n_links = n_links + np.bincount(q, copies[p], len(ids))
                order = np.argsort(ids, kind="stable")  # so that the smallest node is the smallest id
                rank = np.empty_like(order)
                rank[order] = np.arange(len(ids))
                root = ids[order][least_linked(len(ids), rank[p], rank[q])][rank]
                some = np.flatnonzero(n_links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n_links[some].astype(np.int64)), pa.array(root[some])],
                                                 ["vec_id", "n_links", "root"])

    pairs = block_pairs(blocks, least)
    for s in "ab":
        own = blocks.select(F.col("block").alias(f"block_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "vectors")],
                            *(["width"] if s == "a" else []))
        pairs = pairs.join(own, f"block_{s}")
    return pairs.mapInArrow(joined, "vec_id bigint, n_links bigint, root bigint")


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of ``least`` or more.

    Returns one row per row of ``embeddings`` (vec_id, embedding, label):
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links lead to) and kept.  Equal vectors of a label are compared
    once, for all copies.  Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing; nor do those with a null
    label or vec_id, or with another number of components.  Rows that repeat a
    vec_id must repeat its vector too.
    """
    x = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), x.alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    content = F.when(sound, F.sha2(F.concat(F.to_json(F.struct("label")), F.to_json(F.struct("embedding"))), 256))
    rows = saved(rows.withColumn("content", content), "vectors")
    classes = saved(rows.filter("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first(F.size("embedding")).cast("bigint").alias("width"), F.first("embedding").alias("embedding")), "vector-classes")
    axes = principal_axes(classes, classes.count())
    epsilon = math.sqrt(max(1e-6, 2 - 2 * least))
    blocks = saved(_blocks(classes.select("vec_id", "copies", "label", "width", "embedding"), axes, epsilon), "vector-blocks")
    links = saved(_links(blocks, axes, least), "vector-links")
    found = components(links.select(F.col("vec_id").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    of_class = (classes.select("content", "vec_id", "copies").join(counts, "vec_id", "left")
                .join(found, F.col("vec_id") == F.col("node"), "left")
                .select("content", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "content").join(of_class, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
