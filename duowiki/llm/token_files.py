"""Files of token ids: each document compressed by itself with a shared
zstandard dictionary, so that one short document can be read alone.

A folder holds the tables ``dictionary`` (its bytes, one row) and
``segments``.  A segment is one binary value: the magic ``TOKSEG01``, the
SHA-256 of the dictionary, the number of documents (all integers are 64-bit
little-endian), their ids, the number of tokens before each in its shard with
the end of the last, the byte offset of each frame with the end of the last,
and the frames, which hold unsigned 32-bit ids.  Beside it stand the shard and
the smallest and largest doc_id, which let a reader skip segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duowiki.llm.tokens import encoder

MAGIC = b"TOKSEG01"
NO_ID = -2 ** 63  # stands for a null doc_id
SEGMENT_BYTES, SEGMENT_DOCS = 1 << 20, 4096
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 1 << 16, 1 << 16


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A compression dictionary for id arrays, trained on about
    ``SAMPLE_DOCS`` documents chosen by a hash of their id, with at most
    ``SAMPLE_BYTES`` of each.  Empty when they hold too little to train on."""

    def serialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids = [encode(t.as_py())[:SAMPLE_BYTES] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    n = max(1, docs.count())
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < SAMPLE_DOCS).select("text")
    samples = sorted(bytes(r.ids) for r in chosen.mapInArrow(serialised, "ids binary").collect() if r.ids)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec(kind, dictionary: bytes, **options):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, **options)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids below
    ``path`` in ascending doc_id order.  Null texts are empty; rows with a null
    doc_id come first; rows that repeat a doc_id are all written."""
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).digest()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        press = _codec(zstandard.ZstdCompressor, dictionary, level=1)
        shard = TaskContext.get().partitionId()
        doc_ids, tokens, offsets, frames = [], [0], [0], []

        def segment() -> pa.RecordBatch:
            index = np.array([len(doc_ids), *doc_ids, *tokens, *offsets], "<i8").tobytes()
            row = {"shard": shard, "first_id": doc_ids[0], "last_id": doc_ids[-1], "n_tokens": tokens[-1] - tokens[0],
                   "segment": b"".join([MAGIC, digest, index, *frames])}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                frames.append(press.compress(ids))
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                tokens.append(tokens[-1] + len(ids) // 4)
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= SEGMENT_BYTES or len(doc_ids) >= SEGMENT_DOCS:
                    yield segment()
                    doc_ids, tokens, offsets, frames = [], tokens[-1:], [0], []
        if doc_ids:
            yield segment()

    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")
    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, "shard bigint, first_id bigint, last_id bigint, n_tokens bigint, segment binary")
     .write.parquet(f"{path}/segments"))


def documents_in(segment: bytes, dictionary: bytes, wanted: int | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, tokens before it in its shard, ids) of a segment's documents,
    or only of those with the id ``wanted``, without opening other frames."""
    if segment[:8] != MAGIC or segment[8:40] != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token segment of this dictionary")
    n = int.from_bytes(segment[40:48], "little")
    index = np.frombuffer(segment, "<i8", 3 * n + 2, 48)
    doc_ids, tokens, offsets = index[:n], index[n:2 * n + 1], index[2 * n + 1:]
    frames, open_frame = 48 + 8 * len(index), _codec(zstandard.ZstdDecompressor, dictionary)
    for i in range(n) if wanted is None else np.flatnonzero(doc_ids == wanted):
        ids = open_frame.decompress(segment[frames + offsets[i]:frames + offsets[i + 1]])
        yield None if doc_ids[i] == NO_ID else int(doc_ids[i]), int(tokens[i]), ids


def read_token_files(spark: SparkSession, path: str, digest=None, kind: str = "binary",
                     wanted: int | None = None) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it),
    n_tokens and ids.  ``digest``, a function of the id bytes with Spark type
    ``kind``, may take the place of the ids themselves.  With ``wanted`` only
    segments that can hold that doc_id are read."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    table = spark.read.parquet(f"{path}/segments")
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    if wanted is not None:
        table = table.filter(F.lit(wanted).between(F.col("first_id"), F.col("last_id")))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, segment in zip(batch["shard_start"].to_pylist(), batch["segment"]):
                rows = [(doc_id, start + before, len(ids) // 4, digest(ids) if digest else ids)
                        for doc_id, before, ids in documents_in(segment.as_py(), dictionary, wanted)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), None))],
                        ["doc_id", "start", "n_tokens", "ids"])

    # One row per written partition: small enough to send to every task.
    return (table.join(F.broadcast(starts), "shard").select("shard_start", "segment")
            .mapInArrow(opened, f"doc_id bigint, start bigint, n_tokens bigint, ids {kind}"))
