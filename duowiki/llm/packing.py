"""Best-fit packing of token sequences with certified repacking."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duowiki.llm.saved import saved
from duowiki.llm.tokens import MEMO_PIECES, encoder

CELL_PIECES = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 memo_pieces: int = MEMO_PIECES) -> DataFrame:
    """Lengths and checksums of each document's pieces of ``capacity`` tokens
    at most: doc_id, piece, start, length, ids_crc32.

    Each document ends with ``end_id``; null text is empty, so every document
    has a piece.  Only longer documents are cut, and their first piece takes
    what does not fill whole sequences.  ``memo_pieces`` trades the memory of a
    worker for speed.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, memo_pieces).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                at, length = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    out.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                    at, length = at + length, capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if out else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by dual feasible
    functions: transformed lengths that still fit wherever the real ones do.

    One family lifts lengths above capacity - a to the whole capacity and
    drops those below a; the other rounds lengths down to k-ths of a sequence.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    mass = np.cumsum(count * np.arange(capacity + 1))
    upto = np.cumsum(count)
    a = np.arange(1, capacity // 2 + 1)
    lifted = (upto[-1] - upto[capacity - a]) * capacity + mass[capacity - a] - mass[a - 1]
    best = -(-int(max(lifted.max(initial=0), mass[-1])) // capacity)
    sizes = np.arange(capacity + 1)
    for k in range(1, 33):
        whole = (sizes * (k + 1)) % capacity == 0
        parts = np.where(whole, sizes * k, (sizes * (k + 1) // capacity) * capacity)
        best = max(best, -(-int((count * parts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each length, longest first, goes where it leaves
    the least room.  Returns sequence number, offset and number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, n = 0, 0  # bit r is set while some sequence has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = open_rooms >> length
        if fits:
            r = length + (fits & -fits).bit_length() - 1
            s = room[r].pop()
            if not room[r]:
                open_rooms ^= 1 << r
        else:
            r, s, n = capacity, n, n + 1
        sequence[i], offset[i] = s, capacity - r
        if r > length:
            room[r - length].append(s)
            open_rooms |= 1 << (r - length)
    return sequence, offset, n


def pack(pieces: DataFrame, capacity: int, cell_pieces: int = CELL_PIECES, rounds: int = 3) -> DataFrame:
    """Add sequence_id, offset and certified to ``pieces`` of 1 to
    ``capacity`` tokens, in as few sequences as it can.

    Pieces are dealt at random into cells of about ``cell_pieces``, each packed
    by best-fit decreasing.  A cell that needs no more sequences than its lower
    bound is certified and stays.  From the others, all sequences with gaps
    move, whole, to new cells, where their pieces are packed again beside those
    of other cells; a new packing counts only if it takes fewer sequences.
    This repeats ``rounds`` times at most, or until one cell holds all gaps.
    """
    names = pieces.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
                       + ["sequence_id bigint", "offset bigint", "certified boolean"])

    def packer(number: int):
        def packed(table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            sequence, offset, n = best_fit(lengths, capacity)
            certified = n <= lower_bound(lengths, capacity)
            sequence += (number << 56) + (table["cell"][0].as_py() << 24)
            if "sequence_id" in table.column_names:
                old = table["sequence_id"].to_numpy()
                if len(np.unique(old)) <= n:
                    sequence, offset = old, table["offset"].to_numpy()
            return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(offset)).append_column("certified", pa.array([certified] * len(lengths)))
        return packed

    def dealt(df: DataFrame, n: int, *by: str) -> DataFrame:
        cells = max(1, -(-n // cell_pieces))
        return df.withColumn("cell", F.pmod(F.xxhash64(*by), F.lit(cells)))

    n = pieces.count()
    packing = saved(dealt(pieces, n, "doc_id", "piece", "start").groupBy("cell")
                    .applyInArrow(packer(0), schema), "packing")
    settled = []
    for number in range(1, rounds + 1):
        if n <= cell_pieces:
            break
        used = packing.groupBy("sequence_id").agg(F.sum("length").alias("used"))
        gaps = used.filter(F.col("used") < capacity).select("sequence_id")
        moving = saved(packing.filter("not certified").join(gaps, "sequence_id", "left_semi"), "gaps")
        settled.append(packing.filter("certified").unionByName(
            packing.filter("not certified").join(gaps, "sequence_id", "left_anti")))
        n = moving.count()
        packing = saved(dealt(moving, n, "sequence_id").groupBy("cell")
                        .applyInArrow(packer(number), schema), "packing")
    for part in settled:
        packing = packing.unionByName(part)
    return packing
