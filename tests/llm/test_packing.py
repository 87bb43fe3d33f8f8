"""Packing: pieces against whole encodings, sequences against their rules."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from duowiki.llm import packing
from tests.llm.conftest import tokenizer

BYTE = "byte_bpe_50k.json"


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_whole_texts(docs):
    encode = Tokenizer.from_file(tokenizer(BYTE)).encode
    rows = packing.token_pieces(docs, tokenizer(BYTE), 0, 64).collect()
    for doc in docs.collect():
        ids = [*encode(doc.text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece):
            assert r.start == at and (r.length == 64 or r.piece == 0)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)


def test_sequences(spark):
    """One cell meets the bound closely; many tiny ones come nearer to it by exchange."""
    lengths = np.random.default_rng(5).integers(1, 101, 3000)
    pieces = spark.createDataFrame([(i, 0, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long")
    used = []
    for cell, rounds in ((100_000, 3), (150, 3), (150, 0)):
        rows = packing.pack(pieces, 100, cell, rounds).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        used.append(check(rows, 100))
    bound = packing.lower_bound(lengths, 100)
    assert bound <= used[0] <= 1.01 * bound and used[0] <= used[1] < used[2]


def test_lower_bound_and_empty(spark, empty):
    assert packing.lower_bound(np.array([51] * 7), 100) == 7
    assert packing.lower_bound(np.array([34] * 9), 100) == 5
    assert packing.best_fit(np.array([60, 50, 50, 40]), 100)[2] == 2
    assert packing.pack(packing.token_pieces(empty, tokenizer(BYTE), 0, 64), 64).collect() == []
