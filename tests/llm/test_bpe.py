"""Byte-level ids and decoded texts against the tokenizers library."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duowiki.llm import bpe, queries
from duowiki.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.conftest import SCHEMA, folder, tokenizer

FILE = "byte_bpe_50k.json"
MIXED = "ab1'sSt .-\n\t é中 İÅñßŉǅƏƮȺȾ×÷º\xad—“\x00\x0b\x7f\x85\x1c\x1f ᠎  ​﻿ՠ😀𝒳 ́"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer(FILE))


def test_lexicon_finds_its_words_only():
    draw = random.Random(1)
    words = {bytes(draw.choices(b"abc", k=draw.randint(0, 7))): [draw.randint(0, 9)] * draw.randint(0, 3) for _ in range(500)}
    lexicon = Lexicon(np.frombuffer(compile_lexicon(words), "<i4"))
    tried = [bytes(draw.choices(b"abcd", k=draw.randint(0, 8))) for _ in range(3000)] + list(words)
    for word, n in zip(tried, lexicon.find(tried).tolist()):
        assert (n >= 0) == (word in words)
        assert n < 0 or lexicon.ids[lexicon.starts[n]:lexicon.starts[n + 1]].tolist() == words[word]


def test_lexicon_is_minimal():
    """All words over two letters with six letters need seven states."""
    words = {bytes(b"ab"[i >> k & 1] for k in range(6)): [i] for i in range(64)}
    assert len(Lexicon(np.frombuffer(compile_lexicon(words), "<i4")).final) == 7
    assert Lexicon(np.frombuffer(compile_lexicon({}), "<i4")).find([b"", b"a"]).tolist() == [-1, -1]


@pytest.mark.parametrize("size, block", [(0, 1 << 21), (300, 50)])
def test_odd_texts(spark, docs, library, size, block, monkeypatch):
    """Made-up texts of characters where split rules are easy to get wrong."""
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block)
    draw = random.Random(3)
    texts = ["".join(draw.choices(MIXED, k=draw.randint(1, 200))) for _ in range(2000)]
    rows = docs.union(spark.createDataFrame([(None if i == 7 else 50, t, None, None, 1) for i, t in enumerate(texts)], SCHEMA))
    found = bpe.decode(bpe.encode(rows.withColumn("ids", F.lit(1)), tokenizer(FILE), size), tokenizer(FILE))
    wanted = []
    for doc_id, text in rows.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)


def test_decoding_odd_ids(spark, library):
    """Ids of half a character, of no token, and none at all."""
    half = library.encode("中", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, half), (2, [10 ** 6]), (3, None), (4, []), (5, [50256])], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in bpe.decode(rows, tokenizer(FILE)).collect()}
    assert texts == {1: library.decode(half, skip_special_tokens=False), 2: "", 3: "", 4: "", 5: "<|endoftext|>"}


def test_digests_of_a_table(spark, library):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for r in spark.read.parquet(f"{folder('odd')}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        wanted.append((r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.token_round_trip(spark, folder("odd")).collect())) == sorted(wanted)


def test_empty_table_and_other_vocabularies(empty):
    assert bpe.encode(empty, tokenizer(FILE)).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(empty, tokenizer("word_bpe_49k.json"))
