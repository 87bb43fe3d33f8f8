"""Token files: an exact round trip of every text."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from duowiki.llm import token_files
from duowiki.session import fresh_dir
from tests.llm.conftest import SCHEMA, folder, tokenizer

WORD = "word_bpe_49k.json"


@pytest.mark.parametrize("table", ["made", "odd", "nothing"])
def test_round_trip(spark, docs, empty, table, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_DOCS", 5)
    docs = {"made": docs, "nothing": empty, "odd": spark.read.parquet(f"{folder('odd')}/documents.parquet")}[table]
    path = fresh_dir(spark, "round-trip")
    token_files.write_token_files(docs, path, tokenizer(WORD), 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    encode, start = Tokenizer.from_file(tokenizer(WORD)).encode, 0
    for doc in sorted(docs.collect(), key=lambda d: d.doc_id):
        ids = [*encode(doc.text or "", add_special_tokens=False).ids, 2]
        r = got.pop(doc.doc_id)
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    assert not got


def test_one_document(spark, docs):
    path = fresh_dir(spark, "one")
    token_files.write_token_files(docs, path, tokenizer(WORD), 2)
    whole = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    assert token_files.read_token_files(spark, path, wanted=18).collect() == [whole[18]]
    assert token_files.read_token_files(spark, path, wanted=19).collect() == []


def test_null_and_repeated_ids(spark):
    rows = [(None, "b", None, None, 1), (4, "c", None, None, 1), (4, "a", None, None, 1)]
    path = fresh_dir(spark, "ties")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), path, tokenizer(WORD), 2)
    assert [(r.doc_id, r.start) for r in token_files.read_token_files(spark, path).orderBy("start").collect()] == [
        (None, 0), (4, 2), (4, 4)]
