"""Small document tables that the tests of this folder build."""

from __future__ import annotations

import os
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts: ordinary ones, copies that differ in white space, and odd ones.
TEXTS = [
    "the quick brown fox jumps over the lazy dog", "the quick  brown\tfox jumps over\nthe lazy dog",
    None, "", "   ", "!!! 123 ???", "a", "A a a a", "it's   <|endoftext|> here", "x\x1cy \x1f z", "é́ ü 　 中文 字",
    "don't stop " * 3000, "the quick brown fox jumps over the lazy dog", "line one\r\n\r\n  line two \n",
]


@pytest.fixture
def docs(spark):
    """Odd documents with a column whose name clashes with internal names."""
    rows = [(i * 3, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
