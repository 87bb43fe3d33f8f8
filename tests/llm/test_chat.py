"""Chat formatting against comparing all conversations; the turns are made up."""

import random

import pytest

from duowiki.llm import chat
from tests.llm.conftest import folder

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(rows):
    conversations = {}
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] or "")
    for r in rows:
        if r[0] is not None:
            conversations.setdefault(r[0], []).append(tuple(r[1:4]))
    whole = {c: sorted(t, key=key) for c, t in conversations.items()}
    beginnings = {repr(t[:i]) for t in whole.values() for i in range(1, len(t)) if t[i][0] != t[i - 1][0]}
    kept = {}
    for c in sorted(whole):
        if repr(whole[c]) not in beginnings:
            kept.setdefault(repr(whole[c]), c)
    return {c: "".join(f"<|im_start|>{'unknown' if r is None else r}\n{t or ''}<|im_end|>\n" for _, r, t in whole[c]) for c in kept.values()}


def rendered(turns):
    parts = {}
    for r in sorted(chat.format_chats(turns).collect(), key=lambda r: (r.conv_id, r.part)):
        parts.setdefault(r.conv_id, []).append(r.text)
    return {c: "".join(p) for c, p in parts.items()}


def test_snapshots(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    pick, rows = random.Random(1), [(None, 0, "user", "lost")]
    for conv in range(300):
        rows += [(conv, t, ("user", "assistant")[t % 2], pick.choice(["hi", "yes", None])) for t in range(pick.randint(1, 8))]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = rendered(turns)
    assert got == expected(rows) and len(got) < 250


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables(spark, scale):
    turns = spark.read.parquet(f"{folder(scale)}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert rendered(turns) == expected(turns.collect())


def test_empty(spark):
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
