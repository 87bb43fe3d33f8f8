"""The shingle join against comparing all pairs of texts."""

import random

import pytest

from duowiki.llm import shingle_join
from duowiki.llm.components import components
from tests.llm.conftest import SCHEMA, folder, words


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def least_reachable(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def expected(rows, size, percent):
    sets = {}
    for r in rows:
        w = words(ascii_lower(r.text))
        sets[r.doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = least_reachable(sets, links)
    return sorted((d, len(s), least[d]) for d, s in sets.items())


def near_copies(n, seed):
    """Made-up texts, each a copy of another with a few words changed."""
    pick = random.Random(seed)
    texts = [" ".join(str(pick.randrange(500)) for _ in range(pick.randint(1, 90))) for _ in range(5)]
    while len(texts) < n:
        w = pick.choice(texts).split()
        for _ in range(pick.randint(0, 3)):
            w[pick.randrange(len(w))] = str(pick.randrange(500))
        texts.append(" ".join(w))
    return texts


@pytest.mark.parametrize("block", [512, 7])
def test_chains_of_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", block)
    monkeypatch.setattr(shingle_join, "LEAF", 3)
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(near_copies(600, 4))], SCHEMA)
    got = sorted(map(tuple, shingle_join.near_duplicates(docs, 4, 85).collect()))
    assert got == expected(docs.collect(), 4, 85)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents(spark, scale):
    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet")
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == expected(docs.collect(), 5, 80)


def test_odd_documents(spark, docs, empty):
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == expected(docs.collect(), 5, 80)
    assert shingle_join.near_duplicates(empty).collect() == []
    lost = spark.createDataFrame([(None, "a b c", None, None, 1)], SCHEMA)
    assert [tuple(r) for r in shingle_join.near_duplicates(lost).collect()] == [(None, 1, None)]


def test_components(spark):
    pick = random.Random(2)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    want = least_reachable({n for e in links for n in e}, links)
    assert got == {n: c for n, c in want.items() if n in got} and all(want[n] == n for n in set(want) - set(got))
