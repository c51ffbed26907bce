"""Ranked search against a plain computation over small documents with odd cases."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from uptake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs, items, best):
    bags = {i: collections.Counter(terms(t)) for i, t in docs}
    full = {i: b for i, b in bags.items() if b}
    count, total = len(full), sum(sum(b.values()) for b in full.values())
    df = collections.Counter(t for b in full.values() for t in b)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for doc, bag in full.items():
            m = 100 - 50 + (50 * sum(bag.values()) * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out.update((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1))
    return out


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choice("abcdeéñÉ中") for _ in range(rnd.randint(1, 3))) for _ in range(200)]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "--- !", "a" * 2000, " ".join(rnd.choice(vocabulary) for _ in range(40_000))]
    texts += texts[:3] * 40 + [t.replace(" ", ", ") for t in texts[:20]]  # large groups of equal bags
    docs = list(enumerate(texts))
    rnd.shuffle(docs)
    items = [(f"q{i}", " ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 12)))) for i in range(20)]
    return docs, items + [("none", None), ("unknown", "zzz"), ("q3", "a B"), items[0], ("copy", texts[0])]


@pytest.mark.parametrize("best, block_bytes", [(50, 1 << 20), (7, 150)])
def test_same_as_plain_search(spark, tables, best, block_bytes):
    docs, items = tables
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n int, item string").repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = ranked_search.search(table, asked, best, block_bytes=block_bytes)
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items, best)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two"), (4, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ONE")], "item_id int, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search.search(docs, items).orderBy("rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 3), (1, 3, None)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
