"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import collections
import random
import re

import pytest

from uptake.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 10 * n else None, n, len(near))
    rows = set()
    for word, (form, n, near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, n, near, counts[form] if form else None))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Invented words in clusters of one and more errors, with runs of equal letters and shared halves."""
    rnd = random.Random(2)
    out = {}
    for _ in range(60):
        base = "".join(rnd.choice("abñÉ") for _ in range(rnd.randint(7, 12)))
        for _ in range(12):
            word, errors = base, rnd.randint(0, 2)
            for _ in range(errors):
                i, kind = rnd.randrange(len(word) + 1), rnd.randrange(3)
                word = word[:i] + ("" if kind == 0 else rnd.choice("abñÉ")) + word[i + (kind != 1) :]
            if len(word) >= 7:
                out[word] = 10 ** (3 - errors) + rnd.randrange(9)
    return out | {"a" * k: 10 ** (12 - k) for k in range(7, 11)} | {"x" * 3000: 2, "x" * 2999: 90}


@pytest.mark.parametrize("listed", [30, 20_000])
def test_same_as_comparing_all(spark, counts, listed):
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {(r["word"], r["n_near"], r["best"]) for r in spelling.near_words(vocabulary, listed).collect()}
    plain = plain_forms(counts)
    assert {(w, n) for w, n, _ in near} == {(r[0], r[4]) for r in plain if r[4]}
    assert {tuple(r) for r in spelling.spelling_forms(vocabulary).collect()} == plain


def test_words_of_texts(spark):
    texts = [None, "", "Écoleés ÉCOLEés, écoleés×", "naïvetés-naïvetés9naïvetés", "short Ākademie", "academies", "y" * 70_000, "y" * 70_000]
    expected = collections.Counter("".join(c.lower() if c < "\x80" else c for c in run) for t in texts for run in RUN.findall(t or ""))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    assert spelling.spelling_forms(spelling.count_words(docs.limit(0))).count() == 0
