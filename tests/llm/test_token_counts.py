"""Token counts against the tokenizer's own library: whole texts, every prefix, and cuts to a budget."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from uptake.llm import token_counts

# Letters with and without accents, marks on their own, signs, and strings that look like special ones.
SIGNS = "abcdeinorstu'éèAB1!.-<|>ñçΣİß中文가각😀" + "é̈"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoded(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choice(SIGNS) for _ in range(rnd.randint(1, 12))) for _ in range(400)]
    words += ["don't", "they're<|endoftext|>so", "<|ENDOFTEXT|>", "international", "unbelievably"]
    made = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 40))) for _ in range(60)]
    return [None, "", " \t\n ", "x" * 400, " ".join(rnd.choice(words) for _ in range(30_000)), *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that the operator adds.
    return spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, hash string")


def test_every_prefix(definition, encoded, texts):
    counter = token_counts.PrefixCounter(definition)
    for word in {w for t in texts[5:] for w in (t or "").split()}:
        shown = counter.visible(word)
        assert "".join(shown) == word
        assert counter.prefixes(word) == [encoded("".join(shown[:i])) for i in range(len(shown) + 1)], word


def test_whole_texts(docs, definition, encoded, texts):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, definition).collect()}
    assert got == {i: (len((t or "").encode()), encoded(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("budget", [0, 1, 7, 60])
def test_cut_to_budget(docs, definition, encoded, texts, budget):
    counter = token_counts.PrefixCounter(definition)
    for row in token_counts.cut_to_budget(docs, definition, budget).collect():
        text = texts[row["doc_id"]] or ""
        assert text.startswith(row["text"]) and row["n_tokens"] == encoded(row["text"]) <= budget
        if row["text"] != text:  # the rest of the word that was cut would be too long, wherever it ends
            word = text[len(row["text"].rstrip()) :].split()[0] if row["text"][-1:].isspace() or not row["text"] else text[len(row["text"]) :].split()[0]
            shown = counter.visible(word)
            assert all(encoded(row["text"] + "".join(shown[:i])) > budget for i in range(1, len(shown) + 1))


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="BPE"):
        token_counts.PrefixCounter('{"model": {"type": "WordLevel", "vocab": {}}, "added_tokens": []}')
