"""Exact token counts of every prefix of a text, without encoding the text again for each question.

A byte-pair tokenizer cuts a piece of text in one way only, and so it does with every prefix of it.
The last token of a prefix is the one that can stand behind the last token of what comes before it:
the two are neighbours if no merge rule would join characters across their border earlier than it
joins those inside them. So one forward pass over a piece finds the last token, and the number of
tokens, of all its prefixes, each from an earlier one.

Texts are made of blank-separated words, and a word's tokens don't depend on its neighbours. Each task
runs over a distinct word once, and a document's count at any word's end is a running sum. That
answers how long a text is, whether it keeps to a limit, and where to cut it.

This holds for tokenizers that drop white space and mark the end of a piece (``end_of_word_suffix``);
others are refused. The tokenizer's own rules for letter case, accents and the border between letters and
signs are applied by its library; its special strings count as one token each wherever they occur.

Defined cases: a null text is empty and has no tokens; rows that repeat an id are counted each.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from uptake.llm import words

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048
REMEMBERED = 1 << 20  # words, and pieces of words, whose counts a worker keeps before it starts again


class PrefixCounter:
    """Counts tokens as the tokenizer of the given JSON definition makes them."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self._suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self._suffix:
            raise ValueError("the tokenizer should be a BPE model that marks the end of a word")
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._parts = {"".join(pair): pair for pair in pairs}
        self._starts = {token[:i] for token in model["vocab"] for i in range(1, len(token) + 1)}
        self._vocabulary = model["vocab"]
        self._longest = max(map(len, model["vocab"]))
        self._own: dict[str, bool] = {}
        self._counts: dict[str, int] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._edges: tuple[dict, dict] = {}, {}
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        special = [re.escape(t["content"]) for t in parsed["added_tokens"]]
        self._special = re.compile("(" + "|".join(special) + ")") if special else None

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token as it is built, and the rank of the merge that ends it."""
        found, part = [(token, math.inf)], token
        while part in self._parts:
            pair = self._parts[part]
            part = pair[side]
            found.append((part, self._ranks[pair]))
        found.reverse()
        self._edges[side][token] = found
        return found

    def _apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge joins the two tokens, or parts of them, before the rank ``until``."""
        a, b, i, j = self._edges[1].get(left) or self._edge(left, 1), self._edges[0].get(right) or self._edge(right, 0), 0, 0
        ranks = self._ranks
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = ranks.get((x, y))
            # Of two equal pairs that overlap, the left one is merged first.
            if rank is not None and rank < until and rank < x_until and rank <= y_until:
                return False
            if x_until <= y_until:
                if i + 1 == len(a):
                    return True
                i += 1
            else:
                j += 1

    def _follows(self, last: str, token: str) -> bool:
        """Whether the token can stand behind the last token of what comes before it."""
        known = self._pairs.get((last, token))
        if known is None:
            if len(self._pairs) > REMEMBERED:
                self._pairs.clear()
            known = self._pairs[last, token] = self._apart(last, token)
        return known

    def _reached(self, token: str) -> bool:
        """Whether the token's own text is encoded as this token."""
        known = self._own.get(token)
        if known is None:
            pair = self._parts.get(token)
            known = pair is None or (self._reached(pair[0]) and self._reached(pair[1]) and self._apart(*pair, self._ranks[pair]))
            self._own[token] = known
        return known

    def _open_prefixes(self, piece: str) -> tuple[list[int], list[str | None]]:
        """Tokens and last token of every prefix with more of the piece behind it."""
        counts, last = [0] * len(piece), [None] * len(piece)
        starts, vocabulary, own = self._starts, self._vocabulary, self._own
        for i in range(len(piece) - 1):
            for j in range(i + 1, len(piece)):
                token = piece[i:j]
                if token not in starts:
                    break
                if last[j] is None and token in vocabulary and (own.get(token) or self._reached(token)) and (i == 0 or self._follows(last[i], token)):
                    counts[j], last[j] = counts[i] + 1, token
        return counts, last

    def _closed(self, piece: str, end: int, counts: list[int], last: list[str | None]) -> int:
        """Tokens of the first ``end`` characters when the piece ends there."""
        for i in range(max(0, end - self._longest), end):
            token = piece[i:end] + self._suffix
            if token in self._vocabulary and self._reached(token) and (i == 0 or self._follows(last[i], token)):
                return counts[i] + 1
        raise ValueError(f"the vocabulary lacks a character of {piece!r}")

    def _pieces(self, word: str) -> Iterator[tuple[str, str | None]]:
        """The word's normalised pieces and their bytes as the vocabulary writes them; no bytes for special strings."""
        for i, part in enumerate(self._special.split(word) if self._special else [word]):
            if i % 2:
                yield part, None
            elif part:
                text = self._normalizer.normalize_str(part) if self._normalizer else part
                for piece, (start, end) in self._splitter.pre_tokenize_str(text):
                    yield text[start:end], piece

    def count(self, word: str) -> int:
        """Tokens of a text without blanks."""
        return sum(1 if piece is None else self._piece_count(piece) for _, piece in self._pieces(word))

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; none of them has a blank."""
        plain = not self._special or not self._special.search(" ".join(texts))
        text = " ".join(texts)
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        parts = np.cumsum([0, *(len(part) + 1 for part in text.split(" "))])
        if not plain or len(parts) != len(texts) + 1:  # special strings, or rarer kinds of white space
            return np.array([self.count(t) for t in texts], np.int64)
        pieces = self._splitter.pre_tokenize_str(text)
        whose = np.searchsorted(parts, [start for _, (start, _) in pieces], "right") - 1
        return np.bincount(whose, [self._piece_count(piece) for piece, _ in pieces], len(texts)).astype(np.int64)

    def _piece_count(self, piece: str) -> int:
        known = self._counts.get(piece)
        if known is None:
            whole = piece + self._suffix
            known = 1 if whole in self._vocabulary and self._reached(whole) else self._closed(piece, len(piece), *self._open_prefixes(piece))
            if len(self._counts) > REMEMBERED:
                self._counts.clear()
            self._counts[piece] = known
        return known

    def prefixes(self, word: str) -> list[int]:
        """Tokens of a text without blanks if it ended after 0, 1, 2, ... of its visible characters."""
        # By normalised character; characters that the tokenizer may combine are visible as one.
        table = [0]
        for text, piece in self._pieces(word):
            before = table[-1]
            kinds = {unicodedata.category(c)[0] in "LN" for c in text}
            if piece is None or len(kinds) > 1:  # a few signs and letters that count as one piece only when complete
                table += [before + self.count(text[:i]) for i in range(1, len(text))]
                table.append(before + self.count(text))
            else:
                counts, last = self._open_prefixes(piece)
                ends = np.cumsum([len(c.encode()) for c in text]).tolist()
                table += [before + self._closed(piece, end, counts, last) for end in ends]
        ends = np.cumsum([0, *(len(self._normalizer.normalize_str(c)) if self._normalizer else len(c) for c in self.visible(word))])
        return [table[end] for end in ends]

    def visible(self, word: str) -> list[str]:
        """The word's characters, each with its accents and other marks; special strings in single signs."""
        parts = self._special.split(word) if self._special else [word]
        return [c for i, part in enumerate(parts) for c in (part if i % 2 else regex.findall(r"\X", part))]


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> tuple[PrefixCounter, dict[int, int]]:
    """A worker's counter and the counts of words by their hash, for all tasks that it is given."""
    return PrefixCounter(definition), {}


def _counted(definition: str, here: words.Words) -> np.ndarray:
    """Tokens of every word; each distinct one is counted once."""
    counter, known = _counter(definition)
    hashes, at, which = np.unique(here.hashes, return_index=True, return_inverse=True)
    if len(known) > REMEMBERED:
        known.clear()
    counts = np.fromiter((known.get(h, 0) for h in hashes.tolist()), np.int64, len(hashes))
    new = np.flatnonzero(counts == 0)
    for i in range(0, len(new), 256):
        some = new[i : i + 256]
        texts = [here.data[s:e].tobytes().decode() for s, e in zip(here.starts[at[some]].tolist(), here.ends[at[some]].tolist())]
        counts[some] = counter.counts(texts)
    known.update(zip(hashes[new].tolist(), counts[new].tolist()))
    return counts[which]


def count_tokens(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_bytes and n_tokens, one row per row."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            here = words.split(batch.column("text"))
            total = np.append(0, np.cumsum(_counted(definition, here)))[here.first]
            _, offsets = words.utf8(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(total))], ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def cut_to_budget(docs: DataFrame, definition: str, budget: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, text and n_tokens: of every text the longest prefix with at most ``budget`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, _ = _counter(definition)
        for batch in words.pieces(batches):
            here = words.split(batch.column("text"))
            running = np.append(0, np.cumsum(_counted(definition, here)))
            _, offsets = words.utf8(batch.column("text"))
            texts, counts = [], []
            for i, (first, end) in enumerate(zip(here.first[:-1].tolist(), here.first[1:].tolist())):
                fits = int(np.searchsorted(running, running[first] + budget, "right")) - 1
                stop, n = int(offsets[i + 1]), int(running[min(fits, end)] - running[first])
                if fits < end:  # the budget runs out in this word
                    start, stop = int(here.starts[fits]), int(here.ends[fits])
                    word = here.data[start:stop].tobytes().decode()
                    table = counter.prefixes(word)
                    seen = max(k for k, more in enumerate(table) if n + more <= budget)
                    stop, n = start + len("".join(counter.visible(word)[:seen]).encode()), n + table[seen]
                texts.append(here.data[int(offsets[i]) : stop].tobytes().decode())
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_tokens"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(cut, "doc_id long, text string, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """How many tokens each document has, and whether they exceed ``limit``.

    ``tokenizer`` is a JSON definition file; by default the one in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(spark.read.parquet(os.path.join(folder, "documents.parquet")), definition)
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
