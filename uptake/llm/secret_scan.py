"""Credentials left in texts, found by regular expressions behind a trigram index.

From each rule's expression follows which trigrams every match must hold: an OR over alternatives,
each an AND of trigrams. A batch of documents is one index segment. It lists the documents of every
wanted trigram, intersects the lists, and runs the expression only on the documents that remain. A
rule whose matches need no trigram, such as a run of hex digits, is run on all of them. Segments
are built where the rows are read, so nothing is shuffled.

Trigrams are indexed in lower case, so rules may ignore case. Offsets count code points. Defined
cases: null and empty texts have no secrets; every row is scanned on its own, repeated ids too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import words

_GAP = "\0"
_MOST_ALTERNATIVES = 64  # beyond this a part of an expression counts as unknown, which is safe


class Rule(NamedTuple):
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    flags: int = re.ASCII


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)


def _literals(tree) -> set[str]:
    """Alternatives of what an expression spells out, with a gap wherever it is unknown."""
    found = {""}
    for kind, value in tree:
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.SUBPATTERN:
            more = _literals(value[3])
        elif kind is op.BRANCH:
            more = set().union(*map(_literals, value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, part = value
            more = _literals(part) if most == 1 else {x + _GAP for x in _literals(part)}
            if least == 0:
                more = more | {""} if most == 1 else {_GAP}
        elif kind is op.AT:
            more = {""}
        else:
            more = {_GAP}
        if len(found) * len(more) > _MOST_ALTERNATIVES:
            more = {_GAP}
        found = {a + b for a in found for b in more}
    return found


def trigram_query(rule: Rule) -> list[set[bytes]]:
    """Sets of trigrams of which each match holds one set in full; no sets: any text may match."""
    sets = []
    for spelled in _literals(_parser.parse(rule.pattern, rule.flags)):
        runs = [run.encode().lower() for run in spelled.split(_GAP)]
        grams = {run[i : i + 3] for run in runs for i in range(len(run) - 2)}
        if not grams:
            return []
        if grams not in sets:
            sets.append(grams)
    return sets


class Segment:
    """The documents of one batch by the wanted trigrams they hold."""

    def __init__(self, column: pa.Array, wanted: np.ndarray):
        data, offsets = words.utf8(column)
        data = words.LOWER[data]
        codes = data[:-2].astype(np.int32) << 16
        codes |= data[1:-1].astype(np.int32) << 8
        codes |= data[2:]
        found = wanted[codes]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * len(column) + np.searchsorted(offsets, at, "right") - 1)
        self._documents = pairs % max(1, len(column))
        self._edges = np.searchsorted(pairs // max(1, len(column)), np.arange(257))
        self._all = np.arange(len(column))

    def search(self, query: list[list[int]]) -> np.ndarray:
        """Documents that hold all trigrams of at least one set; every document without sets."""
        if not query:
            return self._all
        found = [np.zeros(0, np.int64)]
        for numbers in query:
            lists = sorted((self._documents[self._edges[n] : self._edges[n + 1]] for n in numbers), key=len)
            common = lists[0]
            for more in lists[1:]:
                common = np.intersect1d(common, more, assume_unique=True)
            found.append(common)
        return np.unique(np.concatenate(found))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id and spans: kind, start and end of each match, by start and then rule order."""
    queries = [trigram_query(rule) for rule in rules]
    grams = sorted(set().union(*(g for query in queries for g in query)))
    if len(grams) > 255:
        raise ValueError("one segment indexes up to 255 trigrams; scan with fewer rules at a time")
    number = {gram: i + 1 for i, gram in enumerate(grams)}
    numbered = [[[number[g] for g in grams] for grams in query] for query in queries]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, np.uint8)
        for gram, i in number.items():
            wanted[int.from_bytes(gram, "big")] = i
        patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for batch in words.pieces(batches):
            segment = Segment(batch.column("text"), wanted)
            texts = batch.column("text").to_pylist()
            spans: list[list] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, numbered)):
                for i in segment.search(query).tolist():
                    for match in pattern.finditer(texts[i] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans[i].append((match.start(), order, match.end()))
            rows = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each kind a document holds, and where."""
    found = find_secrets(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    number = {rule.kind: (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long") for rule in RULES}
    return found.select(
        "doc_id",
        *[count.alias(f"n_{kind}") for kind, count in number.items()],
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )
