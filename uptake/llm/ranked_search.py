"""The documents that best match each of a set of questions, by their words.

For a set of questions, only the words in them matter. So each document is reduced to a bag: how
often it holds each of these words. Its score then depends on the bag and on a length factor m alone,
and documents that agree in both are one class, whose score is computed once. Grouping compares the whole
bag and m, so a chance match of hashes never merges two classes. A task keeps the best classes of each
question, the best of all tasks are chosen, and only their members are listed, smallest id first.

Questions are taken in blocks of limited text, so the words and weights that tasks share stay small;
each block reads the documents again.

A word's weight w is floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with words, df of them with this
one. It adds w (10^9 tf div (1000 tf + 20 m)) to the score where it occurs tf times. With L words in
all documents, m is 50 + (50 n N div L) for a document of n words.

Defined cases: null and empty texts have no words and match nothing; rows that repeat a document id are
documents of their own; null ids come last among equal scores; rows that repeat an item id are one
question with all their words.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.llm import postings, words
from uptake.session import stored

BEST = 50
BLOCK_BYTES = 8 << 20  # text of the questions that are searched together, about
_CELLS = 1 << 22  # of the table of classes and words that is scored at once
_LAST_ID = 2**63 - 1


def _terms(column: pa.Array) -> words.Words:
    return words.split(column, words.ALPHANUMERIC, lower=True)


def _questions(items: DataFrame, item_id: str, text: str) -> tuple[list, list[np.ndarray]]:
    """Ids of one block's questions and the hashes of their distinct words."""
    found: dict = {}
    for row in items.select(item_id, text).toLocalIterator():
        hashes = _terms(pa.array([row[1]], pa.string())).hashes
        found[row[0]] = np.union1d(found.get(row[0], np.zeros(0, np.uint64)), hashes)
    return list(found), list(found.values())


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Rows (doc_id, n, bag): a document's words, and pairs of a vocabulary word's number and its count."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in words.pieces(batches):
            here = _terms(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, here.hashes), max(0, len(vocabulary) - 1))
            hit = np.flatnonzero(vocabulary[at] == here.hashes) if len(vocabulary) else at[:0]
            pairs, counts = np.unique(here.text_of()[hit] * max(1, len(vocabulary)) + at[hit], return_counts=True)
            text, term = np.divmod(pairs, max(1, len(vocabulary)))
            edges = np.searchsorted(text, np.arange(len(batch) + 1))
            bags = postings.binary(np.stack([term, counts], axis=1).astype(np.uint32).ravel(), 2 * edges)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(here.counts()), bags], ["doc_id", "n", "bag"])

    return docs.mapInArrow(reduced, "doc_id long, n long, bag binary")


def _bag_entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and count of every pair in a column of bags."""
    pairs = postings.flat(bags, np.uint32).reshape(-1, 2).astype(np.int64)
    sizes = np.array([len(b.as_buffer()) // 8 for b in bags], np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _document_counts(classes: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` words occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            row, term, _ = _bag_entries(batch.column("bag"))
            np.add.at(total, term, batch.column("members").to_numpy()[row])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    out = np.zeros(size, np.int64)
    for row in classes.select("bag", "members").mapInArrow(counted, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        out[row[0]] = row[1]  # one row per word of the block's questions
    return out


def _scored_classes(classes: DataFrame, weights: np.ndarray, asked: list[np.ndarray], best: int) -> DataFrame:
    """Rows (item, score, first, id): the ``best`` classes of each question, and for each task that has some."""
    shared = classes.sparkSession.sparkContext.broadcast((weights, asked))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        top: list[list[tuple[int, int, int]]] = [[] for _ in asked]
        step = max(1, _CELLS // max(1, len(weights)))
        for whole in batches:
            for begin in range(0, len(whole), step):
                batch = whole.slice(begin, step)
                row, term, tf = _bag_entries(batch.column("bag"))
                m, first, ids = (batch.column(c).to_numpy() for c in ("m", "first", "id"))
                worth = np.zeros((len(weights), len(batch)), np.int64)
                worth[term, row] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[row]))
                for own, terms in zip(top, asked):
                    score = worth[terms].sum(axis=0)
                    good = np.flatnonzero(score >= (own[0][0] if len(own) == best else 1))
                    if len(good) > best:
                        good = good[np.lexsort((first[good], -score[good]))[:best]]
                    for entry in zip(score[good].tolist(), (-first[good]).tolist(), ids[good].tolist()):
                        if len(own) < best:
                            heapq.heappush(own, entry)
                        else:
                            heapq.heappushpop(own, entry)
        found = np.array([(i, *entry) for i, own in enumerate(top) for entry in own], np.int64).reshape(-1, 4)
        found[:, 2] *= -1
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[:, i])) for i in range(4)], ["item", "score", "first", "id"])

    return classes.select("m", "bag", "first", "id").mapInArrow(scored, "item long, score long, first long, id long")


def _first_rows(rows: DataFrame, groups: list[str], order: list, best: int) -> DataFrame:
    """The ``best`` first rows of each group, numbered; tasks drop the others before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).filter(F.col("rank") <= best)


def search(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Columns item_id, rank, doc_id and score: the ``best`` documents of each question, if they score above 0."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc_id"), F.col(text).alias("text"))
    id_type = items.schema[item_id].dataType
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length(text))).first()[0] or 0) / block_bytes))
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        ids, asked = _questions(items.filter(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block), item_id, text)
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked]))
        bags = stored(_bags(docs, vocabulary), "search-bags")
        rows, total = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        if not total or not len(vocabulary):
            continue
        # Wide numbers in between, as n and N are both large in a large corpus.
        m = F.expr(f"50 + (cast(n as decimal(20,0)) * cast({50 * rows} as decimal(18,0))) div cast({total} as decimal(18,0))")
        members = bags.filter(F.octet_length("bag") > 0).select("doc_id", m.alias("m"), "bag").withColumn("id", F.xxhash64("m", "bag"))
        classes = stored(members.groupBy("id", "m", "bag").agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("first")), "search-classes")
        df = _document_counts(classes, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * rows + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        places = [np.searchsorted(vocabulary, terms) for terms in asked]
        top = _first_rows(_scored_classes(classes, weights, places, best), ["item"], [F.desc("score"), "first"], best)
        top = stored(top.select("item", "score", "first", "id"), "search-top")
        chosen = classes.join(top.select("id", "first").distinct(), ["id", "first"]).select("id", "first", "m", "bag")
        likely = postings.marked(members, top.select("id"), "likely").filter("likely")
        listed = _first_rows(likely.join(chosen, ["id", "m", "bag"]).select("id", "first", "doc_id"), ["id", "first"], ["doc_id"], best)
        ranked = _first_rows(top.join(listed.drop("rank"), ["id", "first"]), ["item"], [F.desc("score"), "doc_id"], best)
        names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
        out = out.unionByName(ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "score"))
    return out


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return search(docs, items)
