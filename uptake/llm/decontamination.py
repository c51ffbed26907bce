"""Documents that contain benchmark text.

A benchmark item is matched by its windows: every run of ``length`` consecutive words, or the whole
item when it is shorter. To find them without sending every window of the corpus anywhere, both
sides are winnowed: of the hashes of ``gram`` words inside each window only the smallest is kept.
Equal windows keep equal hashes, so a shared window always has a fingerprint in common and none is
missed. Fingerprints that meet are then extended: the windows around them are compared as text.

Items shorter than a window are fingerprinted whole, and documents get one more hash a word for each
short length that occurs.

Documents are known by a hash of their id and text on the way, so different texts under one id, also
the null one, are judged apart.

Defined cases: null and empty texts have no words and match nothing; equal rows share their answer;
repeated items count once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import postings, words
from uptake.session import stored

LENGTH = 10
GRAM = 5


def winnow(found: words.Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the smallest ``gram`` hash of every window of ``length`` words."""
    starts = words.window_starts(found, length)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    hashes = words.windows(found.hashes, gram)
    each = np.lib.stride_tricks.sliding_window_view(hashes, length - gram + 1)
    at = np.unique(starts + each[starts].argmin(axis=1))
    return at, hashes[at]


def _fingerprints(texts: DataFrame, length: int, gram: int, short: list[int], whole: bool = False) -> DataFrame:
    """Rows (id, at, size, hash) of columns id and text; size is minus the span's words for ``short`` spans.

    With ``whole``, a short span has to be the whole text.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            here = words.split(batch.column("text"), words.ALPHANUMERIC, lower=True)
            ids, text_of = postings.ids_of(batch.column("id")), here.text_of()
            kinds = [(gram, *winnow(here, length, gram))]
            for size in short:
                at = here.first[:-1][here.counts() == size] if whole else words.window_starts(here, size)
                kinds.append((-size, at, words.windows(here.hashes, size)[at]))
            for size, at, hashes in kinds:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[text_of[at]]),
                        pa.array((at - here.first[text_of[at]]).astype(np.int32)),
                        pa.array(np.full(len(at), size, np.int32)),
                        pa.array(hashes.view(np.int64)),
                    ],
                    ["id", "at", "size", "hash"],
                )

    return texts.mapInArrow(found, "id long, at int, size int, hash long")


def _word_lists(column: pa.Array) -> Iterator[list[bytes]]:
    here = words.split(column, words.ALPHANUMERIC)
    data = here.data.tobytes()
    for i, j in zip(here.first[:-1], here.first[1:]):
        yield [data[s:e].lower() for s, e in zip(here.starts[i:j].tolist(), here.ends[i:j].tolist())]


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    """Rows (id, size, window) of every window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            ids, sizes, texts = [], [], []
            for item, own in zip(batch.column("id").to_pylist(), _word_lists(batch.column("text"))):
                for i in range(max(1, len(own) - length + 1) if own else 0):
                    ids.append(item)
                    sizes.append(min(length, len(own)))
                    texts.append(b" ".join(own[i : i + length]).decode())
            arrays = [pa.array(ids, pa.string()), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "size", "window"])

    return items.mapInArrow(cut, "id string, size long, window string")


def _nearby_windows(candidates: DataFrame, length: int, gram: int) -> DataFrame:
    """Rows (id, start, size, window) of the windows that hold one of the ``hits`` of a text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            ids, starts, sizes, texts = [], [], [], []
            for doc, hits, own in zip(batch.column("id").to_pylist(), batch.column("hits").to_pylist(), _word_lists(batch.column("text"))):
                spans = set()
                for hit in hits:
                    at, size = hit["at"], hit["size"]
                    if size < 0:
                        spans.add((at, -size))
                    else:
                        spans.update((i, length) for i in range(max(0, at + gram - length), at + 1))
                for at, size in spans:
                    if at + size <= len(own):
                        ids.append(doc)
                        starts.append(at)
                        sizes.append(size)
                        texts.append(b" ".join(own[at : at + size]).decode())
            arrays = [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "start", "size", "window"])

    return candidates.mapInArrow(cut, "id long, start int, size int, window string")


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    length: int = LENGTH,
    gram: int = GRAM,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Rows (row_key, spans, items) of the documents that hold a window of an item.

    ``row_key`` is that of ``postings.row_key``, ``spans`` are the (start, size) word ranges of the
    windows, and ``items`` the ids, as strings, of the items they belong to.
    """
    docs = docs.select(postings.row_key(doc_id, text).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    windows = stored(_item_windows(items, length), "item-windows")
    short = [r[0] for r in windows.filter(F.col("size") < length).select("size").distinct().collect()]
    numbered = windows.select(F.lit(0).cast("long").alias("id"), F.col("window").alias("text")).distinct()
    known = stored(_fingerprints(numbered, length, gram, short, whole=True).select("size", "hash").distinct(), "item-fingerprints")
    hits = (
        _fingerprints(docs, length, gram, short)
        .join(known, ["size", "hash"], "left_semi")
        .groupBy("id")
        .agg(F.collect_set(F.struct("at", "size")).alias("hits"))
    )
    hits = stored(hits, "benchmark-candidates")
    # Most texts are left out before the shuffle of the join.
    likely = postings.marked(docs, hits.select("id"), "likely").filter("likely").drop("likely").join(hits, "id")
    owners = windows.groupBy("window").agg(F.array_sort(F.collect_set("id")).alias("items"))
    return (
        _nearby_windows(likely, length, gram)
        .join(owners, "window")
        .groupBy(F.col("id").alias("row_key"))
        .agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = benchmark_hits(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    counted = found.select(
        F.col("row_key").alias("id"),
        F.size(covered).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return (
        docs.select("doc_id", n_words.cast("long").alias("n_words"), postings.row_key("doc_id", "text").alias("id"))
        .join(counted, "id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )
