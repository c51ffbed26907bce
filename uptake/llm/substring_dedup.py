"""Removal of passages that the corpus already has elsewhere, word for word.

Every run of ``length`` consecutive words is a window. All windows are hashed (Rabin-Karp) and sent
to the owner of their hash, which finds those that start earlier in the corpus: in a document with
a smaller id, or earlier in the same one. Overlapping windows of a document merge into the longest
removable spans. Each passage thus stays once, where it occurs first.

Defined cases: null and empty texts have no words; a text shorter than a window keeps all of them;
equal rows are one document and don't count as repeating themselves; different texts that share an id
are documents of their own, in the order of their hashes; null ids come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import postings, words
from uptake.session import stored

LENGTH = 20


def _documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id, text, id and mark; the last two tell documents apart.

    ``mark`` is a hash of the text where different texts may share the id. Elsewhere it is 0, which
    takes next to no room in a shuffle.
    """
    own = F.col(doc_id).cast("long")
    source = docs.select(own.alias("doc_id"), F.col(text).alias("text"), F.coalesce(own, F.lit(postings.NULL_ID)).alias("id"))
    of_text = F.xxhash64("text")
    shared = source.groupBy("id").agg((F.min(of_text) < F.max(of_text)).alias("shared")).filter("shared").select("id")
    marked = postings.marked(source, stored(shared, "shared-ids"), "shared")
    return marked.select("doc_id", "text", "id", F.when(F.col("shared"), of_text).otherwise(F.lit(0).cast("long")).alias("mark"))


def _owner(ids: np.ndarray, marks: np.ndarray, buckets: int) -> np.ndarray:
    return postings.owner(words.mix(ids.view(np.uint64) ^ words.mix(marks.view(np.uint64))), buckets)


def _later(hashes: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat an earlier one, and which are the first of their kind.

    Entries come in any order. Copies of one (id, mark, start) are the same window.
    """
    order, fresh = postings.groups(hashes)
    many = ~fresh
    many[:-1] |= ~fresh[1:]  # members of groups of two or more
    some = order[many]
    rank = np.cumsum(fresh)[many]
    sure = np.lexsort((starts[some], marks[some], ids[some], rank))
    some, rank = some[sure], rank[sure]
    first = np.ones(len(some), bool)
    first[1:] = rank[1:] != rank[:-1]
    leader = some[np.maximum.accumulate(np.where(first, np.arange(len(some)), 0))] if len(some) else some
    repeats = np.zeros(len(hashes), bool)
    repeats[some] = (ids[some] != ids[leader]) | (marks[some] != marks[leader]) | (starts[some] != starts[leader])
    firsts = np.ones(len(hashes), bool)
    firsts[some[~first]] = False
    return repeats, firsts


def _repeated_windows(source: DataFrame, length: int) -> DataFrame:
    """One row (id, mark, starts) for each document with repeated windows.

    ``starts`` are the word positions at which they start, as packed 32-bit integers.
    """
    schema = f"{postings.SCHEMA}, marks binary"
    buckets = postings.bucket_count(source, "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            found = words.split(batch.column("text"))
            at = words.window_starts(found, length)
            if not len(at):
                continue
            hashes = words.windows(found.hashes, length)[at]
            text_of = found.text_of()[at]
            ids, marks = batch.column("id").to_numpy()[text_of], batch.column("mark").to_numpy()[text_of]
            starts = at - found.first[text_of]
            repeats, firsts = _later(hashes, ids, marks, starts)
            yield postings.pack(postings.owner(hashes[firsts], buckets), hashes[firsts], ids[firsts], starts[firsts], rising=True, marks=marks[firsts])
            if repeats.any():
                ids, marks, starts = ids[repeats], marks[repeats], starts[repeats]
                yield postings.pack(_owner(ids, marks, buckets), None, ids, starts, rising=True, marks=marks)

    def compared(rows: pa.Table) -> pa.Table:
        known = pc.equal(pc.binary_length(rows["hashes"]), 0)
        new, old = rows.filter(pc.invert(known)), rows.filter(known)
        ids, starts, hashes = postings.unpack(new, rising=True)
        marks = postings.marks_of(new)
        repeats, _ = _later(hashes, ids, marks, starts)
        more_ids, more_starts, _ = postings.unpack(old, rising=True)
        ids, starts = np.append(ids[repeats], more_ids), np.append(starts[repeats], more_starts)
        marks = np.append(marks[repeats], postings.marks_of(old))
        order = np.lexsort((starts, marks, ids))
        ids, marks, starts = ids[order], marks[order], starts[order]
        return pa.Table.from_batches([postings.pack(_owner(ids, marks, buckets), None, ids, starts, rising=True, marks=marks)])

    def gathered(rows: pa.Table) -> pa.Table:
        ids, starts, _ = postings.unpack(rows, rising=True)
        marks = postings.marks_of(rows)
        order = np.lexsort((starts, marks, ids))
        ids, marks, starts = ids[order], marks[order], starts[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])
        edges = np.append(np.flatnonzero(fresh), len(ids))
        return pa.table({"id": ids[edges[:-1]], "mark": marks[edges[:-1]], "starts": postings.binary(starts.astype(np.int32), edges)})

    repeats = source.mapInArrow(hashed, schema).groupBy("bucket").applyInArrow(compared, schema)
    return repeats.groupBy("bucket").applyInArrow(gathered, "id long, mark long, starts binary")


def without_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_words, n_removed and text: the words that stay, joined by one space."""
    source = _documents(docs, doc_id, text)
    both = source.join(_repeated_windows(source, length), ["id", "mark"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            here = words.split(batch.column("text"))
            each = pc.fill_null(pc.binary_length(batch.column("starts")), 0).to_numpy(zero_copy_only=False) // 4
            starts = postings.flat(batch.column("starts"), np.int32) + np.repeat(here.first[:-1], each)
            last = np.repeat(here.first[1:], each)
            change = np.zeros(len(here.hashes) + 1, np.int64)
            np.add.at(change, np.minimum(starts, last), 1)
            np.add.at(change, np.minimum(starts + length, last), -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            text_of = here.text_of()[kept]
            joined = np.zeros(len(kept), np.int64)  # one byte more where another word follows
            joined[:-1] = text_of[1:] == text_of[:-1]
            stays = np.zeros(len(here.data) + 1, np.int8)
            stays[here.starts[kept]] += 1
            np.subtract.at(stays, here.ends[kept] + joined, 1)
            data = here.data[np.cumsum(stays[:-1], dtype=np.int8) > 0]
            data[~words.NOT_BLANK[data]] = 32
            bytes_to = np.append(0, np.cumsum(here.ends[kept] - here.starts[kept] + joined))
            edges = np.searchsorted(text_of, np.arange(len(batch) + 1))
            offsets = pa.py_buffer(bytes_to[edges].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(here.counts().astype(np.int64)),
                    pa.array(here.counts().astype(np.int64) - np.diff(edges)),
                    pa.Array.from_buffers(pa.string(), len(batch), [None, offsets, pa.py_buffer(data)]),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return both.select("doc_id", "text", "starts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 20-word passages leaves of each document, as counts and a digest."""
    left = without_repeats(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
