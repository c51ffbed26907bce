"""Hashes with the documents they occur in, packed for a shuffle.

Work that compares every word or window of a corpus sends each hash to the task that owns its range
of hash values. One shuffled row per hash would be mostly overhead, so a map task packs what one
owner gets from a batch into a single row: the hashes, the ids of their documents as runs, and one
small number per hash. Owners are ranges of the hash, as many as the corpus size asks for, so what
one task holds stays the same at every size. Senders combine equal hashes of a batch first, so a
hash that most documents share costs its owner one entry per batch and not one per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators import membership

SCHEMA = "bucket int, docs binary, runs binary, low binary, high binary, hashes binary"
_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
NULL_ID = -(2**63)


def row_key(doc_id: str, text: str) -> Column:
    """A hash of a row's id and text: only equal rows share it, also where ids are null or repeat."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text))


def marked(docs: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """``docs`` with a boolean column ``mark``: true where the id is in ``ids``, and for some more.

    The texts needn't be shuffled for it.
    """
    return membership.marked(docs, ids, "id", mark)


def bucket_count(docs: DataFrame, text: str, megabytes: int = 16) -> int:
    """Owners needed when each takes the hashes of about ``megabytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(size / (megabytes << 20)))


def owner(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The owner of each hash: equal ranges of its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def ids_of(column: pa.Array) -> np.ndarray:
    """Document ids as integers; null ids share one value that sorts first."""
    return pc.fill_null(column.cast(pa.int64()), NULL_ID).to_numpy(zero_copy_only=False)


def binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary value per range between ``edges`` of ``values``."""
    width = values.dtype.itemsize
    offsets = np.asarray(edges * width, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def flat(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All binary values of a column as one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, dtype)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    width = np.dtype(dtype).itemsize
    return np.frombuffer(column.buffers()[2], dtype, (int(offsets[-1]) - int(offsets[0])) // width, int(offsets[0]))


def pack(buckets: np.ndarray, hashes: np.ndarray | None, ids: np.ndarray, numbers: np.ndarray, rising: bool, marks: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket. ``rising`` numbers grow within a document and are kept as steps.

    ``marks`` tell documents with the same id apart; they add a column of that name.
    """
    n = len(buckets)
    order = np.argsort(buckets.astype(np.uint16 if n and buckets.max() < 2**16 else np.uint32), kind="stable")
    buckets, ids, numbers = buckets[order], ids[order], numbers[order].astype(np.int64)
    fresh = np.ones(n, bool)
    fresh[1:] = buckets[1:] != buckets[:-1]
    edges = np.append(np.flatnonzero(fresh), n)
    fresh[1:] |= ids[1:] != ids[:-1]
    if marks is not None:
        marks = marks[order]
        fresh[1:] |= marks[1:] != marks[:-1]
    if rising:
        fresh[1:] |= numbers[1:] < numbers[:-1]
        numbers[1:] = np.where(fresh[1:], numbers[1:], np.diff(numbers))
    runs = np.flatnonzero(fresh)
    run_edges = np.searchsorted(runs, edges)
    lengths = np.diff(np.append(runs, n)).astype(np.uint32)
    empty = np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(buckets[edges[:-1]].astype(np.int32)),
            binary(ids[runs], run_edges),
            binary(lengths, run_edges),
            binary(numbers.astype(np.uint8), edges),
            binary((numbers >> 8).astype(np.uint32), edges),
            binary(empty, np.zeros_like(edges)) if hashes is None else binary(hashes[order], edges),
            *([] if marks is None else [binary(marks[runs], run_edges)]),
        ],
        _NAMES if marks is None else [*_NAMES, "marks"],
    )


def unpack(rows: pa.Table, rising: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers and hashes of packed rows, entry by entry."""
    lengths = flat(rows["runs"], np.uint32).astype(np.int64)
    ids = np.repeat(flat(rows["docs"], np.int64), lengths)
    numbers = flat(rows["low"], np.uint8) + (flat(rows["high"], np.uint32).astype(np.int64) << 8)
    if rising and len(numbers):
        total = np.cumsum(numbers)
        first = np.cumsum(lengths) - lengths
        numbers = total - np.repeat(total[first] - numbers[first], lengths)
    return ids, numbers, flat(rows["hashes"], np.uint64)


def marks_of(rows: pa.Table) -> np.ndarray:
    """The marks of packed rows, entry by entry."""
    return np.repeat(flat(rows["marks"], np.int64), flat(rows["runs"], np.uint32).astype(np.int64))


def groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order that brings equal hashes together, and where each group begins in it."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    return order, fresh
