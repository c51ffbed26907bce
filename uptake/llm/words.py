"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

A column's UTF-8 buffer is split at separator bytes and every word becomes a 64-bit hash, so one
call handles thousands of documents. Separators are ASCII, which never occur inside a multi-byte
character, so working on bytes gives the same words as working on characters.

Hashes are polynomials over random per-byte values modulo 2**64, finished with a mixing step. Two
given different words collide with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Everything but the ASCII blanks: space and the control characters from tab to carriage return.
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)

_SLICE = 1 << 20
_VALUES = np.random.default_rng(20240601).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 3  # odd, and one more than an odd multiple of two
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4B)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _SLICE + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _SLICE + 1)


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges in ``data``, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _SLICE, "right")))
        if ends[i] - at > _SLICE:  # one word longer than a slice
            total, power = 0, 1
            for k in range(at, ends[i], _SLICE):
                part = values[data[k : min(k + _SLICE, ends[i])]]
                total += power * int((part * _UP[: len(part)]).sum(dtype=np.uint64))
                power = power * int(_UP[_SLICE]) % 2**64
            out[i] = total % 2**64
        else:
            part = values[data[at : ends[j - 1]]]
            part *= _UP[: len(part)]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, dtype=np.uint64, out=total[1:])
            s, e = starts[i:j] - at, ends[i:j] - at
            out[i:j] = (total[e] - total[s]) * _DOWN[s]
        i = j
    return mix(out ^ (ends - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every given range of ``data``; ranges rise and don't overlap."""
    return _hash(data, starts, ends, _VALUES)


def split(column: pa.Array, inside: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Words of every text: the longest runs of bytes that ``inside`` (a table by byte) allows.

    ``lower`` hashes A-Z as a-z. A null or empty text has no words.
    """
    data, offsets = utf8(column)
    word = inside[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] = word[edges]
    end[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    del word, start, end
    values = _VALUES[LOWER] if lower else _VALUES
    return Words(_hash(data, starts, ends, values), starts, ends, np.searchsorted(starts, offsets), data)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    block, size, done, base = hashes, 1, 0, _WORD_BASE
    with np.errstate(over="ignore"):
        while n:
            if length & size:
                total = total * base + block[done : done + n]
                done += size
            if 2 * size > length:
                break
            block = block[:-size] * base + block[size:]
            base, size = base * base, 2 * size
    return mix(total + np.uint64(length))


def window_starts(words: Words, length: int) -> np.ndarray:
    """Indexes of the words at which a window of ``length`` words fits into the text."""
    room = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.hashes))
    return np.flatnonzero(room >= length)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most`` text bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < len(total):
            limit = (total[i - 1] if i else 0) + most
            j = max(i + 1, int(np.searchsorted(total, limit, "right")))
            yield batch.slice(i, j - i)
            i = j
