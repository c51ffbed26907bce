"""The language of each document, by error-correcting output codes.

Every language gets a codeword of plus and minus ones, and one binary classifier per bit tells the
two sides apart from hashed byte trigrams of words. A text gets the language whose codeword loses
least against the classifiers' answers, so a few wrong bits do no harm; where the runner-up is about
as near, the text is flagged as ambiguous.

The classifiers are linear in the trigrams, so each distinct word of a batch is judged once and a
text is the sum of its words, however long it is.

Defined cases: a text that is null or has no letter, or any text when there was nothing to learn
from, is ``und`` with a score of 0; with one known language, all other texts get that one.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import words
from uptake.session import stored

FEATURES = 1 << 12
TRAINING_DOCUMENTS = 4000  # labelled documents the classifiers learn from, about, over all languages
RIDGE = 1e-3
AMBIGUOUS = 0.02  # lead of the nearest codeword, in loss per bit, below which a text is ambiguous
UNKNOWN = "und"

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, of +1 and -1
    weights: np.ndarray  # features x bits
    bias: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` codewords far apart: every way to split few languages in two, random splits of many."""
    if n <= 5:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    return np.random.default_rng(n).choice([-1.0, 1.0], (n, 8 * math.ceil(math.log2(n))))


def _trigrams(here: words.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the trigrams of the words ``at``, blanks around them included, and where each begins."""
    size = here.ends[at] - here.starts[at]
    begins = np.cumsum(size + 2) - size - 2
    text = np.full(int((size + 2).sum()), 32, np.uint8)
    inside = np.arange(int(size.sum())) + np.repeat(2 * np.arange(len(at)) + 1, size)
    text[inside] = words.LOWER[here.data[np.arange(len(inside)) + np.repeat(here.starts[at] - np.cumsum(size) + size, size)]]
    codes = text[inside - 1].astype(np.uint64) << np.uint64(16) | text[inside].astype(np.uint64) << np.uint64(8) | text[inside + 1]
    return (words.mix(codes) % np.uint64(FEATURES)).astype(np.int64), begins - 2 * np.arange(len(at))


def _features(texts: DataFrame) -> DataFrame:
    """Rows (lang, features): relative trigram frequencies, packed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            here = words.split(batch.column("text"))
            found, _ = _trigrams(here, np.arange(len(here.hashes)))
            each = np.repeat(here.text_of(), here.ends - here.starts)
            edges = np.searchsorted(each, np.arange(len(batch) + 1))
            rows = [(np.bincount(found[i:j], minlength=FEATURES) / max(1, j - i)).astype(np.float32) for i, j in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "features"])

    return texts.mapInArrow(counted, "lang string, features binary")


def _ridge(x: np.ndarray, y: np.ndarray, steps: int = 200) -> np.ndarray:
    """Ridge regression in its dual form, by conjugate gradients, which need no matrix besides ``x``."""
    out, left = np.zeros_like(y), y.copy()
    way, size = left.copy(), (left**2).sum(axis=0)
    start = size + 1e-30
    for _ in range(steps):
        moved = x @ (x.T @ way) + RIDGE * len(x) * way
        step = size / ((way * moved).sum(axis=0) + 1e-30)
        out += step * way
        left -= step * moved
        size, before = (left**2).sum(axis=0), size
        if (size < 1e-10 * start).all():
            break
        way = left + size / (before + 1e-30) * way
    return out


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", most: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fit on about ``most`` of the labelled documents, evenly over languages; None when there are none.

    Documents are drawn by a hash of their id. Only their trigram frequencies reach the driver.
    """
    texts = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r[0]: r[1] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return None
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, most / len(languages) / counts[name])).otherwise(share)
    chance = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) / 1_000_000
    rows = _features(stored(texts.filter(chance < share), "language-sample"))
    codes = codewords(len(languages))
    n = rows.count()
    if len(languages) == 1 or not n:
        return Model(languages, codes, np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1]))
    x, y = np.empty((n, FEATURES), np.float32), np.empty((n, codes.shape[1]))
    for i, row in enumerate(rows.toLocalIterator()):
        x[i], y[i] = np.frombuffer(row["features"], np.float32), codes[languages.index(row["lang"])]
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6)
    x *= scale
    middle, bias = x.mean(axis=0), y.mean(axis=0)
    x -= middle
    weights = x.T @ _ridge(x, (y - bias).astype(np.float32))
    return Model(languages, codes, (weights * scale[:, None]).astype(np.float32), bias - middle @ weights)


def identify(docs: DataFrame, model: Model | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, lang_pred, score (0 to 1) and ambiguous, one row per row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in words.pieces(batches, most=1 << 18):
            here = words.split(batch.column("text"), lower=True)
            n = len(batch)
            pred, score, unsure = np.full(n, -1), np.zeros(n), np.zeros(n, bool)
            full = np.flatnonzero(here.counts())
            if model and len(full):
                _, at, which = np.unique(here.hashes, return_index=True, return_inverse=True)
                found, begins = _trigrams(here, at)
                of_word = np.add.reduceat(model.weights[found], begins, axis=0)
                size = np.add.reduceat(here.ends - here.starts, here.first[full])
                margins = np.add.reduceat(of_word[which], here.first[full], axis=0) / size[:, None] + model.bias
                loss = np.maximum(0, 1 - margins[:, None, :] * model.codes[None]).mean(axis=2)
                order = np.argsort(loss, axis=1, kind="stable")
                best = loss[np.arange(len(full)), order[:, 0]]
                likely = np.exp((best[:, None] - loss) * model.codes.shape[1])
                letters = np.maximum.reduceat(_LETTERS[here.data], here.starts[here.first[full]])
                for i in np.flatnonzero(~letters):
                    letters[i] = any(map(str.isalpha, batch.column("text")[int(full[i])].as_py()))
                pred[full] = np.where(letters, order[:, 0], -1)
                score[full] = np.where(letters, 1 / likely.sum(axis=1), 0)
                if len(model.languages) > 1:
                    unsure[full] = letters & (loss[np.arange(len(full)), order[:, 1]] - best < AMBIGUOUS)
            names = pa.array([*(model.languages if model else []), UNKNOWN]).take(pa.array(np.where(pred < 0, len(model.languages) if model else 0, pred)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(score), pa.array(unsure)], ["doc_id", "lang_pred", "score", "ambiguous"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(judged, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by their id, that the classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = identify(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
