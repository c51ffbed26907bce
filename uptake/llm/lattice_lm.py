"""How likely a text is under a subword model that sums over all ways to segment it.

The pieces of an existing tokenizer's vocabulary get unigram probabilities from the training
documents. A word's probability is the sum over all its segmentations into pieces, computed by a
forward recursion in log space; a text is its words and one end mark. Bytes are pieces too, so every
text has a probability.

Words are scored once each, in the vocabulary table of the corpus. Each document's few thousand
possible frequent words (those above a fixed share of all tokens, so their number is bounded) are
looked up in place. Its other words go to the owner of their hash, where the vocabulary's scores for
them wait, and come back as one sum per document.

Defined cases: a null text is empty and has just the end mark; rows that repeat an id are one
document with all their texts; without training documents all pieces are equally likely.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import postings, words
from uptake.session import stored

FREQUENT = 20_000  # words that make up at least one in so many tokens are looked up in place
MARK = "▁"  # stands for the blank before a word in the vocabulary's pieces
VOCABULARY = "piece_bpe_32k.model"
_SUMS = ["n_tokens", "n_known", "log_base", "log_score"]


class Lattice:
    """Natural-log probabilities of words, summed over their segmentations."""

    def __init__(self, pieces: list[str], counts: np.ndarray):
        total = counts.sum() + len(counts)
        logs = np.log((counts + 1.0) / total).tolist()
        self.end = logs[pieces.index("</s>")]
        self._bytes = [logs[pieces.index(f"<0x{i:02X}>")] for i in range(256)]
        self._pieces = {p: x for p, x in zip(pieces, logs) if not (p[0] == "<" and p[-1] == ">" and len(p) > 2)}
        self._starts = {p[:i] for p in self._pieces for i in range(1, len(p) + 1)}

    def word(self, word: str) -> float:
        text = MARK + word
        n = len(text)
        reach: list[list[float]] = [[] for _ in range(n + 1)]
        reach[0] = [0.0]
        exp, log, pieces, starts = math.exp, math.log, self._pieces, self._starts
        for i in range(n):
            terms = reach[i]
            if len(terms) == 1:
                here = terms[0]
            else:
                top = max(terms)
                here = top + log(sum([exp(x - top) for x in terms]))
            reach[i] = None
            j = i + 1
            part = text[i:j]
            if part not in pieces:
                reach[j].append(here + sum([self._bytes[b] for b in part.encode()]))
            while part in starts:
                score = pieces.get(part)
                if score is not None:
                    reach[j].append(here + score)
                if j == n:
                    break
                j += 1
                part = text[i:j]
        top = max(reach[n])
        return top + log(sum([exp(x - top) for x in reach[n]]))


def _vocabulary(docs: DataFrame) -> DataFrame:
    """Rows (word, n): every word of the corpus in lower case, and its tokens in training documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=16 << 20):
            here = words.split(batch.column("text"), lower=True)
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(float)
            _, at, which = np.unique(here.hashes, return_index=True, return_inverse=True)
            n = np.bincount(which, trains[here.text_of()], len(at)).astype(np.int64)
            size = here.ends[at] - here.starts[at]
            offsets = np.append(0, np.cumsum(size))
            data = words.LOWER[here.data[np.repeat(here.starts[at] - offsets[:-1], size) + np.arange(offsets[-1])]]
            texts = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([texts, pa.array(n)], ["word", "n"])

    return docs.select("text", "trains").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(vocabulary: DataFrame, model: bytes) -> np.ndarray:
    """How often the tokenizer uses each of its pieces on the training words."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(tokenizer.get_piece_size())
        for batch in batches:
            coded = tokenizer.encode(batch.column("word").to_pylist(), num_threads=1)
            n = np.repeat(batch.column("n").to_numpy().astype(float), [len(x) for x in coded])
            total += np.bincount(np.fromiter((i for x in coded for i in x), np.int64, len(n)), n, len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["piece", "n"])

    rows = vocabulary.filter("n > 0").mapInArrow(used, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    for row in rows:  # one per piece at most
        counts[row["piece"]] = row["n"]
    return counts


def score_documents(docs: DataFrame, trains: Column, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_tokens, n_known, train_tokens, base_score and score, one row per document.

    ``trains`` tells the documents to learn from. ``base_score`` is that of a word unigram model
    with one added to each count, ``score`` the lattice model's; both are log10 probabilities.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(postings.NULL_ID)).alias("id"), F.col(text).alias("text"), trains.alias("trains"))
    vocabulary = stored(_vocabulary(docs), "lm-vocabulary")
    n_words, distinct = vocabulary.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    ends = docs.filter("trains").count()
    tokens, distinct = (n_words or 0) + ends, distinct + (ends > 0)
    counts = _piece_counts(vocabulary, model)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(len(counts))]
    counts[pieces.index("</s>")] = ends
    lattice = Lattice(pieces, counts)
    frequent = vocabulary.filter(F.col("n") * FREQUENT >= F.lit(max(1, tokens))).collect()  # FREQUENT rows at most
    hashes = words.split(pa.array([r["word"] for r in frequent], pa.string())).hashes
    order = np.argsort(hashes)
    known = hashes[order]
    of_known = np.array([(math.log10(r["n"] + 1), lattice.word(r["word"])) for r in frequent]).reshape(-1, 2)[order]
    buckets = postings.bucket_count(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast((pieces, counts, known, of_known))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, known, of_known = shared.value
        for batch in words.pieces(batches):
            here = words.split(batch.column("text"), lower=True)
            ids, text_of = postings.ids_of(batch.column("id")), here.text_of()
            at = np.minimum(np.searchsorted(known, here.hashes), max(0, len(known) - 1))
            hit = known[at] == here.hashes if len(known) else np.zeros(len(at), bool)
            sums = np.zeros((len(batch), 4))
            sums[:, 0] = here.counts() + 1
            sums[:, 1] = np.bincount(text_of[hit], minlength=len(batch)) + (ends > 0)
            sums[:, 2] = np.bincount(text_of[hit], of_known[at[hit], 0], len(batch)) + math.log10(ends + 1)
            sums[:, 3] = np.bincount(text_of[hit], of_known[at[hit], 1], len(batch))
            away = here.hashes[~hit]
            sent = postings.pack(postings.owner(away, buckets), away, ids[text_of[~hit]], np.zeros(len(away), np.int64), rising=False)
            yield sent.append_column("sums", pa.nulls(len(sent), pa.binary()))
            # The sums so far pass through one of the owners, to be added up with what the others find.
            home = postings.pack(np.full(len(ids), ids[0] % buckets), None, ids, np.zeros(len(ids), np.int64), rising=False)
            yield home.append_column("sums", postings.binary(sums.ravel(), np.array([0, sums.size])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, counts, _, _ = shared.value
        lattice = Lattice(pieces, counts)
        for batch in batches:
            hashes = words.split(batch.column("word")).hashes
            scores = [lattice.word(w) for w in batch.column("word").to_pylist()]
            owners = postings.owner(hashes, buckets).astype(np.int32)
            arrays = [pa.array(owners), pa.array(hashes.view(np.int64)), batch.column("n"), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "hash", "n", "score"])

    def added(sent: pa.Table, own: pa.Table) -> pa.Table:
        away = sent.filter(pc.is_null(sent["sums"]))
        ids, _, hashes = postings.unpack(away, rising=False)
        known = own["hash"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        at = order[np.searchsorted(known, hashes, sorter=order)] if len(hashes) else np.zeros(0, np.int64)
        n, score = own["n"].to_numpy()[at], own["score"].to_numpy()[at]
        docs_here, which = np.unique(ids, return_inverse=True)
        size = len(docs_here)
        sums = np.stack([np.zeros(size), np.bincount(which, n > 0, size), np.bincount(which, np.log10(n + 1.0), size), np.bincount(which, score, size)], axis=1)
        home = sent.filter(pc.is_valid(sent["sums"]))
        runs = np.repeat(postings.flat(home["docs"], np.int64), postings.flat(home["runs"], np.uint32))
        sums = np.concatenate([sums, postings.flat(home["sums"], np.float64).reshape(-1, 4)])
        ids, edges = np.append(docs_here, runs), np.arange(buckets + 1)
        owners = postings.owner(words.mix(ids.view(np.uint64)), buckets)
        order = np.argsort(owners, kind="stable")
        edges = np.searchsorted(owners[order], edges)
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "ids": postings.binary(ids[order], edges), "sums": postings.binary(sums[order].ravel(), edges * 4)})

    def totalled(rows: pa.Table) -> pa.Table:
        ids, which = np.unique(postings.flat(rows["ids"], np.int64), return_inverse=True)
        sums = postings.flat(rows["sums"], np.float64).reshape(-1, 4)
        return pa.table({"id": ids, **{name: np.bincount(which, sums[:, i], len(ids)) for i, name in enumerate(_SUMS)}})

    sent = docs.select("id", "text").mapInArrow(looked_up, f"{postings.SCHEMA}, sums binary").groupBy("bucket")
    own = vocabulary.mapInArrow(scored, "bucket int, hash long, n long, score double").groupBy("bucket")
    parts = sent.cogroup(own).applyInArrow(added, "bucket int, ids binary, sums binary")
    total = parts.groupBy("bucket").applyInArrow(totalled, "id long, " + ", ".join(f"{name} double" for name in _SUMS))
    return total.select(
        F.nullif("id", F.lit(postings.NULL_ID)).alias("doc_id"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_base") - F.col("n_tokens") * F.lit(math.log10(tokens + distinct + 1))).alias("base_score"),
        ((F.col("log_score") + F.lit(lattice.end)) / F.lit(math.log(10))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document, with one in seven held out from training.

    ``vocabulary`` is a SentencePiece model file; by default the one in the folder TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        model = file.read()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), ~held_out, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
