"""Groups of nearly equal documents: word shingle sets with a Jaccard similarity of 0.75 or more.

A document's MinHash signature has ``COORDINATES`` values; two documents agree on about as large a
part of them as their sets are similar. Documents are posted under their (coordinate, value) pairs,
and those that agree on at least ``MATCHES`` are candidates, which their full sets then confirm. A
pair at the threshold agrees on 48 of 64 on average and on fewer than 32 about once in 200,000. In the
longer comparison it agrees on 288 of 384, and on fewer than 240 about twice in 100 million.

What keeps the postings short:

* Documents with equal sets are one class from the start, with one representative.
* Values that no other document has are dropped, and with them every document that keeps fewer than
  ``MATCHES``.
* Rare values first, a pair that agrees on ``MATCHES`` values also meets in the first
  ``COORDINATES - MATCHES + 1`` of both, so the rest, the most frequent ones, is skipped.
* In each posting list the members are first compared with the most typical one, whose values are the
  most frequent: of edited copies, that is the original. This joins large groups at once. Only
  members that are still in different components are compared with each other, a long list block by
  block: by a parity sketch, which rules out pairs that differ in too many shingles and never a similar
  one, and by ``COMPARED`` signature values, which do the same for long texts.

Documents are known by a hash of their id and text on the way, so different texts under one id, also
the null one, are judged apart.

Defined cases: null and empty texts are linked with nothing; equal rows share their answer; of
different texts with the group's smallest id, one is kept; a null id is never the smallest of a group
unless all are null.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import postings, words
from uptake.llm.components import components
from uptake.session import discard, stored

SHINGLE = 5
SIMILAR = (75, 100)
COORDINATES = 64
MATCHES = 32
TYPICAL_MATCHES = 44  # asked of pairs with a typical member; what this misses is compared later
COMPARED = 384
COMPARED_MATCHES = 240
BLOCK = 4096  # members of a posting list that one task compares with others
PARITY_WORDS = 32  # 64-bit words of a parity sketch, a power of two

_LAST_ID = 2**63 - 1
_DRAWN = np.random.default_rng(7).integers(0, 2**64, (2, COMPARED), dtype=np.uint64)
_FLIPS, _FACTORS = _DRAWN[0], _DRAWN[1] | np.uint64(1)


def shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle, in this order.

    A text with fewer than ``size`` words has one shingle of all of them.
    """
    here = words.split(column, lower=True)
    at = words.window_starts(here, size)
    texts, hashes = [here.text_of()[at]], [words.windows(here.hashes, size)[at]]
    for fewer in range(1, size):
        short = np.flatnonzero(here.counts() == fewer)
        texts.append(short)
        hashes.append(words.windows(here.hashes, fewer)[here.first[short]] if len(short) else np.zeros(0, np.uint64))
    text, hashed = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(hashed)
    order = order[np.argsort(text[order].astype(np.uint16 if len(column) < 2**16 else np.int64), kind="stable")]
    text, hashed = text[order], hashed[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    return text[fresh], hashed[fresh]


def min_hashes(hashes: np.ndarray, n: np.ndarray, values: int) -> np.ndarray:
    """The first ``values`` signature values of every set; ``n`` has the sizes, none of them 0."""
    ends = np.cumsum(n)
    begins = ends - n
    out = np.zeros((len(n), values), np.uint32)
    i = 0
    while i < len(n):  # parts that stay in the processor's cache
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + 65536, "right")))
        part, runs = hashes[begins[i] : ends[j - 1]], begins[i:j] - begins[i]
        for c in range(values):
            out[i:j, c] = np.minimum.reduceat((part ^ _FLIPS[c]) * _FACTORS[c], runs) >> np.uint64(32)
        i = j
    return out


def parities(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """One bit sketch per text, in which every shingle flips one bit; input as ``shingles`` returns it.

    Two sketches differ in at most as many bits as there are shingles in only one of the sets.
    """
    out = np.zeros(texts * PARITY_WORDS, np.uint64)
    bits = PARITY_WORDS.bit_length() - 1
    word = text * PARITY_WORDS + (hashes >> np.uint64(64 - bits)).astype(np.int64)
    if len(word):
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        flips = np.uint64(1) << ((hashes >> np.uint64(58 - bits)) & np.uint64(63))
        out[word[begins]] = np.bitwise_xor.reduceat(flips, begins)
    return out.reshape(texts, PARITY_WORDS)


def _signatures(docs: DataFrame) -> DataFrame:
    """Rows (id, own, n, set_a, set_b, signature); the two sums stand for the set, the signature is packed."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            text, hashes = shingles(batch.column("text"))
            n = np.bincount(text, minlength=len(batch))
            full = np.flatnonzero(n)
            sums = np.zeros((2, len(batch)), np.uint64)
            if len(full):
                begins = np.cumsum(n[full]) - n[full]
                sums[0, full] = np.add.reduceat(hashes, begins)
                sums[1, full] = np.add.reduceat(words.mix(hashes), begins)
            values = min_hashes(hashes, n[full], COORDINATES)
            arrays = [
                batch.column("id"),
                batch.column("own"),
                pa.array(n.astype(np.int64)),
                pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                postings.binary(values.ravel(), np.append(0, np.cumsum(n > 0)) * COORDINATES),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "own", "n", "set_a", "set_b", "signature"])

    return docs.mapInArrow(signed, "id long, own long, n long, set_a long, set_b long, signature binary")


def _sets(docs: DataFrame) -> DataFrame:
    """Rows (id, hashes, parity, compared): full shingle sets and two sketches of them.

    ``compared`` has eight bits of each value of a long signature.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, most=1 << 18):
            text, hashes = shingles(batch.column("text"))
            n = np.bincount(text, minlength=len(batch))
            values = min_hashes(hashes, n[n > 0], COMPARED).astype(np.uint8)
            columns = [
                postings.binary(hashes, np.append(0, np.cumsum(n))),
                postings.binary(parities(text, hashes, len(batch)).ravel(), np.arange(len(batch) + 1) * PARITY_WORDS),
                postings.binary(values.ravel(), np.append(0, np.cumsum(n > 0)) * COMPARED),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "hashes", "parity", "compared"])

    return docs.mapInArrow(listed, "id long, hashes binary, parity binary, compared binary")


def _posted(signed: DataFrame, buckets: int) -> DataFrame:
    """Rows (bucket, key, id, n, typical, bits): documents under their rare shared (coordinate, value) keys.

    ``typical`` adds up how many documents share each of the document's values.

    ``bits`` has eight bits of every signature value, enough to count the agreements.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = postings.flat(batch.column("signature"), np.uint32).reshape(-1, COORDINATES)
            hashes = words.mix(values.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))).ravel()
            ids = np.repeat(batch.column("id").to_numpy(), COORDINATES)
            if len(ids):
                yield postings.pack(postings.owner(hashes, buckets), hashes, ids, np.zeros(len(ids), np.int64), rising=False)

    def shared(rows: pa.Table) -> pa.Table:
        ids, _, hashes = postings.unpack(rows, rising=False)
        order, fresh = postings.groups(hashes)
        often = np.diff(np.append(np.flatnonzero(fresh), len(hashes)))
        often = np.repeat(often, often)
        order, often = order[often > 1], often[often > 1]
        return pa.table({"id": ids[order], "often": often.astype(np.int64), "key": hashes[order].view(np.int64)})

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = postings.flat(batch.column("signature"), np.uint32).astype(np.uint8)
            column = postings.binary(bits, np.arange(len(batch) + 1) * COORDINATES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), column], ["id", "n", "bits"])

    first = COORDINATES - MATCHES + 1
    prefix = F.slice(F.array_sort("keys"), F.lit(1), F.lit(first - COORDINATES) + F.size("keys"))
    typical = F.aggregate("keys", F.lit(0).cast("long"), lambda total, k: total + k["often"])
    kept = (
        signed.select("id", "signature")
        .mapInArrow(keys, postings.SCHEMA)
        .groupBy("bucket")
        .applyInArrow(shared, "id long, often long, key long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("often", "key")).alias("keys"))
        .filter(F.size("keys") >= MATCHES)
        .select("id", F.transform(prefix, lambda k: k["key"]).alias("keys"), typical.alias("typical"))
    )
    bits = signed.select("id", "n", "signature").mapInArrow(shortened, "id long, n long, bits binary")
    listed = kept.join(bits, "id").select("id", "n", "typical", "bits", F.explode("keys").alias("key"))
    return listed.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key", "id", "n", "typical", "bits")


def _close(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar enough at all."""
    least, of = SIMILAR
    return of * np.minimum(n, m) >= least * np.maximum(n, m)


def _few_differences(parity: np.ndarray, other: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether sets with ``total`` shingles in sum, each counted by itself, can be similar enough."""
    least, of = SIMILAR
    return np.bitwise_count(parity ^ other).sum(axis=1) * (of + least) <= total * (of - least)


def _with_typical(posted: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of each member of a posting list with the list's most typical one."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (postings.flat(batch.column(c), np.uint8).reshape(-1, COORDINATES) for c in ("bits", "other_bits"))
            keep = _close(batch.column("n").to_numpy(), batch.column("other_n").to_numpy())
            keep &= (own == other).sum(axis=1) >= TYPICAL_MATCHES
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    first = F.min(F.struct((-F.col("typical")).alias("less"), "id", "n", "bits")).alias("first")
    both = posted.join(posted.groupBy("key").agg(first), "key").filter(F.col("id") != F.col("first.id"))
    both = both.select(
        F.least("id", "first.id").alias("a"),
        F.greatest("id", "first.id").alias("b"),
        "n",
        "bits",
        F.col("first.n").alias("other_n"),
        F.col("first.bits").alias("other_bits"),
    )
    return both.mapInArrow(alike, "a long, b long").distinct()


def _pairs_apart(rows: pa.Table) -> pa.Table:
    """Candidate pairs (a, b) of members of different components, in blocks of posting lists.

    Members that are ``outside`` their list's largest component are compared with the block's ``listed`` ones.
    """
    order = np.lexsort((rows["id"].to_numpy(), rows["block"].to_numpy(), rows["key"].to_numpy()))
    key, block, ids, n, root = (rows[c].to_numpy()[order] for c in ("key", "block", "id", "n", "root"))
    outside, listed = (rows[c].to_numpy(zero_copy_only=False)[order] for c in ("outside", "listed"))
    bits = postings.flat(rows["bits"], np.uint8).reshape(-1, COMPARED)[order]
    parity = postings.flat(rows["parity"], np.uint64).reshape(-1, PARITY_WORDS)[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (block[1:] != block[:-1])
    begins = np.flatnonzero(fresh)
    found = [np.zeros((0, 2), np.int64)]
    for i, j in zip(begins.tolist(), [*begins[1:].tolist(), len(key)]):
        there = i + np.flatnonzero(listed[i:j])
        for a in (i + np.flatnonzero(outside[i:j])).tolist():
            b = there[(~outside[there] | (ids[there] > ids[a])) & (root[there] != root[a]) & _close(n[there], n[a])]
            b = b[_few_differences(parity[b], parity[a], n[b] + n[a])]
            b = b[(bits[b] == bits[a]).sum(axis=1) >= COMPARED_MATCHES] if len(b) else b
            if len(b):
                found.append(np.stack([np.full(len(b), ids[a]), ids[b]], axis=1))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _between_components(posted: DataFrame, roots: DataFrame, sets: DataFrame, buckets: int, block: int = BLOCK) -> DataFrame:
    """Candidate pairs (a, b) of members of a posting list that are in different components.

    Of two such members one is outside the list's largest component. A list is cut into blocks of about
    ``block`` members, and those outside visit each of them, so a long list is many tasks' work.
    """
    rooted = posted.drop("bits", "bucket", "typical").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    parts = rooted.groupBy("key", "root").count()
    lists = parts.groupBy("key").agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.sum("count").alias("size"), F.count(F.lit(1)).alias("parts"))
    lists = lists.filter("parts > 1").select("key", "main", F.ceil(F.col("size") / block).alias("blocks"))
    own, outside = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("root") != F.col("main")
    visits = F.when(outside, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = rooted.join(lists, "key").select("key", "id", "n", "root", outside.alias("outside"), own.alias("own"), F.explode(visits).alias("block"))
    dealt = dealt.withColumn("listed", F.col("own") == F.col("block")).drop("own")
    full = dealt.join(sets.select("id", "parity", F.col("compared").alias("bits")), "id").withColumn("bucket", F.pmod(F.xxhash64("key", "block"), F.lit(buckets)))
    return full.groupBy("bucket").applyInArrow(_pairs_apart, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, of = SIMILAR
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(of * both >= least * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("right")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("left")), "a")
        .select("a", "b", "left", "right")
        .mapInArrow(checked, "a long, b long")
    )


def group_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of ``group_similar`` and row_key, which ``postings.row_key`` gives for the same row."""
    own = F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID))
    docs = docs.select(postings.row_key(doc_id, text).alias("id"), own.alias("own"), F.col(text).alias("text"))
    signed = stored(_signatures(docs), "near-signatures")
    same = ["set_a", "set_b", "n"]
    classes = stored(signed.filter("n > 0").groupBy(*same).agg(F.min(F.struct("id", "signature")).alias("first")).select(*same, "first.*"), "near-classes")
    buckets = postings.bucket_count(docs, "text")
    posted = stored(_posted(classes, buckets), "near-postings")
    members = stored(signed.select("id", "own", *same), "near-members")
    for done in (signed, classes):  # signatures take more room than all that is still needed of them
        discard(done)
    candidates = posted.select("id").distinct()
    # Most other texts are left out before the shuffle of the exact join.
    likely = postings.marked(docs.select("id", "text"), candidates, "likely").filter("likely").drop("likely")
    sets = stored(_sets(likely).join(candidates, "id", "left_semi").dropDuplicates(["id"]), "near-sets")
    stars = stored(_with_typical(posted), "near-pairs")
    links = stored(_confirmed(stars, sets), "near-links")
    roots = components(links)
    rest = _between_components(posted, roots, sets, buckets).join(stars, ["a", "b"], "left_anti")
    rest = stored(rest, "near-pairs")
    if not rest.isEmpty():
        roots = components(links.union(_confirmed(rest, sets)))
    row = F.struct("own", "id")
    classes = members.filter("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.min(row).alias("first"))
    groups = classes.join(roots, F.col("id") == F.col("node"), "left").select(*same, "first", F.coalesce("root", "id").alias("root"))
    linked = groups.groupBy("root").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    answers = groups.join(linked, "root", "left").select(*same, F.coalesce("least", "first").alias("answer"))
    answer = F.coalesce("answer", row)
    return members.join(answers, same, "left").select(
        F.nullif("own", F.lit(_LAST_ID)).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.nullif(answer["own"], F.lit(_LAST_ID)).alias("component_id"),
        (answer == row).alias("kept"),
        F.col("id").alias("row_key"),
    )


def group_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, n_shingles, component_id (the group's smallest id) and kept, one row per row."""
    return group_rows(docs, doc_id, text).drop("row_key")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return group_similar(spark.read.parquet(os.path.join(folder, "documents.parquet")))
