"""Exact copies of documents, in DataFrame operations only.

Texts are equal when they are the same after every run of ASCII blanks becomes one space. They meet
by their 128-bit content hash together with the text itself, so grouping compares the bytes and two
texts that only share a hash stay apart. The grouping combines copies before the shuffle: a text
that a third of all documents repeat costs each task one row.

Defined cases: a null text counts as empty; rows that repeat an id with an equal text are the same
document, so all of them carry the same answer; a null id never stays before one that is not null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, keep_id (the row that stays), group_size, kept and text_sha256, one row per row."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col(doc_id).alias("doc_id"), plain.alias("text"))
    digests = [F.unhex(F.md5("text")).alias("content_hash"), F.sha2("text", 256).alias("text_sha256")]
    groups = (
        texts.groupBy(F.unhex(F.md5("text")).alias("content_hash"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(*digests, "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", *digests)
        .join(groups, ["content_hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return mark_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
