"""Training shards of near equal bytes, by sampled splitters.

Documents are ordered by a key of their text's hash and then their id's, which shuffles them well,
keeps equal texts side by side and still lets a large group of copies be cut. A sample that favours
large documents gives the splitters, quantiles that cut the order into many small ranges. Their
exact sizes say which ranges a shard takes; a range that would overfill it is subdivided at the very
row that fills the shard. So the result is exact and doesn't depend on the sample, and no task ever
sorts more than one small range.

Defined cases: a null text has no bytes; null ids come first in a group of equal texts; rows that
repeat an id and text count each, and ``assign`` keeps them in one shard.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.session import stored

SHARDS = 24
ROW_BYTES = 8  # what a row takes besides its text
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 32
_ID_BITS = (1 << 24) - 1


def _id(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def _key(doc_id: str, text: str) -> Column:
    """Upper 40 bits from the text, lower 24 from the id."""
    of_text = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(F.lit(~_ID_BITS))
    return of_text.bitwiseOR(F.xxhash64(_id(doc_id)).bitwiseAND(F.lit(_ID_BITS)))


def place(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, size, text_crc32, key, shard and slot (the row's place in its shard, from 0)."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            _key(doc_id, text).alias("key"),
        ),
        "shard-keys",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    chance = F.xxhash64("key", "doc_id", F.lit("sample")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = rows.filter(chance < F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)).select("key")
    sample = np.sort(np.array([r[0] for r in drawn.collect()], np.int64))
    splitters = np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("key"))
    # One row per range, of which a parameter sets the number.
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).orderBy("range").collect()
    ends = np.cumsum([0, *(r["bytes"] for r in sizes)]).tolist()
    before = docs.sparkSession.createDataFrame([(r["range"], end) for r, end in zip(sizes, ends)], "range int, before long")
    order = ["key", "doc_id", "text_crc32", "size"]
    so_far = F.sum("size").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    middle = 2 * (F.col("before") + so_far) - F.col("size")
    # Whole numbers throughout: a rounded quotient would put a tiny last row past the last shard.
    shard = F.expr(f"cast(_middle * {shards} div {2 * total} as int)")
    cut = ranged.join(F.broadcast(before), "range").withColumn("_middle", middle).withColumn("shard", shard).drop("_middle")
    # A range lies in one shard, or in as many as it is cut for.
    parts = cut.groupBy("range", "shard").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("range", "shard", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    slot = F.row_number().over(Window.partitionBy("range", "shard").orderBy(*order)) - 1 + F.col("earlier")
    placed = cut.join(F.broadcast(parts), ["range", "shard"]).withColumn("slot", slot.cast("long"))
    return placed.select("doc_id", "size", "text_crc32", "key", "shard", "slot")


def assign(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a column ``shard``, found by comparing each row with where the shards begin."""
    begins = place(docs, shards, doc_id, text).groupBy("shard").agg(F.min(F.struct("key", _id("doc_id").alias("id"))).alias("at"))
    bounds = sorted((r["shard"], r["at"]["key"], r["at"]["id"]) for r in begins.collect())
    key, own = _key(doc_id, text), _id(doc_id)
    shard = F.lit(bounds[0][0] if bounds else 0)
    for number, first, first_id in bounds[1:]:
        shard = F.when((key > first) | ((key == first) & (own >= first_id)), number).otherwise(shard)
    return docs.withColumn("shard", shard)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of near equal bytes."""
    placed = place(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
