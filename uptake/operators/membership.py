"""Which rows have one of many keys, without shuffling the rows that don't.

The keys' hashes set bits in a bitmap of fixed size, which is small enough to send to all tasks. It never
misses a key and lets few others through, so an exact join is left with little more than the rows it is for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB at most


def _has_bit(bitmap: str, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))


def marked(rows: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: true where ``key`` is in ``keys``, and for some more."""
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.bitmap_bit_position(place)
    bitmap = keys.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    placed = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "_part", "left")
    return placed.select(*rows.columns, _has_bit("_bitmap", bit).alias(mark))


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key``, null included, that several rows have."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(key)


def told(rows: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: whether ``key`` is in ``keys``, which has no value twice."""
    likely = marked(rows, keys, key, mark)
    found = keys.select(F.col(key).alias("_key"), F.lit(True).alias("_found"))
    sure = likely.filter(F.col(mark)).drop(mark).join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    return likely.filter(~F.col(mark)).unionByName(sure.select(*rows.columns, F.coalesce("_found", F.lit(False)).alias(mark)))


def guessed(rows: DataFrame, table: DataFrame, key: str, value: str, values: Sequence[int]) -> DataFrame:
    """``rows`` with a column ``value``: the one of ``values`` that ``table`` has for ``key``, or null for a few rows.

    ``table`` has every key of ``rows``, so a key that only one value's bitmap knows has that value.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.bitmap_bit_position(place)
    bitmaps = table.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        *[F.bitmap_construct_agg(F.when(F.col(value) == v, bit)).alias(f"_bitmap_{v}") for v in values]
    )
    placed = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_part", "left")
    known = F.array_compact(F.array(*[F.when(_has_bit(f"_bitmap_{v}", bit), F.lit(v)) for v in values]))
    return placed.select(*rows.columns, known.alias("_known")).select(*rows.columns, F.when(F.size("_known") == 1, F.get("_known", F.lit(0))).alias(value))


def valued(rows: DataFrame, table: DataFrame, key: str, value: str, values: Sequence[int]) -> DataFrame:
    """``rows`` with the column ``value`` of ``table``, which has every key of ``rows`` once and only ``values``."""
    likely = guessed(rows, table, key, value, values)
    exact = table.select(F.col(key).alias("_key"), F.col(value).cast("int").alias(value))
    rest = likely.filter(F.col(value).isNull()).drop(value).join(exact, F.col(key).eqNullSafe(F.col("_key")))
    return likely.filter(F.col(value).isNotNull()).unionByName(rest.drop("_key"))
