"""Entity history kept current while prior sessions arrive as a stream.

The source is a folder (or file) of session Parquet read with the declared schema. Per-key additive
counts (sessions, known labels, positives per horizon) live in Spark's state store, so the result does
not depend on arrival order or on how rows are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.history import entity_rows
from uptake.schema import ENTITIES, HORIZONS, LABELS, SESSION_SCHEMA, TAGS
from uptake.streaming.snapshots import parquet_stream, publish_available


def _counts(rows: DataFrame) -> DataFrame:
    long = entity_rows(rows, ENTITIES, keep=[LABELS[h] for h in HORIZONS]).filter(F.col("key").isNotNull())
    aggs = [F.count(F.lit(1)).alias("sessions")]
    for h in HORIZONS:
        y = F.col(LABELS[h])
        aggs.append(F.count(y).alias(f"n_{TAGS[h]}"))
        aggs.append(F.sum(y.cast("long")).alias(f"s_{TAGS[h]}"))
    return long.groupBy("entity", "key").agg(*aggs)


def _rates(counts: DataFrame) -> DataFrame:
    rates = [F.when(F.col(f"n_{TAGS[h]}") > 0, F.col(f"s_{TAGS[h]}") / F.col(f"n_{TAGS[h]}")).alias(f"rate_{TAGS[h]}") for h in HORIZONS]
    return counts.select("entity", "key", "sessions", *rates)


def stream_entity_history(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_dir: str,
    files_per_trigger: int = 64,
) -> DataFrame:
    """Run the stream over everything available now, then return the published table:
    ``entity, key, sessions, rate_07, rate_90, rate_120``."""
    counts = _counts(parquet_stream(spark, source, SESSION_SCHEMA, files_per_trigger))
    return publish_available(counts, checkpoint, out_dir, _rates)
