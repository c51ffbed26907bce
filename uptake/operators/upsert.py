"""Incremental maintenance of the entity history table.

The stored table keeps additive counts per ``(entity, key)``: sessions, and per horizon the number
of known labels ``n_h`` and of positives ``pos_h``. Merging a batch adds its counts (a full outer
join on the key, then sums), so rates are always ``pos_h / n_h`` and the state after all batches
equals a recomputation over all rows at once.

Every merged batch writes a new version of the table under ``<store>/versions/<seq>-<batch>-<id>``
and then a ledger entry ``<store>/ledger/<seq>-<batch>/<version>``; the ledger is the commit record. A
re-run skips batches already in the ledger, and a run that stopped part-way resumes from the last
committed version. Versions are never rewritten in place, so a reader never sees a half merge.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.history import entity_rows
from uptake.schema import ENTITIES, HORIZONS, LABELS, TAGS
from uptake.sources.storage import list_names, make_dirs

COUNT_COLUMNS = ["sessions"] + [f"{k}_{TAGS[h]}" for h in HORIZONS for k in ("n", "pos")]


def batch_counts(
    rows: DataFrame, entities: Sequence[tuple[str, str]] = ENTITIES, by: Sequence[str] = ()
) -> DataFrame:
    """Additive counts per (entity, key), apart for each value of the columns ``by``; null keys skipped."""
    long = entity_rows(rows, entities, keep=[*by, *[LABELS[h] for h in HORIZONS]]).filter(F.col("key").isNotNull())
    aggs = [F.count(F.lit(1)).alias("sessions")]
    for h in HORIZONS:
        y = F.col(LABELS[h])
        aggs.append(F.count(y).alias(f"n_{TAGS[h]}"))
        aggs.append(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias(f"pos_{TAGS[h]}"))
    return long.groupBy(*by, "entity", "key").agg(*aggs)


def merge_counts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored counts plus the batch's, per (entity, key)."""
    if stored is None:
        return batch
    s = stored.select("entity", "key", *[F.col(c).alias(f"_s_{c}") for c in COUNT_COLUMNS])
    merged = s.join(batch, ["entity", "key"], "full_outer")
    return merged.select(
        "entity",
        "key",
        *[(F.coalesce(F.col(f"_s_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNT_COLUMNS],
    )


def with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        f"rate_{TAGS[h]}": F.when(F.col(f"n_{TAGS[h]}") > 0, F.col(f"pos_{TAGS[h]}") / F.col(f"n_{TAGS[h]}"))
        for h in HORIZONS
    }
    return counts.withColumns(rates).select("entity", "key", *COUNT_COLUMNS, *rates)


def _ledger(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """Committed ``(entry, version folder)`` pairs in merge order."""
    out = []
    for entry in list_names(spark, os.path.join(store, "ledger")):
        versions = list_names(spark, os.path.join(store, "ledger", entry))
        if versions:
            out.append((entry, versions[0]))
    return out


def upsert_batches(
    spark: SparkSession,
    batches: Sequence[tuple[str, DataFrame]],
    store: str,
) -> DataFrame:
    """Merge ``(batch_id, counts)`` in the given order into the table stored under ``store``.

    Returns the stored table (with rates) after the last batch.
    """
    done = _ledger(spark, store)
    done_ids = {entry.split("-", 1)[1] for entry, _ in done}
    current = None
    if done:
        current = spark.read.parquet(os.path.join(store, "versions", done[-1][1]))
    seq = len(done)
    for batch_id, counts in batches:
        if batch_id in done_ids:
            continue
        merged = merge_counts(current, counts)
        entry = f"{seq:06d}-{batch_id}"
        version = f"{entry}-{uuid.uuid4().hex}"
        path = os.path.join(store, "versions", version)
        merged.write.parquet(path)
        # The ledger entry is the commit: written only after the version is complete.
        make_dirs(spark, os.path.join(store, "ledger", entry, version))
        current = spark.read.parquet(path)
        seq += 1
    if current is None:
        raise ValueError("no batches to merge")
    return with_rates(current)
