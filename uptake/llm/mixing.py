"""A training mix in which each source has its target weight.

A source's target, over what the source holds, is how often its documents are taken on average. The
whole part of that rate is taken from all of them; the rest is a fractional copy per document, which
pivotal rounding makes whole: two documents meet, words move from one to the other at random until
one of them is taken fully or not at all, and the other one meets the next. Every move keeps the
words of the pair and the expected copies of each document, so a source ends within one document of
its target.

Documents are dealt by hash into small groups, each of which ends with at most one fractional
document. These residuals meet in a tree of further rounds. The random numbers are hashes of the
ids, so a rerun gives the same mix, whatever the number of tasks.

Defined cases: a null text has no words; null is a source of its own, the last one; an empty document
is never taken; rows that repeat an id are rounded each on its own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import postings, words
from uptake.operators.ordering import row_rank
from uptake.session import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 2000  # documents, and later residuals, that one round handles together


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Columns source, source_size, n_rows and target, from columns source and size.

    Sources in code point order, null last, get the ``weights`` in turn. They share ``share`` of all
    words; what a source can't take, being held to ``most`` times its size, goes to the others by
    their weights.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    named = totals.withColumns({"_last": F.col("source").isNull().cast("int"), "_name": F.coalesce("source", F.lit(""))})
    ranked = row_rank(named, [], ["_last", "_name"], "_rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    sources = stored(
        ranked.select("source", "source_size", "n_rows", weight.alias("weight"), (most * F.col("source_size")).cast("double").alias("limit")),
        "mix-sources",
    )
    goal, level, full = share * (sources.agg(F.sum("source_size")).first()[0] or 0), 0.0, -1
    while True:  # words per weight rise until no further source reaches its limit
        held = F.col("weight") * level >= F.col("limit")
        row = sources.agg(
            F.count(F.when(held, 1)).alias("full"),
            F.coalesce(F.sum(F.when(held, F.col("limit"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (goal - row["taken"]) / row["open"]
    return sources.select("source", "source_size", "n_rows", F.least("limit", F.col("weight") * level).alias("target"))


def settle(part: np.ndarray, size: np.ndarray, chance: np.ndarray) -> int:
    """Round the fractional copies ``part`` in place; return the index of the one left, or -1."""
    p, s, u = part.tolist(), size.tolist(), chance.tolist()
    a = -1
    for b in range(len(p)):
        if not 0.0 < p[b] < 1.0:
            continue
        if a < 0:
            a = b
            continue
        have_a, room_a, have_b, room_b = p[a] * s[a], (1 - p[a]) * s[a], p[b] * s[b], (1 - p[b]) * s[b]
        to_a, to_b = min(room_a, have_b), min(have_a, room_b)
        if u[b] * (to_a + to_b) < to_b:
            if room_a <= have_b:
                p[a], p[b] = 1.0, max(0.0, (have_b - room_a) / s[b])
            else:
                p[a], p[b] = min(1.0, (have_a + have_b) / s[a]), 0.0
        elif room_b <= have_a:
            p[a], p[b] = max(0.0, (have_a - room_b) / s[a]), 1.0
        else:
            p[a], p[b] = 0.0, min(1.0, (have_a + have_b) / s[b])
        a = next((i for i in (b, a) if 0.0 < p[i] < 1.0), -1)
    part[:] = p
    return a


def take_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Columns doc_id, size, source_size, target and copies, one row per document."""
    n_words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"), n_words.cast("long").alias("size")), "mix-sizes"
    )
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    groups = F.ceil(F.col("n_rows") / GROUP).cast("long")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.xxhash64("_source", F.isnull("_source")).alias("source_key"),
        F.pmod(F.xxhash64("doc_id", "size"), groups).alias("leaf"),
        F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("long").alias("copies"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("part"),
    )
    schema = "doc_id long, size long, source_size long, target double, source_key long, leaf long, copies long, part double"

    def rounds(depth: int, last: bool):
        def rounded(group: pa.Table) -> pa.Table:
            ids, size = postings.ids_of(group["doc_id"].combine_chunks()), group["size"].to_numpy()
            # One hash puts the documents in order, another one draws the moves.
            place, drawn = (words.mix(ids.view(np.uint64) ^ words.mix(np.array([2 * depth + i], np.uint64))) for i in (1, 2))
            order = np.lexsort((size, ids, place))
            part, chance = group["part"].to_numpy()[order], (drawn[order] >> np.uint64(11)) / 2.0**53
            left = settle(part, size[order].astype(float), chance)
            if last and left >= 0:
                part[left] = float(words.mix(drawn[order][left : left + 1])[0] < part[left] * 2.0**64)
            group = group.take(pa.array(order))
            return group.set_column(group.schema.get_field_index("part"), "part", pa.array(part))

        return rounded

    largest = targets.agg(F.max("n_rows")).first()[0] or 1
    depths = max(1, math.ceil(math.log(max(2, math.ceil(largest / GROUP)), GROUP)) + 1) if largest > GROUP else 1
    done = []
    for depth in range(depths):
        rows = stored(rows.groupBy("source_key", "leaf").applyInArrow(rounds(depth, depth == depths - 1), schema), "mix-round")
        whole = (F.col("part") == 0) | (F.col("part") == 1)
        done.append(rows.filter(whole))
        rows = rows.filter(~whole).withColumn("leaf", F.floor(F.col("leaf") / GROUP).cast("long"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") + F.col("part")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    copies = take_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
