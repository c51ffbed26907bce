"""Isotonic calibration per model group, fitted and applied as distributed jobs.

The calibrator of a group (for example one horizon, fold, seed and engine) is the least-squares
non-decreasing map from score to 0/1 label: equal scores are pooled, the fitted values are joined
linearly between fitted scores and held constant beyond the ends.

Fitting:

1. Rows collapse to distinct ``(group, score)`` with label sums and counts (map-side combine).
2. Pool-adjacent-violators runs over those points in ordered score buckets, in ``applyInPandas``.
   Solving parts first never splits a block of the whole solution. The blocks of neighbouring buckets
   are then solved together, two at a time, with the pairs shifted by one in every other round, until
   neither pairing merges anything. So a task never holds more than two buckets' worth of blocks,
   however large the fitted map is; where all blocks fit one bucket, one round ends it.

Applying: the block ends become knots; each distinct score to calibrate finds its nearest knot
below and above through two running maxima in score order (the bucketed running aggregate, so no
group goes to one task), interpolates, and joins back to the rows on ``(group, score)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.session import checkpoint_root, stored
from uptake.operators.ordering import DEFAULT_ROWS_PER_BUCKET, bucket_column, running_aggregates


def _pool_function(group_cols: list[str]):
    """Pool-adjacent-violators over points or blocks sorted by ``x_lo``, as a pandas group function.

    Built as a closure so Spark ships it to the Python workers by value. Comparisons of block means
    use integer cross-multiplication, so they are exact.
    """

    def pool(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x_lo", kind="mergesort")
        lo, hi, sy, n, bucket = [], [], [], [], []
        for a, b, s, c, own in zip(*(pdf[name].to_numpy() for name in ("x_lo", "x_hi", "sy", "n", "bucket"))):
            lo.append(a)
            hi.append(b)
            sy.append(int(s))
            n.append(int(c))
            bucket.append(int(own))
            # Merge while the previous block's mean is not below the last block's mean.
            while len(n) >= 2 and sy[-2] * n[-1] >= sy[-1] * n[-2]:
                s2, c2, h2 = sy.pop(), n.pop(), hi.pop()
                lo.pop()
                bucket.pop()
                sy[-1] += s2
                n[-1] += c2
                hi[-1] = h2
        out = pd.DataFrame({"x_lo": lo, "x_hi": hi, "sy": sy, "n": n, "bucket": bucket})
        for g in reversed(group_cols):
            out.insert(0, g, pdf[g].iloc[0] if len(pdf) else None)
        return out[[*group_cols, "x_lo", "x_hi", "sy", "n", "bucket"]]

    return pool


def bucket_pairs(sizes: list[tuple[int, int]], most: int, shifted: bool) -> list[list[int]]:
    """Neighbouring buckets to solve together, from (bucket, blocks) in order.

    Buckets that have ``most`` blocks together are one unit; two units make a pair. ``shifted`` pairs the
    second unit with the third, and so on.
    """
    units: list[list[int]] = []
    room = 0
    for bucket, blocks in sizes:
        if not units or blocks > room:
            units.append([])
            room = most
        units[-1].append(bucket)
        room -= blocks
    first = units[:1] if shifted else []
    return first + [units[i] + (units[i + 1] if i + 1 < len(units) else []) for i in range(len(first), len(units), 2)]


def _solve(points: DataFrame, group_cols: list[str], schema: T.StructType, most: int) -> DataFrame:
    """The isotonic blocks of ``points``, which have at most ``most`` rows for each ``bucket``."""
    pool, shifted, settled = _pool_function(group_cols), False, 0
    blocks = stored(points.groupBy(*group_cols, "bucket").applyInPandas(pool, schema), "isotonic-blocks")
    while settled < 2:
        # One row per bucket, of which there are as many as the points ask for.
        sizes = [tuple(r) for r in blocks.groupBy("bucket").count().orderBy("bucket").collect()]
        pairs = bucket_pairs(sizes, most, shifted)
        place = blocks.sparkSession.createDataFrame([(b, i) for i, pair in enumerate(pairs) for b in pair], "bucket int, pair int")
        merged = stored(blocks.join(F.broadcast(place), "bucket").groupBy(*group_cols, "pair").applyInPandas(pool, schema), "isotonic-blocks")
        if len(pairs) <= 1:
            return merged
        settled = settled + 1 if merged.count() == sum(n for _, n in sizes) else 0
        blocks, shifted = merged, not shifted
    return blocks


def fit_isotonic(
    points: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """Blocks ``group..., x_lo, x_hi, value`` of the isotonic fit of ``label`` on ``score`` per group.

    ``bound``, when given, is an upper bound on the rows of ``points``.
    """
    group_cols = list(group_cols)
    agg = points.groupBy(*group_cols, F.col(score).cast("double").alias("x_lo")).agg(
        F.sum(F.col(label).cast("long")).alias("sy"), F.count(F.lit(1)).alias("n")
    )
    agg = agg.withColumn("x_hi", F.col("x_lo")).select(*group_cols, "x_lo", "x_hi", "sy", "n")
    if bound is None or bound > rows_per_bucket:
        agg = agg.persist(StorageLevel.MEMORY_AND_DISK)
    gfields = [f for f in agg.schema.fields if f.name in group_cols]
    schema = T.StructType(
        gfields
        + [
            T.StructField("x_lo", T.DoubleType()),
            T.StructField("x_hi", T.DoubleType()),
            T.StructField("sy", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("bucket", T.IntegerType()),
        ]
    )

    bucket = bucket_column(agg, [*group_cols, "x_lo"], rows_per_bucket, bound)
    if bucket is None:
        blocks = agg.withColumn("bucket", F.lit(0)).groupBy(*group_cols).applyInPandas(_pool_function(group_cols), schema)
    else:
        blocks = _solve(agg.withColumn("bucket", bucket), group_cols, schema, rows_per_bucket)
    blocks = blocks.select(*group_cols, "x_lo", "x_hi", (F.col("sy") / F.col("n")).alias("value"))
    # The fitted map is small (for 0/1 labels at most positives + 2 blocks per group); writing it to
    # the checkpoint folder cuts the fit's lineage from every plan that applies it.
    checkpoint_root(points.sparkSession)
    return blocks.checkpoint(eager=True)


def isotonic_lookup(
    points: DataFrame,
    blocks: DataFrame,
    group_cols: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """Calibrated ``value`` for each distinct ``(group..., x)`` of ``points``; null without a fit.

    ``bound``, when given, is an upper bound on the rows of ``points`` plus twice the fitted blocks.
    """
    group_cols = list(group_cols)
    knots = (
        blocks.select(*group_cols, F.col("x_lo").alias("x"), "value")
        .unionByName(blocks.select(*group_cols, F.col("x_hi").alias("x"), "value"))
        .distinct()
        .withColumn("_kind", F.lit(0))
    )
    queries = (
        points.select(*group_cols, F.col("x").cast("double").alias("x"))
        .distinct()
        .withColumn("value", F.lit(None).cast("double"))
        .withColumn("_kind", F.lit(1))
    )
    both = knots.unionByName(queries).withColumn("_neg_x", -F.col("x"))
    is_knot = F.col("_kind") == 0
    below = running_aggregates(
        both,
        group_cols,
        ["x", "_kind"],
        {"_lo": ("max", F.when(is_knot, F.struct(F.col("x").alias("k"), F.col("value").alias("v"))))},
        rows_per_bucket,
        bound,
    )
    above = running_aggregates(
        below,
        group_cols,
        ["_neg_x", "_kind"],
        {"_hi": ("max", F.when(is_knot, F.struct(F.col("_neg_x").alias("k"), F.col("value").alias("v"))))},
        rows_per_bucket,
        bound,
    )
    lo_x, lo_v = F.col("_lo.k"), F.col("_lo.v")
    hi_x, hi_v = -F.col("_hi.k"), F.col("_hi.v")
    value = (
        F.when(F.col("_lo").isNull(), hi_v)
        .when(F.col("_hi").isNull(), lo_v)
        .when(hi_x == lo_x, lo_v)
        .otherwise(lo_v + (F.col("x") - lo_x) * (hi_v - lo_v) / (hi_x - lo_x))
    )
    return above.filter(F.col("_kind") == 1).select(*group_cols, "x", value.alias("value"))


def apply_isotonic(
    rows: DataFrame,
    blocks: DataFrame,
    group_cols: Sequence[str],
    score: str,
    out: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the calibrated value of ``score``; null where the group has no fit."""
    group_cols = list(group_cols)
    points = rows.select(*group_cols, F.col(score).alias("x"))
    mapped = isotonic_lookup(points, blocks, group_cols, rows_per_bucket).withColumnRenamed("x", "_x")
    keyed = rows.withColumn("_x", F.col(score).cast("double"))
    return keyed.join(mapped.withColumnRenamed("value", out), [*group_cols, "_x"], "left").drop("_x")
