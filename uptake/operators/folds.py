"""Stratified group folds.

Rows are assigned to ``k`` folds so that no group (farmer) spans two folds and positives spread
evenly. Groups are ordered by (positives desc, rows desc, a seeded hash, group) and dealt out in a
snake: with zero-based rank ``r`` and ``m = r mod 2k``, the fold is ``m`` if ``m < k`` else
``2k - 1 - m``. Every pass of ``k`` consecutive groups gives each fold exactly one group, so two
folds' positive counts differ by at most the largest positive count of one group, and with at
least ``k`` groups no fold is empty. The rule is deterministic and needs one aggregation, one
global rank of the (much smaller) group table, and one join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.ordering import DEFAULT_ROWS_PER_BUCKET, row_rank

N_FOLDS = 15
FOLD_SEED = 42


def assign_folds(
    rows: DataFrame,
    group_col: str,
    label_col: str,
    strata: Sequence[str] = (),
    k: int = N_FOLDS,
    seed: int = FOLD_SEED,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """Add ``fold`` (0 .. k-1) to ``rows``; folds are assigned separately within each of ``strata``.

    Rows whose group is null form one group together.
    """
    strata = list(strata)
    y = F.col(label_col).cast("long")
    gkey = F.when(F.col(group_col).isNull(), F.lit("n:")).otherwise(F.concat(F.lit("v:"), F.col(group_col).cast("string")))
    rows = rows.withColumn("_gkey", gkey)
    groups = rows.groupBy(*strata, "_gkey").agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).alias("_pos"), F.count(F.lit(1)).alias("_rows")
    )
    groups = groups.select(
        *strata,
        "_gkey",
        (-F.col("_pos")).alias("_neg_pos"),
        (-F.col("_rows")).alias("_neg_rows"),
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("_gkey"))).alias("_h"),
    )
    ranked = row_rank(groups, strata, ["_neg_pos", "_neg_rows", "_h", "_gkey"], "_r", rows_per_bucket, bound)
    m = (F.col("_r") - 1) % (2 * k)
    folds = ranked.select(*strata, "_gkey", F.when(m < k, m).otherwise(2 * k - 1 - m).cast("int").alias("fold"))
    return rows.join(folds, [*strata, "_gkey"], "left").drop("_gkey")
