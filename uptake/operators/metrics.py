"""Exact rare-event metrics as distributed aggregates.

All metrics are computed per group (for example per horizon and fold) in one pass plan:

* ROC AUC: rows are first collapsed to distinct (group, score) with positive and negative counts,
  then a running count of negatives below each score gives
  ``AUC = sum(pos * (neg_below + neg / 2)) / (P * N)``; ties count half. Exact, not binned.
* Average precision: the same collapse, scores descending, ``sum(pos / P * cum_pos / cum_rows)``;
  the step-wise area, not the trapezoidal ``areaUnderPR``.
* Log loss: a plain mean after clipping at machine epsilon, so ``ln(0)`` never yields a null that
  ``avg`` would silently skip.
* Recall at k: rows ranked by (score descending, ID ascending) in a global order; positives among
  the first ``ceil(n * f)`` over all positives.

Undefined metrics (a missing class) are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.probability import EPSILON, clip
from uptake.operators.ordering import DEFAULT_ROWS_PER_BUCKET, row_rank, running_aggregates


def _score_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    y = F.col(label).cast("long")
    return df.groupBy(*group_cols, F.col(score).cast("double").alias("_s")).agg(
        F.sum(y).alias("_pos"), F.sum(1 - y).alias("_neg")
    )


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
    with_log_loss: bool = False,
    eps: float = EPSILON,
) -> DataFrame:
    """``group_cols..., rows, positives, auc`` for 0/1 ``label`` against ``score``.

    ``bound``, when given, is an upper bound on the input rows (see ``running_aggregates``). With
    ``with_log_loss`` a ``log_loss`` column is added from the same collapse to distinct scores --
    each score's two loss terms weighted by its positive and negative counts -- so a plan that
    needs both metrics reads its input once.
    """
    counts = _score_counts(df, group_cols, score, label)
    run = running_aggregates(counts, group_cols, ["_s"], {"_cum_neg": ("sum", F.col("_neg"))}, rows_per_bucket, bound)
    below = F.col("_cum_neg") - F.col("_neg")
    extra = []
    if with_log_loss:
        q = clip(F.col("_s"), eps, 1.0 - eps)
        loss = -(F.col("_pos") * F.log(q) + F.col("_neg") * F.log(1.0 - q))
        extra = [F.sum(loss).alias("_loss"), F.sum(F.col("_pos") + F.col("_neg")).alias("_scored")]
    agg = run.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_n"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + F.col("_neg") / 2.0)).alias("_area"),
        *extra,
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("_n") > 0),
        F.col("_area") / (F.col("positives").cast("double") * F.col("_n").cast("double")),
    )
    out = agg.withColumn("auc", auc).drop("_n", "_area")
    if with_log_loss:
        out = out.withColumn("log_loss", F.col("_loss") / F.col("_scored")).drop("_loss", "_scored")
    return out


def average_precision(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """``group_cols..., average_precision``: sum over distinct scores (high to low) of recall gain x precision."""
    counts = _score_counts(df, group_cols, score, label).withColumn("_neg_s", -F.col("_s"))
    run = running_aggregates(
        counts,
        group_cols,
        ["_neg_s"],
        {"_cum_pos": ("sum", F.col("_pos")), "_cum_n": ("sum", F.col("_pos") + F.col("_neg"))},
        rows_per_bucket,
        bound,
    )
    agg = run.groupBy(*group_cols).agg(
        F.sum("_pos").alias("_p"),
        F.sum(F.col("_pos").cast("double") * F.col("_cum_pos") / F.col("_cum_n")).alias("_ap"),
    )
    return agg.select(
        *group_cols, F.when(F.col("_p") > 0, F.col("_ap") / F.col("_p")).alias("average_precision")
    )


def log_loss(df: DataFrame, group_cols: Sequence[str], p: str, label: str, eps: float = EPSILON) -> DataFrame:
    """``group_cols..., rows, log_loss`` with ``p`` clipped to ``[eps, 1 - eps]``."""
    q = clip(F.col(p).cast("double"), eps, 1.0 - eps)
    y = F.col(label).cast("double")
    term = -(y * F.log(q) + (1.0 - y) * F.log(1.0 - q))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("log_loss"))


def recall_at_k(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    id_col: str,
    fractions: Sequence[float] = (0.05, 0.10, 0.20),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """``group_cols..., fraction, k, recall``: positives among the top ``ceil(n * f)`` rows over all positives.

    Rows are ordered by score descending, then ``id_col`` ascending.
    """
    staged = df.select(
        *group_cols,
        (-F.col(score).cast("double")).alias("_neg_s"),
        F.col(id_col).alias("_id"),
        F.col(label).cast("long").alias("_y"),
    )
    ranked = row_rank(staged, group_cols, ["_neg_s", "_id"], "_rank", rows_per_bucket, bound)
    sizes = staged.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_p"))
    fr = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction")
    ks = sizes.select(*group_cols, "_n", "_p", fr).withColumn(
        "k", F.ceil(F.col("_n").cast("double") * F.col("fraction")).cast("long")
    )
    hits = (
        ranked.join(ks, list(group_cols), "inner")
        .groupBy(*group_cols, "fraction", "k", "_p")
        .agg(F.sum(F.when(F.col("_rank") <= F.col("k"), F.col("_y")).otherwise(0)).alias("_hits"))
    )
    return hits.select(
        *group_cols,
        "fraction",
        "k",
        F.when(F.col("_p") > 0, F.col("_hits") / F.col("_p")).alias("recall"),
    )
