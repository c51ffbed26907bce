"""Does one forecast beat others, or is it chance? Gains over rivals with errors clustered by subject.

Sessions of one farmer resemble each other, so they count as one observation when the error of a gain is
estimated. Everything is added up per farmer before forecasts are compared; a ranking metric needs each
row's place among the rows of the other class, which comes from running counts over distinct predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.ordering import running_aggregates

DECIMALS = 12  # predictions that agree so far are tied


def _log_loss(p: str) -> Column:
    return -F.when(F.col("y") == 1, F.log(p)).otherwise(F.log(1.0 - F.col(p)))


def _against(rivals: Sequence[str], metric: str, difference) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(r).alias("rival"), F.lit(metric).alias("metric"), difference(r).cast("double").alias("d")) for r in rivals])).alias("_r")


def clustered_gains(rows: DataFrame, best: str, rivals: Sequence[str], group: str = "horizon", cluster: str = "farmer_name") -> DataFrame:
    """``group, rival, metric, gain, se, z`` of forecast ``best`` over each rival, for 'log_loss' and 'auc'.

    ``rows`` have a label ``y`` (0 or 1) and a column for each forecast, with probabilities between 0 and 1, both
    excluded; they are read twice, so they should be a stored table. A gain is positive where ``best`` is better.
    'auc' is null without both classes, and ``z`` where the error is 0.
    """
    methods = [best, *rivals]
    losses = rows.groupBy(group, cluster).agg(F.count(F.lit(1)).alias("n"), *[F.sum(_log_loss(r) - _log_loss(best)).alias(r) for r in rivals])
    loss = losses.select(group, cluster, F.lit(1).alias("y"), "n", _against(rivals, "log_loss", F.col))

    forecasts = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.round(m, DECIMALS).alias("p")) for m in methods])).alias("_f")
    each = rows.select(group, cluster, "y", forecasts).select(group, cluster, "y", "_f.*")
    counts = each.groupBy(group, "method", "p").agg(F.count_if(F.col("y") == 1).alias("_pos"), F.count_if(F.col("y") == 0).alias("_neg"))
    below = running_aggregates(counts, [group, "method"], ["p"], {"_pos_to": ("sum", F.col("_pos")), "_neg_to": ("sum", F.col("_neg"))})
    # Twice the rows of the other class in the right order, ties half; for y = 0 less a number that all forecasts share.
    right = F.when(F.col("y") == 1, 2 * F.col("_neg_to") - F.col("_neg")).otherwise(F.col("_pos") - 2 * F.col("_pos_to"))
    placed = each.join(below, [group, "method", "p"]).groupBy(group, cluster, "y").agg(
        F.count_if(F.col("method") == best).alias("n"), *[F.sum(F.when(F.col("method") == m, right)).alias(m) for m in methods]
    )
    auc = placed.select(group, cluster, "y", "n", _against(rivals, "auc", lambda r: F.col(best) - F.col(r)))

    key = [group, "rival", "metric"]
    parts = loss.unionByName(auc).select(group, cluster, "y", "n", "_r.*")
    totals = parts.groupBy(*key, "y").agg(F.sum("d").alias("_d"), F.sum("n").cast("double").alias("_n"))
    others = F.sum("_n").over(Window.partitionBy(*key)) - F.col("_n")  # over two rows, one per class
    totals = totals.withColumn("_unit", F.when(F.col("metric") == "auc", F.nullif(2 * others, F.lit(0.0))).otherwise(1.0))
    # A class's own mean is the gain, so a farmer with all of its rows has a deviation of exactly 0.
    deviation = (F.col("d") * F.col("_n") - F.col("n") * F.col("_d")) / (F.col("_n") * F.col("_n") * F.col("_unit"))
    gain = F.when(F.col("y") == 1, F.col("_d") / (F.col("_n") * F.col("_unit")))
    by_cluster = parts.join(F.broadcast(totals), [*key, "y"]).groupBy(*key, cluster).agg(F.sum(deviation).alias("_c"), F.max(gain).alias("_gain"))
    out = by_cluster.groupBy(*key).agg(F.max("_gain").alias("gain"), F.sqrt(F.sum(F.col("_c") * F.col("_c"))).alias("se"))
    return out.select(*key, "gain", "se", (F.col("gain") / F.nullif("se", F.lit(0.0))).alias("z"))
