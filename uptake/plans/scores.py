"""Jobs over stored per-fold model scores: calibration, blending, averaging, the answer sheet,
cross-validation metrics and score diagnostics.

``model_scores`` holds one raw probability per engine for every (ID, horizon, fold, seed, role):
``val`` rows are out-of-fold rows of train, ``test`` rows score the test season with each fold's
models. The order of steps matters because the blend is non-linear: calibrate -> clip -> blend ->
mean over seeds -> (out-of-fold: clip) / (test: mean over folds) -> horizon order -> dampen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.probability import (
    FOLD_CEILING,
    MODEL_FLOOR,
    arithmetic_blend,
    clip,
    dampen,
    geometric_blend,
    hybrid_blend,
    running_max_chain,
)
from uptake.operators.calibration import fit_isotonic, isotonic_lookup
from uptake.operators.gains import clustered_gains
from uptake.operators.metrics import average_precision, log_loss, recall_at_k, roc_auc
from uptake.operators.ordering import row_rank
from uptake.plans.features import horizon_rows
from uptake.schema import HORIZONS, LABELS, SUBMISSION_COLUMNS, TAGS
from uptake.session import checkpoint_root, fresh_dir, stored
from uptake.sources.csv import csv_roundtrip
from uptake.sources import read_table
from uptake.sources.tables import table_rows

ENGINES = (("primary", "primary_score"), ("secondary", "secondary_score"))
MODEL_GROUP = ["horizon", "fold", "seed"]
SCORE_KEY = ["ID", "horizon", "fold", "seed", "role"]
RECALL_FRACTIONS = (0.05, 0.10, 0.20)
# Each engine alone and the three blends, with their columns in the blended scores.
METHODS = {"primary": "cal_primary", "secondary": "cal_secondary", "arithmetic": "arithmetic", "geometric": "geometric", "hybrid": "hybrid"}


def labelled_scores(scores: DataFrame, train: DataFrame) -> DataFrame:
    """Scores with ``y``: the train label of the row's horizon for ``val`` rows, else null."""
    labels = horizon_rows(train, keep=("ID",)).withColumnRenamed("y", "_y")
    out = scores.join(labels, ["ID", "horizon"], "left")
    return out.withColumn("y", F.when(F.col("role") == "val", F.col("_y"))).drop("_y")


def calibrate(scores: DataFrame, train: DataFrame, bound: int | None = None, role: str | None = None) -> DataFrame:
    """Add ``cal_primary`` and ``cal_secondary``: isotonic maps fitted on each (horizon, fold, seed,
    engine)'s labelled val rows, applied to all of its rows or those of one ``role``, clipped to [1e-15, 1].

    Both engines are fitted and looked up in one pass, with the engine as part of the group.
    ``bound``, when given, is an upper bound on the rows of ``scores``.
    """
    rows = labelled_scores(scores, train)
    engines = F.explode(
        F.array(*[F.struct(F.lit(e).alias("engine"), F.col(c).cast("double").alias("x")) for e, c in ENGINES])
    ).alias("_e")
    group = [*MODEL_GROUP, "engine"]
    fit_rows = rows.filter((F.col("role") == "val") & F.col("y").isNotNull())
    fit_long = fit_rows.select(*MODEL_GROUP, "y", engines).select(*MODEL_GROUP, "_e.engine", "_e.x", "y")
    blocks = fit_isotonic(fit_long, group, "x", "y", bound=None if bound is None else 2 * bound)
    if role is not None:
        rows = rows.filter(F.col("role") == role)
    points = rows.select(*MODEL_GROUP, engines).select(*MODEL_GROUP, "_e.engine", "_e.x")
    mapped = isotonic_lookup(points, blocks, group, bound=None if bound is None else 6 * bound)
    for engine, col in ENGINES:
        m = mapped.filter(F.col("engine") == engine).select(
            *MODEL_GROUP, F.col("x").alias(f"_x_{engine}"), clip(F.col("value"), MODEL_FLOOR, 1.0).alias(f"cal_{engine}")
        )
        rows = rows.withColumn(f"_x_{engine}", F.col(col).cast("double"))
        rows = rows.join(m, [*MODEL_GROUP, f"_x_{engine}"], "left").drop(f"_x_{engine}")
    return rows


def blended(scores: DataFrame, train: DataFrame, bound: int | None = None, role: str | None = None) -> DataFrame:
    """Calibrated rows with ``arithmetic``, ``geometric`` and ``hybrid`` blends."""
    a, b = F.col("cal_primary"), F.col("cal_secondary")
    return calibrate(scores, train, bound, role).withColumns(
        {"arithmetic": arithmetic_blend(a, b), "geometric": geometric_blend(a, b), "hybrid": hybrid_blend(a, b)}
    )


def ordered_mean(key: str, value: str) -> Column:
    """Mean of ``value`` in a group, added up in the order of ``key``.

    Floating-point sums depend on the order of their terms. With a fixed one, equal predictions stay
    equal however the rows are stored, so ties stay ties. Meant for groups of few rows.
    """
    rows = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(key), F.col(value).alias("v")))))
    return F.aggregate(rows, F.lit(0.0), lambda total, r: total + r["v"]) / F.nullif(F.size(rows), F.lit(0))


def seed_means(blend: DataFrame, value: str = "hybrid") -> DataFrame:
    """``ID, horizon, fold, role, seeds, p``: mean of ``value`` over the seeds of each fold."""
    return blend.groupBy("ID", "horizon", "fold", "role").agg(
        F.countDistinct("seed").alias("seeds"), ordered_mean("seed", value).alias("p")
    )


def out_of_fold(blend: DataFrame, value: str = "hybrid") -> DataFrame:
    """``ID, horizon, fold, p``: seed-mean of the val rows, clipped to [1e-15, 1 - 1e-15]."""
    val = seed_means(blend.filter(F.col("role") == "val"), value)
    return val.select("ID", "horizon", "fold", clip(F.col("p"), MODEL_FLOOR, FOLD_CEILING).alias("p"))


def test_means(blend: DataFrame) -> DataFrame:
    """``ID, horizon, folds, p``: mean over folds of the seed-mean hybrid of the test rows."""
    per_fold = seed_means(blend.filter(F.col("role") == "test"))
    return per_fold.groupBy("ID", "horizon").agg(F.count("p").alias("folds"), ordered_mean("fold", "p").alias("p"))


def answer_sheet(test_p: DataFrame, template: DataFrame) -> DataFrame:
    """One row per template ID: horizon order enforced (running max), then dampened."""
    wide = test_p.groupBy("ID").pivot("horizon", list(HORIZONS)).agg(F.first("p"))
    ordered = running_max_chain([F.col(str(h)) for h in HORIZONS])
    finals = {h: dampen(c) for h, c in zip(HORIZONS, ordered)}
    wide = wide.select("ID", *[finals[h].alias(f"_q{h}") for h in HORIZONS])
    out = template.select("ID").join(wide, "ID", "left")
    return out.select(
        "ID", *[F.col(f"_q{h}").alias(f"Target_{TAGS[h]}_{m}") for h in HORIZONS for m in ("AUC", "LogLoss")]
    ).select(*SUBMISSION_COLUMNS)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "model_scores"), read_table(spark, root, "train_sessions")


def _blended_inputs(spark: SparkSession, root: str, role: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Blended stored scores, the train table, and the score table's row count (from metadata)."""
    scores, train = _inputs(spark, root)
    n = table_rows(spark, root, "model_scores")
    return blended(scores, train, n, role), train, n


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Each stored score calibrated by its fold's isotonic map, for val and test rows."""
    scores, train = _inputs(spark, root)
    n = table_rows(spark, root, "model_scores")
    return calibrate(scores, train, n).select(*SCORE_KEY, "cal_primary", "cal_secondary")


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """Arithmetic, geometric and hybrid blends of the two calibrated engines per score row."""
    return _blended_inputs(spark, root)[0].select(*SCORE_KEY, "arithmetic", "geometric", "hybrid")


def seed_average(spark: SparkSession, root: str) -> DataFrame:
    """The calibrated hybrid blend averaged over seeds per ID, horizon, fold and role."""
    return seed_means(_blended_inputs(spark, root)[0]).select("ID", "horizon", "fold", "role", "seeds", "p")


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold ensemble prediction per train session and horizon."""
    return out_of_fold(_blended_inputs(spark, root, "val")[0])


def test_fold_mean(spark: SparkSession, root: str) -> DataFrame:
    """Final ensemble test prediction per session and horizon, before post-processing."""
    return test_means(_blended_inputs(spark, root, "test")[0]).select("ID", "horizon", "folds", "p")


def final_answer_sheet(spark: SparkSession, root: str) -> DataFrame:
    template = read_table(spark, root, "submission_template")
    return answer_sheet(test_means(_blended_inputs(spark, root, "test")[0]), template)


def submission_from_scores(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """The answer sheet from stored scores: calibrate, blend, average, order, dampen.

    The sheet is also written as headed CSV (one row per template ID) under ``csv_path``, or a
    fresh folder below the checkpoint root.
    """
    sheet = final_answer_sheet(spark, root)
    return write_answer_sheet(sheet, csv_path or os.path.join(fresh_dir(spark, "submission_from_scores"), "submission"))


def write_answer_sheet(sheet: DataFrame, path: str) -> DataFrame:
    """Write the answer sheet as headed CSV files under the new folder ``path`` and return it as
    read back from those files, so the calibration and blend plan behind it runs only once.

    Doubles are written in their shortest exact form, so the values read back are the same.
    """
    return csv_roundtrip(sheet, path)


def _oof_with_labels(spark: SparkSession, root: str, value: str = "hybrid") -> DataFrame:
    blend, train, _ = _blended_inputs(spark, root, "val")
    oof = out_of_fold(blend, value)
    labels = horizon_rows(train, keep=("ID",))
    return oof.join(labels, ["ID", "horizon"], "inner")


def fold_metrics_of(oof: DataFrame, bound: int | None = None) -> DataFrame:
    metrics = roc_auc(oof, ["horizon", "fold"], "p", "y", bound=bound, with_log_loss=True)
    return metrics.select("horizon", "fold", "rows", "positives", "auc", "log_loss")


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUC and log loss of the out-of-fold ensemble per horizon and fold."""
    return fold_metrics_of(_oof_with_labels(spark, root), table_rows(spark, root, "model_scores"))


def cv_summary(per_fold: DataFrame) -> DataFrame:
    """Unweighted mean over folds (AUC over folds where it is defined)."""
    return per_fold.groupBy("horizon").agg(
        F.count("auc").alias("folds"), ordered_mean("fold", "auc").alias("mean_auc"), ordered_mean("fold", "log_loss").alias("mean_log_loss")
    )


def print_fold_report(per_fold: DataFrame) -> None:
    """One line per horizon and fold with its two metrics."""
    for r in per_fold.orderBy("horizon", "fold").collect():
        print(f"{r['horizon']}-day forecast, part {r['fold']}: ranking quality {r['auc']}, log loss {r['log_loss']}")


def cv_report(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation summary per horizon: mean fold AUC and mean fold log loss.

    Each fold's metrics are printed. The per-fold table (one row per horizon and
    fold) is written to the checkpoint folder once, so printing and summarising it do not run the
    calibration and blend plan twice.
    """
    checkpoint_root(spark)
    per_fold = fold_metrics(spark, root).checkpoint(eager=True)
    print_fold_report(per_fold)
    return cv_summary(per_fold)


def calibration_curve(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Reliability table: observed rate against mean prediction in equal-width bins."""
    oof = _oof_with_labels(spark, root)
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return oof.groupBy("horizon", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_score"),
        F.avg(F.col("y").cast("double")).alias("observed_rate"),
    )


def calibration_plateaus(spark: SparkSession, root: str) -> DataFrame:
    """Ties among out-of-fold predictions: distinct values, largest tie and tied share."""
    oof = _oof_with_labels(spark, root)
    ties = oof.groupBy("horizon", "p").agg(F.count(F.lit(1)).alias("c"))
    return ties.groupBy("horizon").agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("c").cast("long").alias("largest_tie"),
        (F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)) / F.sum("c")).alias("tied_share"),
    )


def blend_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pooled out-of-fold AUC and log loss of each engine alone and of the three blends."""
    blend, train, n = _blended_inputs(spark, root, "val")
    long = blend.select(
        "ID",
        "horizon",
        "fold",
        "seed",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("v")) for m, c in METHODS.items()])
        ).alias("r"),
    ).select("ID", "horizon", "fold", "seed", "r.method", "r.v")
    per_id = long.groupBy("ID", "horizon", "fold", "method").agg(ordered_mean("seed", "v").alias("p"))
    per_id = per_id.withColumn("p", clip(F.col("p"), MODEL_FLOOR, FOLD_CEILING))
    labelled = per_id.join(horizon_rows(train, keep=("ID",)), ["ID", "horizon"], "inner")
    metrics = roc_auc(labelled, ["horizon", "method"], "p", "y", bound=5 * n, with_log_loss=True)
    return metrics.select("horizon", "method", "auc", "log_loss")


def blend_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """How much the hybrid blend gains over each engine and simpler blend on the held-back outcomes, and how surely."""
    blend = _blended_inputs(spark, root, "test")[0]
    per_fold = blend.groupBy("ID", "horizon", "fold").agg(*[ordered_mean("seed", c).alias(m) for m, c in METHODS.items()])
    means = per_fold.groupBy("ID", "horizon").agg(*[clip(ordered_mean("fold", m), MODEL_FLOOR, FOLD_CEILING).alias(m) for m in METHODS])
    truth = horizon_rows(read_table(spark, root, "test_outcomes"), keep=("ID",))
    farmers = read_table(spark, root, "test_sessions").select("ID", "farmer_name")
    rows = means.filter(F.col("hybrid").isNotNull()).join(truth, ["ID", "horizon"]).join(farmers, "ID")
    return clustered_gains(stored(rows, "blend-gains"), "hybrid", [m for m in METHODS if m != "hybrid"])


def horizon_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Test sessions whose raw ensemble predictions break 7 <= 90 <= 120 days."""
    wide = test_means(_blended_inputs(spark, root, "test")[0]).groupBy("ID").pivot("horizon", list(HORIZONS)).agg(F.first("p"))
    pairs = [("07>90", "7", "90"), ("90>120", "90", "120")]
    aggs = []
    for name, a, b in pairs:
        gap = F.col(a) - F.col(b)
        aggs.append(
            F.struct(
                F.lit(name).alias("pair"),
                F.sum(F.when(gap > 0, 1).otherwise(0)).cast("long").alias("rows"),
                F.max(F.when(gap > 0, gap)).alias("max_gap"),
            )
        )
    return wide.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("r")).select("r.*")


def sheet_metrics(sheet: DataFrame, outcomes: DataFrame, fractions=RECALL_FRACTIONS, bound: int | None = None) -> DataFrame:
    """``horizon, metric, value`` of the answer sheet's LogLoss columns against held-back labels."""
    long = sheet.select(
        "ID",
        F.explode(
            F.array(
                *[F.struct(F.lit(h).alias("horizon"), F.col(f"Target_{TAGS[h]}_LogLoss").alias("p")) for h in HORIZONS]
            )
        ).alias("r"),
    ).select("ID", "r.horizon", "r.p")
    truth = outcomes.select(
        "ID",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(LABELS[h]).alias("y")) for h in HORIZONS])).alias(
            "t"
        ),
    ).select("ID", "t.horizon", "t.y")
    rows = long.join(truth, ["ID", "horizon"], "inner").filter(F.col("p").isNotNull() & F.col("y").isNotNull())
    return metric_table(rows, ["horizon"], "p", "y", "ID", fractions, bound)


def metric_table(
    rows: DataFrame, group_cols, score: str, label: str, id_col: str, fractions=RECALL_FRACTIONS, bound: int | None = None
) -> DataFrame:
    """Long ``group..., metric, value``: roc_auc, log_loss, average_precision, recall_at_*, prevalence.

    The scored rows feed three metric plans, so they are written to the checkpoint folder once
    (four columns per row) and the plan that produced them -- calibration, blending, a model
    transform -- is not run three times.
    """
    group_cols = list(group_cols)
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*group_cols, score, label, id_col).checkpoint(eager=True)
    auc = roc_auc(rows, group_cols, score, label, bound=bound, with_log_loss=True)
    ap = average_precision(rows, group_cols, score, label, bound=bound)
    rec = recall_at_k(rows, group_cols, score, label, id_col, fractions, bound=bound)
    rec = rec.groupBy(*group_cols).pivot("fraction", [float(f) for f in fractions]).agg(F.first("recall"))
    rec = rec.select(
        *group_cols, *[F.col(f"`{float(f)}`").alias(f"recall_at_{round(f * 100)}") for f in fractions]
    )
    wide = (
        auc.join(ap, group_cols)
        .join(rec, group_cols)
        .withColumn("prevalence", F.col("positives") / F.col("rows"))
        .withColumnRenamed("auc", "roc_auc")
    )
    names = ["roc_auc", "log_loss", "average_precision"] + [f"recall_at_{round(f * 100)}" for f in fractions] + [
        "prevalence"
    ]
    return wide.select(
        *group_cols,
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias(
            "m"
        ),
    ).select(*group_cols, "m.metric", "m.value")


def holdout_metric_report(spark: SparkSession, root: str) -> DataFrame:
    """Score the final answer sheet against held-back test outcomes per horizon."""
    sheet = final_answer_sheet(spark, root)
    n = table_rows(spark, root, "submission_template")
    out = sheet_metrics(sheet, read_table(spark, root, "test_outcomes"), bound=3 * n)
    return out.select(F.col("horizon").cast("int").alias("horizon"), "metric", "value")


def submission_preview(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """The answer sheet's first rows by ID."""
    return final_answer_sheet(spark, root).orderBy("ID").limit(rows)


def outreach_shortlist(spark: SparkSession, root: str, share: float = 0.1) -> DataFrame:
    """The top tenth of test sessions by final 120-day probability, ranked."""
    sheet = final_answer_sheet(spark, root).select("ID", F.col("Target_120_AUC").alias("p120"))
    sheet = sheet.filter(F.col("p120").isNotNull())
    n = sheet.agg(F.count(F.lit(1)).alias("_n"))
    bound = table_rows(spark, root, "submission_template")
    ranked = row_rank(sheet.withColumn("_neg", -F.col("p120")), [], ["_neg", "ID"], "rank", bound=bound)
    k = F.ceil(F.col("_n").cast("double") * F.lit(float(share)))
    return (
        ranked.crossJoin(F.broadcast(n))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("long").alias("rank"), "ID", "p120")
    )


def _engine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Val rows with a known label, one row per engine: ``ID, horizon, seed, engine, score, y``."""
    scores, train = _inputs(spark, root)
    val = scores.filter(F.col("role") == "val")
    rows = val.join(horizon_rows(train, keep=("ID",)), ["ID", "horizon"], "inner")
    return rows.select(
        "ID",
        "horizon",
        "seed",
        "y",
        F.explode(F.array(*[F.struct(F.lit(e).alias("engine"), F.col(c).alias("score")) for e, c in ENGINES])).alias(
            "e"
        ),
    ).select("ID", "horizon", "seed", "e.engine", "e.score", "y")


def engine_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each engine's raw out-of-fold scores per horizon and seed."""
    n = 2 * table_rows(spark, root, "model_scores")
    return roc_auc(_engine_rows(spark, root), ["horizon", "seed", "engine"], "score", "y", bound=n)


def engine_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Log loss of each engine's raw out-of-fold scores per horizon and seed."""
    return log_loss(_engine_rows(spark, root), ["horizon", "seed", "engine"], "score", "y")


def engine_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of each engine's raw out-of-fold scores per horizon and seed."""
    n = 2 * table_rows(spark, root, "model_scores")
    return average_precision(_engine_rows(spark, root), ["horizon", "seed", "engine"], "score", "y", bound=n)


def engine_recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Share of adopters in the top 5/10/20% of val sessions by each engine's raw score."""
    n = 2 * table_rows(spark, root, "model_scores")
    rows = _engine_rows(spark, root)
    return recall_at_k(rows, ["horizon", "seed", "engine"], "score", "y", "ID", RECALL_FRACTIONS, bound=n)


def score_deciles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each engine's raw scores per horizon and role (rank error n/accuracy)."""
    scores = read_table(spark, root, "model_scores")
    long = scores.select(
        "horizon",
        "role",
        F.explode(F.array(*[F.struct(F.lit(e).alias("engine"), F.col(c).alias("score")) for e, c in ENGINES])).alias(
            "e"
        ),
    ).select("horizon", "role", "e.engine", "e.score")
    qs = [j / 10.0 for j in range(1, 10)]
    d = long.groupBy("horizon", "role", "engine").agg(F.percentile_approx("score", qs, accuracy).alias("q"))
    return d.select("horizon", "role", "engine", F.posexplode("q").alias("i", "value")).select(
        "horizon", "role", "engine", (F.col("i") + 1).cast("int").alias("decile"), "value"
    )


_ENGINE_ROWS_SQL = f"""
  SELECT s.ID, s.horizon, s.seed, e.engine,
         CASE WHEN e.engine = 'primary' THEN s.primary_score ELSE s.secondary_score END AS score,
         CASE s.horizon {" ".join(f"WHEN {h} THEN t.{LABELS[h]}" for h in HORIZONS)} END AS y
  FROM model_scores s JOIN train_sessions t ON s.ID = t.ID
  CROSS JOIN (SELECT 'primary' AS engine UNION ALL SELECT 'secondary') e
  WHERE s.role = 'val'"""

ENGINE_ROC_AUC_SQL = f"""
WITH r AS (SELECT * FROM ({_ENGINE_ROWS_SQL}) WHERE y IS NOT NULL),
c AS (SELECT horizon, seed, engine, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives
      FROM r GROUP BY ALL),
a AS (SELECT p.horizon, p.seed, p.engine,
             sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
               / count(*) AS auc
      FROM (SELECT * FROM r WHERE y = 1) p JOIN (SELECT * FROM r WHERE y = 0) n
        ON p.horizon = n.horizon AND p.seed = n.seed AND p.engine = n.engine
      GROUP BY ALL)
SELECT c.horizon, c.seed, c.engine, c.rows, c.positives, a.auc
FROM c LEFT JOIN a USING (horizon, seed, engine)
"""

ENGINE_LOG_LOSS_SQL = f"""
WITH r AS (SELECT *, greatest(least(score, 1 - 2.220446049250313e-16), 2.220446049250313e-16) AS q
           FROM ({_ENGINE_ROWS_SQL}) WHERE y IS NOT NULL)
SELECT horizon, seed, engine, count(*) AS rows, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss
FROM r GROUP BY ALL
"""

ENGINE_AVERAGE_PRECISION_SQL = f"""
WITH r AS (SELECT * FROM ({_ENGINE_ROWS_SQL}) WHERE y IS NOT NULL),
t AS (SELECT DISTINCT horizon, seed, engine, score FROM r),
k AS (SELECT t.horizon, t.seed, t.engine, t.score,
             (SELECT count(*) FROM r WHERE r.horizon = t.horizon AND r.seed = t.seed AND r.engine = t.engine
                AND r.score >= t.score) AS n_at,
             (SELECT sum(y) FROM r WHERE r.horizon = t.horizon AND r.seed = t.seed AND r.engine = t.engine
                AND r.score >= t.score) AS p_at,
             (SELECT sum(y) FROM r WHERE r.horizon = t.horizon AND r.seed = t.seed AND r.engine = t.engine
                AND r.score = t.score) AS p_here
      FROM t),
p AS (SELECT horizon, seed, engine, sum(y) AS P FROM r GROUP BY ALL)
SELECT k.horizon, k.seed, k.engine,
       CASE WHEN any_value(p.P) > 0 THEN sum(k.p_here / p.P * k.p_at / k.n_at) END AS average_precision
FROM k JOIN p USING (horizon, seed, engine) GROUP BY k.horizon, k.seed, k.engine
"""

ENGINE_RECALL_AT_K_SQL = f"""
WITH r AS (SELECT * FROM ({_ENGINE_ROWS_SQL}) WHERE y IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY horizon, seed, engine ORDER BY score DESC, ID) AS rk,
             count(*) OVER (PARTITION BY horizon, seed, engine) AS n,
             sum(y) OVER (PARTITION BY horizon, seed, engine) AS P FROM r),
f AS (SELECT unnest([0.05, 0.10, 0.20]) AS fraction)
SELECT horizon, seed, engine, CAST(f.fraction AS DOUBLE) AS fraction,
       CAST(ceil(any_value(n) * CAST(f.fraction AS DOUBLE)) AS BIGINT) AS k,
       CASE WHEN any_value(P) > 0 THEN
         sum(CASE WHEN rk <= ceil(n * CAST(f.fraction AS DOUBLE)) THEN y ELSE 0 END) / any_value(P) END AS recall
FROM o CROSS JOIN f GROUP BY horizon, seed, engine, f.fraction
"""


def model_score_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Score keys (ID, horizon, fold, seed, role) stored more than once.

    Calibration fits on every stored val row, so a repeated key would weigh its label twice and a
    repeated key with different scores would make the blend depend on which copy a join meets.
    ``versions`` counts distinct (primary, secondary) score pairs among the copies.
    """
    scores = read_table(spark, root, "model_scores")
    pairs = scores.groupBy(*SCORE_KEY, "primary_score", "secondary_score").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        pairs.groupBy(*SCORE_KEY)
        .agg(F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") > 1)
        .withColumn("scores_differ", F.col("versions") > 1)
    )


MODEL_SCORE_DUPLICATES_SQL = """
WITH c AS (SELECT ID, horizon, fold, seed, role, count(*) AS copies
           FROM model_scores GROUP BY ALL HAVING count(*) > 1),
v AS (SELECT ID, horizon, fold, seed, role, count(*) AS versions
      FROM (SELECT DISTINCT ID, horizon, fold, seed, role, primary_score, secondary_score FROM model_scores)
      GROUP BY ALL)
SELECT c.ID, c.horizon, c.fold, c.seed, c.role, c.copies, v.versions, v.versions > 1 AS scores_differ
FROM c JOIN v ON c.ID IS NOT DISTINCT FROM v.ID AND c.horizon IS NOT DISTINCT FROM v.horizon
  AND c.fold IS NOT DISTINCT FROM v.fold AND c.seed IS NOT DISTINCT FROM v.seed
  AND c.role IS NOT DISTINCT FROM v.role
"""
