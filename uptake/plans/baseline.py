"""Starter baseline: class-balanced L2 logistic regression on eight one-hot categories.

Each category is filled with its most frequent training value, one-hot encoded over the training
values (a value never seen in training activates no indicator), and a logistic regression with an
intercept minimises ``sum(w * logloss) + 0.5 * ||beta||^2`` with balanced weights
``w = n / (2 * n_class)``; the intercept is not penalised. It is fitted in a few Newton steps, so
few sums reach Spark's driver, however many trainers there are.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import encoders
from uptake.operators.history import tag_sessions
from uptake.operators.logistic import fit_together, predict
from uptake.plans.scores import metric_table
from uptake.schema import BASELINE_CATEGORIES, LABELS, SUBMISSION_COLUMNS
from uptake.session import fresh_dir, stored
from uptake.sources import read_table
from uptake.sources.csv import write_csv

LABEL = LABELS[7]


def baseline_slots(train: DataFrame, test: DataFrame, columns=BASELINE_CATEGORIES) -> tuple[DataFrame, list[int]]:
    """``is_train``, ``ID``, the label and ``slots``, one number per column and value, and each column's first slot.

    A column's last slot stands for values that were never seen in training.
    """
    fit_rows = train.filter(F.col(LABEL).isNotNull())
    modes = stored(encoders.fit_modes(fit_rows, columns), "category-modes")
    long = encoders.fill_with_modes(encoders.long_values(fit_rows, columns), modes)
    slots = stored(encoders.fit_one_hot(long, bound=len(columns) * train.count()), "one-hot-slots")
    # One row per column each.
    sizes = {r["column"]: r["count"] for r in slots.groupBy("column").count().collect()}
    fillers = {r["column"]: r["mode"] for r in modes.collect()}
    begins = [0]
    for c in columns:
        begins.append(begins[-1] + sizes.get(c, 0) + 1)
    rows = tag_sessions(fit_rows.select("ID", LABEL, *columns), test.select("ID", *columns))
    coded = encoders.apply_codes(rows, slots, columns, "slot", fillers)
    numbers = [(F.coalesce(F.col(c), F.lit(end - begin - 1)) + begin).cast("int") for c, begin, end in zip(columns, begins, begins[1:])]
    return coded.select("is_train", "ID", LABEL, F.array(*numbers).alias("slots")), begins


def fit_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """``ID, p, predicted`` for every test session. If all labels are equal, p is that label."""
    coded, begins = baseline_slots(train, test)
    rows = stored(coded, "baseline-rows")
    learnt = rows.filter("is_train = 1").select("slots", F.array(F.col(LABEL).cast("int")).alias("labels"))
    fits = fit_together(learnt, begins, penalty=np.ones((1, begins[-1])), own_missing=True)
    judged = predict(rows.filter("is_train = 0").select("ID", "slots"), fits)
    p = F.get("p", F.lit(0)) if fits.both_classes()[0] else F.lit(float(fits.positives[0] > 0))
    return judged.select("ID", p.alias("p")).withColumn("predicted", (F.col("p") > 0.5).cast("int"))


def baseline_forecast(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Baseline 7-day probabilities and hard labels for every test session; the filled template
    (both target columns set to p) is written as headed CSV."""
    train = read_table(spark, root, "train_sessions")
    test = read_table(spark, root, "test_sessions")
    out = fit_baseline(train, test)
    template = read_table(spark, root, "submission_template")
    filled = template.join(out.select("ID", "p"), "ID", "left").select(
        "ID", *[F.col("p").alias(c) if c.startswith("Target_07") else F.col(c) for c in SUBMISSION_COLUMNS[1:]]
    )
    path = csv_path or os.path.join(fresh_dir(spark, "baseline_forecast"), "submission")
    write_csv(filled, path)
    return out


REPORT_NAMES = {
    "average_precision": "PR AUC (Average Precision)",
    "roc_auc": "ROC AUC",
    "recall_at_5": "Recall@5%",
    "recall_at_10": "Recall@10%",
    "recall_at_20": "Recall@20%",
    "prevalence": "Naive PR AUC (prevalence)",
}


def baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Average precision, AUC, recall at 5/10/20% and prevalence of the baseline on held-back outcomes."""
    train = read_table(spark, root, "train_sessions")
    test = read_table(spark, root, "test_sessions")
    outcomes = read_table(spark, root, "test_outcomes").select("ID", F.col(LABEL).alias("y"))
    rows = fit_baseline(train, test).join(outcomes, "ID", "inner").filter(F.col("y").isNotNull())
    rows = rows.withColumn("_g", F.lit(0))
    table = metric_table(rows, ["_g"], "p", "y", "ID", bound=test.count()).filter(F.col("metric").isin(*REPORT_NAMES))
    name = F.create_map(*[x for k, v in REPORT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return table.select(name[F.col("metric")].alias("metric"), "value")
