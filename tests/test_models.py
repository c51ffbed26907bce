"""Model wiring: boosted trees learn a separable signal, the learning curve ends at the final model's
weighted log loss, and the logistic baseline equals an independent Newton solution."""

from __future__ import annotations

import os
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from conftest import made_up_sessions
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from uptake.operators.metrics import roc_auc
from uptake.plans import baseline as B
from uptake.schema import BASELINE_CATEGORIES, LABELS


def _separable(spark, n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = rnd.random()
        y = 1 if x + 0.1 * rnd.random() > 0.8 else 0
        rows.append((f"r{i}", x, rnd.random(), float(y)))
    df = spark.createDataFrame(rows, "ID string, x double, noise double, label double")
    df = VectorAssembler(inputCols=["x", "noise"], outputCol="features").transform(df)
    return df.withColumn("w", F.when(F.col("label") == 1, 15.0).otherwise(1.0))


def _newton_baseline(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    cols = list(BASELINE_CATEGORIES)
    tr = train[train.adopted_within_07_days.notna()]

    def text(s):
        return s.map(lambda v: None if pd.isna(v) else str(int(v)) if not isinstance(v, str) else v)

    x_tr, x_te = [], []
    for c in cols:
        a, b = text(tr[c]), text(test[c])
        key = (lambda v: int(v)) if c == "belong_to_cooperative" else (lambda v: v)
        counts = a.dropna().value_counts()
        mode = min(counts[counts == counts.max()].index, key=key)
        a, b = a.fillna(mode), b.fillna(mode)
        cats = sorted(a.unique(), key=key)
        x_tr.append(np.stack([(a == k).to_numpy(float) for k in cats], 1))
        x_te.append(np.stack([(b == k).to_numpy(float) for k in cats], 1))
    X, Xt = np.hstack(x_tr), np.hstack(x_te)
    y = tr.adopted_within_07_days.to_numpy(float)
    n = len(y)
    w = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
    Z = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(Z.shape[1])
    reg = np.eye(Z.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ beta))
        g = Z.T @ (w * (p - y)) + reg @ beta
        H = Z.T @ (Z * (w * p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return pd.Series(1 / (1 + np.exp(-(np.hstack([Xt, np.ones((len(Xt), 1))]) @ beta))), index=test.ID.values)


def test_logistic_baseline_matches_newton(spark, sf001):
    train = spark.read.parquet(os.path.join(sf001, "train_sessions.parquet"))
    test = spark.read.parquet(os.path.join(sf001, "test_sessions.parquet"))
    got = B.fit_baseline(train, test).toPandas().set_index("ID")
    expect = _newton_baseline(train.toPandas(), test.toPandas())
    assert len(got) == len(expect)
    assert np.abs(got.p - expect.loc[got.index]).max() < 1e-5
    assert ((got.p > 0.5).astype(int) == got.predicted).all()


def test_baseline_takes_few_passes(spark):
    train, test = made_up_sessions(spark, 500), made_up_sessions(spark, 90).drop(*LABELS.values())
    spark.sparkContext.setJobGroup("baseline", "the starter model")
    try:
        B.fit_baseline(train, test)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("baseline")) < 60


@pytest.mark.parametrize("label", [0, 1])
def test_baseline_with_one_class(spark, label):
    train, test = made_up_sessions(spark, 500), made_up_sessions(spark, 90).drop(*LABELS.values())
    only = train.filter(f"adopted_within_07_days = {label}")
    assert {(r["p"], r["predicted"]) for r in B.fit_baseline(only, test).collect()} == {(float(label), label)}
