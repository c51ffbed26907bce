"""Score jobs against a plain NumPy and pandas computation of the same figures."""

from __future__ import annotations

import os
import random
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pytest
from conftest import assert_frames_match

from uptake.operators.calibration import bucket_pairs, fit_isotonic
from uptake.plans import scores as S

LABEL = {7: "adopted_within_07_days", 90: "adopted_within_90_days", 120: "adopted_within_120_days"}
METHODS = ["primary", "secondary", "arithmetic", "geometric", "hybrid"]


def monotone_fit(x, y, at):
    """Pool adjacent violators on the labels ``y`` of scores ``x``, read off at the scores ``at``."""
    points, which = np.unique(x, return_inverse=True)
    blocks = []
    for total, n in zip(np.bincount(which, y), np.bincount(which)):
        blocks.append((total, n, 1))
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks.append(tuple(map(add, blocks.pop(), last)))
    return np.interp(at, points, np.repeat([t / n for t, n, _ in blocks], [k for _, _, k in blocks]))


def mean(values):
    values = [v for v in values if not np.isnan(v)]
    return reduce(add, values, 0.0) / len(values) if values else np.nan


def auc(rows):
    positive = rows.y == 1
    p, n = positive.sum(), (~positive).sum()
    return (rows.p.rank()[positive].sum() - p * (p + 1) / 2) / (p * n) if p and n else np.nan


def log_loss(rows):
    return -np.where(rows.y == 1, np.log(rows.p), np.log1p(-rows.p)).mean()


@pytest.fixture(scope="module")
def tables(sf001):
    return {t: pd.read_parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("model_scores", "train_sessions", "test_outcomes")}


@pytest.fixture(scope="module")
def labels(tables):
    train = tables["train_sessions"]
    return pd.concat([pd.DataFrame({"ID": train.ID, "horizon": h, "y": train[c]}) for h, c in LABEL.items()]).dropna()


@pytest.fixture(scope="module")
def seed_means(tables, labels):
    """Per ID, horizon, fold and role the mean over seeds of every method."""
    rows = tables["model_scores"].merge(labels, on=["ID", "horizon"], how="left")
    rows.loc[rows.role != "val", "y"] = np.nan
    for engine in ("primary", "secondary"):
        for _, part in rows.groupby(["horizon", "fold", "seed"]):
            known, score = part[part.y.notna()], f"{engine}_score"
            fitted = monotone_fit(known[score], known.y, part[score]) if len(known) else np.nan
            rows.loc[part.index, engine] = np.clip(fitted, 1e-15, 1)
    rows["arithmetic"] = 0.4 * rows.primary + 0.6 * rows.secondary
    rows["geometric"] = rows.primary**0.4 * rows.secondary**0.6
    rows["hybrid"] = 0.7 * rows.geometric + 0.3 * rows.arithmetic
    groups = rows.sort_values("seed").groupby(["ID", "horizon", "fold", "role"])
    return groups.agg(seeds=("seed", "nunique"), **{m: (m, mean) for m in METHODS}).reset_index()


@pytest.fixture(scope="module")
def held_out(seed_means, labels):
    """Out-of-fold predictions ``p`` with their labels."""
    rows = seed_means[seed_means.role == "val"].merge(labels, on=["ID", "horizon"])
    return rows.assign(p=rows.hybrid.clip(1e-15, 1 - 1e-15))


@pytest.fixture(scope="module")
def test_p(seed_means):
    groups = seed_means[seed_means.role == "test"].sort_values("fold").groupby(["ID", "horizon"])
    return groups.agg(folds=("hybrid", "count"), p=("hybrid", mean)).reset_index()


@pytest.fixture(scope="module")
def sheet(test_p):
    """Final probabilities per ID: never falling with the horizon, and drawn in from 0 and 1."""
    wide = test_p.pivot(index="ID", columns="horizon", values="p")
    return wide[[7, 90, 120]].cummax(axis=1) * 0.999 + 0.0005


@pytest.fixture(scope="module")
def per_fold(held_out):
    rows = [(h, f, len(g), int(g.y.sum()), auc(g), log_loss(g)) for (h, f), g in held_out.groupby(["horizon", "fold"])]
    return pd.DataFrame(rows, columns=["horizon", "fold", "rows", "positives", "auc", "log_loss"])


def test_seed_average(spark, sf001, seed_means):
    expected = seed_means.rename(columns={"hybrid": "p"})[["ID", "horizon", "fold", "role", "seeds", "p"]]
    assert_frames_match(S.seed_average(spark, sf001).toPandas(), expected)


def test_mean_over_folds(spark, sf001, test_p):
    assert_frames_match(S.test_fold_mean(spark, sf001).toPandas(), test_p[["ID", "horizon", "folds", "p"]])


def test_cross_validation_report_prints_every_fold(spark, sf001, per_fold, capsys):
    assert_frames_match(S.fold_metrics(spark, sf001).toPandas(), per_fold)
    expected = per_fold.groupby("horizon").agg(folds=("auc", "count"), mean_auc=("auc", "mean"), mean_log_loss=("log_loss", "mean"))
    assert_frames_match(S.cv_report(spark, sf001).toPandas(), expected.reset_index())
    assert len(capsys.readouterr().out.splitlines()) == len(per_fold)


def test_calibration_curve_and_plateaus(spark, sf001, held_out):
    bins = held_out.assign(bin=np.minimum(np.floor(held_out.p * 10), 9).astype(int)).groupby(["horizon", "bin"])
    expected = bins.agg(rows=("p", "size"), mean_score=("p", "mean"), observed_rate=("y", "mean")).reset_index()
    assert_frames_match(S.calibration_curve(spark, sf001).toPandas(), expected)
    ties = held_out.groupby(["horizon", "p"]).size().groupby("horizon")
    expected = ties.agg(rows="sum", distinct_values="size", largest_tie="max", tied_share=lambda c: c[c > 1].sum() / c.sum())
    assert_frames_match(S.calibration_plateaus(spark, sf001).toPandas(), expected.reset_index())


def test_blend_comparison(spark, sf001, held_out):
    rows = []
    for horizon, part in held_out.groupby("horizon"):
        for method in METHODS:
            scored = part.assign(p=part[method].clip(1e-15, 1 - 1e-15))
            rows.append((horizon, method, auc(scored), log_loss(scored)))
    expected = pd.DataFrame(rows, columns=["horizon", "method", "auc", "log_loss"])
    assert_frames_match(S.blend_comparison(spark, sf001).toPandas(), expected)


def test_horizon_order_violations(spark, sf001, test_p):
    wide = test_p.pivot(index="ID", columns="horizon", values="p")
    gaps = {"07>90": wide[7] - wide[90], "90>120": wide[90] - wide[120]}
    expected = pd.DataFrame([(k, int((g > 0).sum()), g[g > 0].max()) for k, g in gaps.items()], columns=["pair", "rows", "max_gap"])
    assert_frames_match(S.horizon_order_violations(spark, sf001).toPandas(), expected)


def test_preview_and_shortlist(spark, sf001, sheet):
    preview = S.submission_preview(spark, sf001).toPandas().set_index("ID")
    first = sheet.sort_index().head(5)
    assert list(preview.index) == list(first.index)
    for column in ("AUC", "LogLoss"):
        assert np.allclose(preview[[f"Target_{h}_{column}" for h in ("07", "90", "120")]], first)
    best = sheet[120].round(12).reset_index(name="p120").sort_values(["p120", "ID"], ascending=[False, True])
    best = best.head(int(np.ceil(0.1 * len(best))))
    got = S.outreach_shortlist(spark, sf001).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(best) + 1))
    assert np.allclose(got.p120, best.p120)


def test_report_on_held_back_outcomes(spark, sf001, tables, sheet):
    got = S.holdout_metric_report(spark, sf001).toPandas().pivot(index="horizon", columns="metric", values="value")
    outcomes = tables["test_outcomes"].set_index("ID")
    for horizon, column in LABEL.items():
        rows = pd.DataFrame({"p": sheet[horizon], "y": outcomes[column]}).dropna()
        assert np.isclose(got.roc_auc[horizon], auc(rows), atol=1e-4)
        assert np.isclose(got.log_loss[horizon], log_loss(rows))
        assert np.isclose(got.prevalence[horizon], rows.y.mean())


def _isotonic(points):
    """Blocks of (x, positives, rows) by pooling neighbours until their means rise."""
    blocks = []
    for x, pos, n in sorted(points):
        blocks.append([x, x, pos, n])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, hi, pos, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], hi, blocks[-1][2] + pos, blocks[-1][3] + n]
    return {(lo, hi, pos / n) for lo, hi, pos, n in blocks}


@pytest.mark.parametrize("shape", ["rising", "falling", "mixed"])
def test_isotonic_fit_in_levels(spark, shape):
    # Falling labels end in one block, whichever buckets they were dealt to.
    rnd = random.Random(4)
    chance = {"rising": lambda i: i / 400, "falling": lambda i: 1 - i / 400, "mixed": lambda i: abs(i - 250) / 250}[shape]
    rows = [(g, i / 400, int(rnd.random() < chance(i))) for g in ("a", "b") for i in range(400)]
    got = fit_isotonic(spark.createDataFrame(rows, "g string, s double, y int"), ["g"], "s", "y", rows_per_bucket=20)
    for g in ("a", "b"):
        expected = _isotonic([(s, y, 1) for own, s, y in rows if own == g])
        assert {(r["x_lo"], r["x_hi"], r["value"]) for r in got.filter(got["g"] == g).collect()} == expected


def test_pairs_of_buckets_hold_two_at_most():
    sizes = [(i, n) for i, n in enumerate([5, 5, 1, 1, 1, 4, 5, 2])]
    even, odd = bucket_pairs(sizes, 5, False), bucket_pairs(sizes, 5, True)
    assert even == [[0, 1], [2, 3, 4, 5], [6, 7]] and odd == [[0], [1, 2, 3, 4], [5, 6], [7]]
