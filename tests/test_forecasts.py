"""The survival model, gains between forecasts, and the monitor of arriving outcomes, against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from uptake.operators.gains import clustered_gains
from uptake.plans import monitor
from uptake.schema import HORIZONS, LABELS, OUTCOME_SCHEMA
from uptake.sources import load_sessions, read_table
from uptake.streaming import stream_forecast_monitor


def _plain_gain(rows, metric, best, rival):
    y, farmers = rows["y"].to_numpy(), rows["farmer_name"].fillna("none").to_numpy()
    if metric == "log_loss":
        loss = {m: -np.where(y == 1, np.log(rows[m]), np.log(1 - rows[m])) for m in (best, rival)}
        d, m = loss[rival] - loss[best], np.full(len(y), len(y))
        gain = d.mean()
    else:
        if y.min() == y.max():
            return None, None

        def share(p):
            p = np.round(p.to_numpy(), 12)
            right = lambda i, j: (p[i] > p[j]) + 0.5 * (p[i] == p[j])
            return np.array([np.mean([right(i, j) if y[i] else right(j, i) for j in np.flatnonzero(y != y[i])]) for i in range(len(y))])

        d, m = share(rows[best]) - share(rows[rival]), np.where(y == 1, y.sum(), len(y) - y.sum())
        gain = d[y == 1].mean()
    sums = pd.Series((d - gain) / m).groupby(farmers).sum()
    return gain, np.sqrt((sums**2).sum())


def test_clustered_gains(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"horizon": np.repeat([7, 90, 120], [80, 80, 5]), "farmer_name": [f"f{i}" if i else None for i in rng.integers(0, 12, 165)]})
    rows["y"] = np.where(rows["horizon"] == 120, 0, rng.random(165) < 0.3).astype(int)  # no adopter at 120 days
    for m in ("own", "other"):
        rows[m] = rng.choice([1e-15, 0.1, 0.1 + 1e-14, 0.3, 0.6, 1 - 1e-15], 165)  # many ties
    rows["same"] = rows["own"]
    got = {(r["horizon"], r["rival"], r["metric"]): r for r in clustered_gains(spark.createDataFrame(rows), "own", ["other", "same"]).collect()}
    assert set(got) == {(h, r, m) for h in HORIZONS for r in ("other", "same") for m in ("auc", "log_loss")}
    for (h, rival, metric), r in got.items():
        gain, se = _plain_gain(rows[rows["horizon"] == h].reset_index(drop=True), metric, "own", rival)
        assert r["gain"] == (None if gain is None else pytest.approx(gain, abs=1e-12)), (h, rival, metric)
        assert r["se"] == (None if se is None else pytest.approx(se, abs=1e-12)), (h, rival, metric)
        assert r["z"] == (pytest.approx(gain / se) if se else None), (h, rival, metric)


def _without_repeats(spark, root, folder):
    """The tables with one row for each prior ID, so that the plain computation can join by it."""
    for name in ("prior_sessions", "train_sessions", "test_sessions"):
        table = read_table(spark, root, name)
        (table.dropDuplicates(["ID"]) if name == "prior_sessions" else table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_monitor_adds_up_and_resumes(spark, sf0001, tmp_path):
    prior, test = load_sessions(spark, sf0001, "prior", "test")
    sheet = test.selectExpr("ID", "0.1D AS Target_07_LogLoss", "0.2D AS Target_90_LogLoss", "IF(county IS NULL, NULL, 0.25D) AS Target_120_LogLoss")
    forecasts = monitor.sliced_forecasts(sheet, test, prior)
    outcomes = read_table(spark, sf0001, "test_outcomes").select(*OUTCOME_SCHEMA.names)
    early, late = outcomes.randomSplit([0.5, 0.5], seed=3)
    stranger = spark.createDataFrame([("no such session", 1, 1, 1)], OUTCOME_SCHEMA)
    source, work = str(tmp_path / "outcomes"), (str(tmp_path / "checkpoint"), str(tmp_path / "published"))
    early.unionByName(stranger).repartition(3).write.parquet(source)
    first = stream_forecast_monitor(forecasts, source, *work, files_per_trigger=1).toPandas()
    late.write.mode("append").parquet(source)
    got = stream_forecast_monitor(forecasts, source, *work).toPandas()
    assert len(first) and first["sessions"].sum() < got["sessions"].sum()
    truth = outcomes.toPandas().merge(test.toPandas(), on="ID")
    farmers = set(prior.toPandas()["farmer_name"])
    for h, p in ((7, 0.1), (90, 0.2), (120, 0.25)):
        rows = truth[truth["county"].notna()] if h == 120 else truth
        own = got[got["horizon"] == h]
        everyone = own[own["slice"] == "all"].iloc[0]
        seen = rows[LABELS[h]].sum()
        assert (everyone["sessions"], everyone["observed"]) == (len(rows), seen)
        assert everyone["z"] == pytest.approx((seen - p * len(rows)) / np.sqrt(len(rows) * p * (1 - p)))
        for _, part in own.groupby("slice"):
            assert (part["sessions"].sum(), part["observed"].sum()) == (len(rows), seen)
            assert part["expected"].sum() == pytest.approx(p * len(rows))
        known = own[(own["slice"] == "farmer") & (own["value"] == "known")]["sessions"].sum()
        assert known == rows["farmer_name"].isin(farmers).sum()
        by_trainer = own[own["slice"] == "trainer"].set_index("value")["sessions"].to_dict()
        assert {k: v for k, v in by_trainer.items() if k is not None} == rows["trainer"].value_counts().to_dict()
