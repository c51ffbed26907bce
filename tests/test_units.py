"""Hand-sized cases for the scalar helpers, TF-IDF, encoders, metrics, calibration and blending."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.functions import (
    arithmetic_blend,
    dampen,
    geometric_blend,
    hybrid_blend,
)
from uptake.functions.probability import running_max_chain
from uptake.operators.calibration import apply_isotonic, fit_isotonic
from uptake.operators.history import target_encode
from uptake.operators.metrics import average_precision, log_loss, recall_at_k, roc_auc
from uptake.operators.ordering import bucket_column, row_rank, running_aggregates
from uptake.plans.diagnostics import month_density
from uptake.schema import LABELS, SESSION_SCHEMA
from uptake.session import stored


def _sessions(spark, rows):
    """Session rows from dicts; unspecified columns are null."""
    names = [f.name for f in SESSION_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SESSION_SCHEMA)


def test_target_encoding_fallbacks(spark):
    prior = _sessions(
        spark,
        [
            {"ID": "1", "farmer_name": "a", LABELS[7]: 1},
            {"ID": "2", "farmer_name": "a", LABELS[7]: 0},
            {"ID": "3", "farmer_name": "b", LABELS[7]: 0},
            {"ID": "4", "farmer_name": None, LABELS[7]: 1},
            {"ID": "5", "farmer_name": "c", LABELS[7]: None},
        ],
    )
    sessions = spark.createDataFrame(
        [("s1", "a"), ("s2", "b"), ("s3", "c"), ("s4", "z"), ("s5", None)], "ID string, farmer_name string"
    )
    out = target_encode(sessions, prior, entities=(("farmer", "farmer_name"),))
    got = {r["ID"]: (r["farmer_prior_count"], r["farmer_07_rate"]) for r in out.collect()}
    assert got == {"s1": (2, 0.5), "s2": (1, 0.0), "s3": (1, 0.5), "s4": (0, 0.5), "s5": (0, 0.5)}


def test_metrics_fixture(spark):
    df = spark.createDataFrame(
        [("1", 0.9, 1), ("2", 0.8, 0), ("3", 0.8, 1), ("4", 0.4, 0), ("5", 0.3, 1), ("6", 0.1, 0)],
        "ID string, s double, y int",
    ).withColumn("g", F.lit(0))
    assert roc_auc(df, ["g"], "s", "y").first()["auc"] == pytest.approx(0.722222, abs=1e-6)
    assert average_precision(df, ["g"], "s", "y").first()["average_precision"] == pytest.approx(0.755556, abs=1e-6)
    assert log_loss(df, ["g"], "s", "y").first()["log_loss"] == pytest.approx(0.626350, abs=1e-6)
    assert roc_auc(df, ["g"], "s", "y", with_log_loss=True).first()["log_loss"] == pytest.approx(0.626350, abs=1e-6)
    rec = {r["fraction"]: r["recall"] for r in recall_at_k(df, ["g"], "s", "y", "ID", (0.2, 0.5)).collect()}
    assert rec[0.2] == pytest.approx(1 / 3) and rec[0.5] == pytest.approx(2 / 3)
    one_class = df.filter(F.col("y") == 1)
    assert roc_auc(one_class, ["g"], "s", "y").first()["auc"] is None


def _brute_auc(s, y):
    pos = [a for a, b in zip(s, y) if b == 1]
    neg = [a for a, b in zip(s, y) if b == 0]
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


def test_bucketed_order_matches_single_task(spark):
    """The bucketed running aggregate equals a single ordered pass (including hot ties)."""
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([0.0, 0.5, rnd.random()])), rnd.randrange(2), f"id{i}") for i in range(600) for g in [i % 3]]
    df = spark.createDataFrame(rows, "g int, s double, y int, ID string")
    small = roc_auc(df, ["g"], "s", "y", rows_per_bucket=50).orderBy("g").collect()
    for r in small:
        sub = [(s, y) for g, s, y, _ in rows if g == r["g"]]
        assert r["auc"] == pytest.approx(_brute_auc([a for a, _ in sub], [b for _, b in sub]), abs=1e-12)
    big = roc_auc(df, ["g"], "s", "y").orderBy("g").collect()
    assert [r["auc"] for r in small] == pytest.approx([r["auc"] for r in big], abs=1e-12)
    both = roc_auc(df, ["g"], "s", "y", rows_per_bucket=50, with_log_loss=True).orderBy("g").collect()
    plain = log_loss(df, ["g"], "s", "y").orderBy("g").collect()
    assert [r["auc"] for r in both] == pytest.approx([r["auc"] for r in big], abs=1e-12)
    assert [r["log_loss"] for r in both] == pytest.approx([r["log_loss"] for r in plain], rel=1e-12)
    ranked = row_rank(df.withColumn("neg", -F.col("s")), ["g"], ["neg", "ID"], "rk", rows_per_bucket=40)
    expect = {}
    for g in range(3):
        sub = sorted([(-s, i) for gg, s, _, i in rows if gg == g])
        expect.update({(g, i): k + 1 for k, (_, i) in enumerate(sub)})
    assert {(r["g"], r["ID"]): r["rk"] for r in ranked.collect()} == expect
    capped = bucket_column(df, ["g", "ID"], rows_per_bucket=10, max_buckets=3)
    cut = sorted((r["g"], r["ID"], r["b"]) for r in df.select("g", "ID", capped.alias("b")).collect())
    assert {b for _, _, b in cut} <= {0, 1, 2}
    assert [b for _, _, b in cut] == sorted(b for _, _, b in cut)
    runs = running_aggregates(df, ["g"], ["ID"], {"m": ("max", F.col("s"))}, rows_per_bucket=40).collect()
    for r in runs:
        assert r["m"] == max(s for g, s, _, i in rows if g == r["g"] and i <= r["ID"])


def _iso_brute(x, y):
    ux = sorted(set(x))
    sy = [sum(b for a, b in zip(x, y) if a == u) for u in ux]
    n = [sum(1 for a in x if a == u) for u in ux]
    k = len(ux)
    fit = [max(min(sum(sy[j : kk + 1]) / sum(n[j : kk + 1]) for kk in range(i, k)) for j in range(i + 1)) for i in range(k)]
    return ux, fit


def test_isotonic_fixture_and_brute_force(spark):
    pts = spark.createDataFrame(
        [(0, 0.1, 0), (0, 0.2, 1), (0, 0.2, 0), (0, 0.3, 0), (0, 0.4, 1), (0, 0.5, 1)], "g int, s double, y int"
    )
    blocks = fit_isotonic(pts, ["g"], "s", "y")
    q = spark.createDataFrame([(0, v) for v in (0.0, 0.15, 0.25, 0.35, 0.9)], "g int, s double")
    got = [r["c"] for r in apply_isotonic(q, blocks, ["g"], "s", "c").orderBy("s").collect()]
    assert got == pytest.approx([0, 1 / 6, 1 / 3, 2 / 3, 1], abs=1e-12)
    rnd = random.Random(7)
    rows = [(g, round(rnd.random(), 2), int(rnd.random() < 0.2 + 0.5 * g)) for g in (0, 1) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    for rpb in (10**9, 40):
        blocks = fit_isotonic(df, ["g"], "s", "y", rows_per_bucket=rpb)
        queries = spark.createDataFrame([(g, rnd.random()) for g in (0, 1) for _ in range(50)], "g int, s double")
        out = apply_isotonic(queries, blocks, ["g"], "s", "c", rows_per_bucket=rpb).collect()
        for g in (0, 1):
            ux, fit = _iso_brute([s for gg, s, _ in rows if gg == g], [y for gg, _, y in rows if gg == g])
            for r in out:
                if r["g"] == g:
                    assert r["c"] == pytest.approx(float(np.interp(r["s"], ux, fit)), abs=1e-12)


def test_blends_and_post_processing(spark):
    df = spark.createDataFrame([(0.2, 0.1), (1e-15, 0.5)], "a double, b double")
    rows = df.select(
        arithmetic_blend(F.col("a"), F.col("b")), geometric_blend(F.col("a"), F.col("b")), hybrid_blend(F.col("a"), F.col("b"))
    ).collect()
    assert list(rows[0]) == pytest.approx([0.14, 0.131951, 0.134366], abs=1e-6)
    assert list(rows[1]) == pytest.approx([0.3, 6.597540e-07, 0.090000], abs=1e-6)
    for r in rows:
        assert r[1] <= r[2] <= r[0]
    p = spark.createDataFrame([(0.3, 0.2, 0.25), (0.0, 0.5, 1.0), (0.1, None, 0.2)], "a double, b double, c double")
    chain = running_max_chain([F.col("a"), F.col("b"), F.col("c")])
    got = p.select(*[dampen(c) for c in chain]).collect()
    assert list(got[0]) == pytest.approx([0.3002, 0.3002, 0.3002])
    assert list(got[1]) == pytest.approx([0.0005, 0.5, 0.9995])
    assert got[2][1] is None and got[2][2] is None


def test_density_and_overlap(spark):
    months = spark.createDataFrame([("train", m) for m in (1, 1, 2, 6)], "split string, month int")
    d = {r["month"]: r["density"] for r in month_density(months).collect()}
    assert d[2] == pytest.approx(0.118064, abs=1e-6)
    one = spark.createDataFrame([("test", 3), ("test", 3)], "split string, month int")
    assert month_density(one).count() == 0
    h = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    t = spark.createDataFrame([("b",), ("c",), (None,)], "k string")
    assert (h.subtract(t).count(), h.intersect(t).count(), t.subtract(h).count()) == (1, 2, 1)
