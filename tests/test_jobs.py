"""Laws and brute-force checks of jobs that have no single SQL statement."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import assert_frames_match, assert_matches_sql
from pyspark.sql import functions as F

from uptake.operators import upsert
from uptake.plans import diagnostics as D
from uptake.plans import features as FE
from uptake.plans import history as H
from uptake.plans import maintenance as M
from uptake.plans import scores as S
from uptake.schema import SESSION_SCHEMA
from uptake.sources import load_sessions, read_table
from uptake.sources.csv import csv_roundtrip, read_csv, write_csv
from uptake.streaming import stream_entity_history


def _history_counts(spark, root):
    return H.entity_history(spark, root).toPandas()


def test_session_validation_matches_sql(spark, sf001, odd, tmp_path):
    for root in (sf001, odd):
        out = str(tmp_path / os.path.basename(root))
        assert_matches_sql(M.session_validation(spark, root, out), M.SESSION_VALIDATION_SQL, root)
        written = spark.read.parquet(os.path.join(out, "train"))
        by_status = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert set(by_status) <= {"accepted", "quarantine"}
        assert sum(by_status.values()) == spark.read.parquet(os.path.join(root, "train_sessions.parquet")).count()
        assert written.filter((F.col("status") == "accepted") != (F.size("rules") == 0)).count() == 0


def test_csv_roundtrip_keeps_every_value(spark, sf001, tmp_path):
    train = spark.read.schema(SESSION_SCHEMA).parquet(os.path.join(sf001, "train_sessions.parquet"))
    back = M.session_csv_roundtrip(spark, sf001, str(tmp_path / "rt"))
    assert back.schema == train.schema
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in train.dtypes]
    assert back.select(*norm).exceptAll(train.select(*norm)).count() == 0
    assert train.select(*norm).exceptAll(back.select(*norm)).count() == 0
    # Made-up awkward values: quotes, commas, brackets, tabs, padding, line breaks, non-ASCII, junk words.
    odd = spark.createDataFrame(
        [("a", '["x", \'y\'], z', " padded  ", "tab\there", "line\nbreak", "Éleveurs ñ", "TBD")],
        "k string, a string, b string, c string, d string, e string, f string",
    )
    again = csv_roundtrip(odd, str(tmp_path / "odd"))
    assert again.collect() == odd.collect()
    write_csv(odd, str(tmp_path / "tok"), single_file=True)
    nulls = read_csv(spark, str(tmp_path / "tok"), odd.schema, null_tokens=("TBD",)).first()
    assert nulls["f"] is None and nulls["a"] == '["x", \'y\'], z'


def test_upsert_equals_full_history_and_is_idempotent(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    full = H.entity_history(spark, sf001)
    got = M.history_upsert(spark, sf001, store)
    cols = ["entity", "key", "sessions", "rate_07", "rate_90", "rate_120"]
    assert_frames_match(got.select(*cols).toPandas(), full.select(*cols).toPandas())
    versions = len(upsert._ledger(spark, store))
    again = M.history_upsert(spark, sf001, store)
    assert len(upsert._ledger(spark, store)) == versions
    assert_frames_match(again.select(*cols).toPandas(), full.select(*cols).toPandas())
    # A stop after the first batch resumes at the second.
    prior = spark.read.schema(SESSION_SCHEMA).parquet(os.path.join(sf001, "prior_sessions.parquet"))
    batches = M.yearly_batches(prior)
    part = str(tmp_path / "part")
    upsert.upsert_batches(spark, batches[:1], part)
    resumed = upsert.upsert_batches(spark, batches, part)
    assert_frames_match(resumed.select(*cols).toPandas(), full.select(*cols).toPandas())


def test_streaming_history_equals_batch_history(spark, sf001, tmp_path):
    prior = spark.read.schema(SESSION_SCHEMA).parquet(os.path.join(sf001, "prior_sessions.parquet"))
    src = str(tmp_path / "arrivals")
    # Rows arrive in several files, in a shuffled order.
    prior.orderBy(F.rand(5)).repartition(5).write.parquet(src)
    got = stream_entity_history(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "pub"), files_per_trigger=2)
    full = H.entity_history(spark, sf001)
    assert_frames_match(got.toPandas(), full.toPandas())
    # A restart on the same checkpoint neither loses nor double-counts rows.
    again = stream_entity_history(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "pub"))
    assert_frames_match(again.toPandas(), full.toPandas())


def test_fold_laws(spark, sf001):
    folds = FE.stratified_group_folds(spark, sf001)
    train = spark.read.parquet(os.path.join(sf001, "train_sessions.parquet"))
    rows = FE.horizon_rows(train).join(folds, ["ID", "horizon"])
    assert rows.count() == folds.count() == FE.horizon_rows(train).count()
    spans = rows.groupBy("horizon", "farmer_name").agg(F.countDistinct("fold").alias("n"))
    assert spans.filter(F.col("n") > 1).count() == 0
    per_fold = rows.groupBy("horizon", "fold").agg(F.sum("y").alias("p")).toPandas()
    per_farmer = rows.groupBy("horizon", "farmer_name").agg(F.sum("y").alias("p")).toPandas()
    for h, g in per_fold.groupby("horizon"):
        assert len(g) == 15
        assert g.p.max() - g.p.min() <= per_farmer[per_farmer.horizon == h].p.max()


def test_score_laws(spark, sf001):
    sheet = S.submission_from_scores(spark, sf001).toPandas()
    template = spark.read.parquet(os.path.join(sf001, "submission_template.parquet")).count()
    assert len(sheet) == template and sheet.ID.is_unique
    v = sheet.dropna()
    assert ((v.iloc[:, 1:] >= 0.0005 - 1e-12) & (v.iloc[:, 1:] <= 0.9995 + 1e-12)).all().all()
    assert (v.Target_07_AUC <= v.Target_90_AUC).all() and (v.Target_90_AUC <= v.Target_120_AUC).all()
    assert (v.Target_07_AUC == v.Target_07_LogLoss).all()
    planned = S.final_answer_sheet(spark, sf001).toPandas()
    pd.testing.assert_frame_equal(
        sheet.sort_values("ID").reset_index(drop=True), planned.sort_values("ID").reset_index(drop=True), rtol=0, atol=0
    )
    b = S.blend_scores(spark, sf001).toPandas().dropna()
    assert (b.geometric <= b.hybrid + 1e-15).all() and (b.hybrid <= b.arithmetic + 1e-15).all()
    oof = S.out_of_fold_scores(spark, sf001).toPandas()
    assert not oof.duplicated(["ID", "horizon"]).any()
    assert ((oof.p > 0) & (oof.p < 1)).all()
    cal = S.isotonic_calibration(spark, sf001).toPandas()
    assert cal.cal_primary.dropna().between(1e-15, 1).all()
    assert cal.cal_secondary.dropna().between(1e-15, 1).all()


def test_calibration_is_monotone_per_group(spark, sf001):
    scores = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    train = spark.read.parquet(os.path.join(sf001, "train_sessions.parquet"))
    cal = S.calibrate(scores, train).toPandas()
    for _, g in cal.dropna(subset=["cal_primary"]).groupby(["horizon", "fold", "seed"]):
        g = g.sort_values("primary_score")
        assert (g.cal_primary.diff().dropna() >= -1e-15).all()


def test_train_labels_do_not_change_features(spark, sf001, tmp_path):
    train = spark.read.schema(SESSION_SCHEMA).parquet(os.path.join(sf001, "train_sessions.parquet"))
    for name in ("prior_sessions", "test_sessions"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    flipped = train.withColumn("adopted_within_07_days", 1 - F.col("adopted_within_07_days"))
    flipped.write.parquet(str(tmp_path / "train_sessions.parquet"))
    a = H.target_encoding(spark, sf001).toPandas()
    b = H.target_encoding(spark, str(tmp_path)).toPandas()
    assert_frames_match(a, b)


def test_plans_have_no_python_udf(spark, sf001):
    for job in (H.target_encoding, FE.tfidf_features, S.engine_roc_auc, FE.stratified_group_folds):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["trainer_reach_approx", "score_deciles"])
def test_approximate_jobs_within_bounds(spark, sf001, name):
    import duckdb

    if name == "trainer_reach_approx":
        from uptake.plans.diagnostics import trainer_reach_approx

        got = trainer_reach_approx(spark, sf001).toPandas().set_index("trainer")
        exact = duckdb.sql(
            f"SELECT trainer, count(DISTINCT farmer_name) AS f, count(*) AS s FROM "
            f"'{sf001}/prior_sessions.parquet' WHERE trainer IS NOT NULL GROUP BY trainer"
        ).df().set_index("trainer")
        assert len(got) == len(exact)
        j = got.join(exact)
        assert (j.sessions == j.s).all()
        assert ((j.farmers - j.f).abs() <= 0.1 * j.f).all()
    else:
        got = S.score_deciles(spark, sf001).toPandas()
        ms = duckdb.sql(f"SELECT * FROM '{sf001}/model_scores.parquet'").df()
        for (h, role, eng), g in got.groupby(["horizon", "role", "engine"]):
            vals = sorted(ms[(ms.horizon == h) & (ms.role == role)][f"{eng}_score"])
            n = len(vals)
            g = g.sort_values("decile")
            assert g.value.is_monotonic_increasing
            for j, v in zip(g.decile, g.value):
                target = -(-j * n // 10)
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_feature_table_shape_and_rules(spark, sf0001):
    from uptake.plans.features import feature_table, leakage_decision

    table = feature_table(spark, sf0001)
    side = ["is_train", "ID", "farmer_name", "adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days"]
    feats = [c for c in table.columns if c not in side]
    assert len(feats) == 71
    assert all(leakage_decision(c)[0] for c in feats)
    assert "training_day_of_week" in feats and "has_second_training" not in feats
    pdf = table.toPandas()
    assert pdf[feats].notna().all().all()
    t = pdf[[f"tfidf_{i}" for i in range(50)]].to_numpy()
    norms = (t**2).sum(axis=1)
    assert ((abs(norms - 1) < 1e-9) | (norms == 0)).all()
    n = spark.read.parquet(os.path.join(sf0001, "train_sessions.parquet")).count()
    m = spark.read.parquet(os.path.join(sf0001, "test_sessions.parquet")).count()
    assert len(pdf) == n + m and not pdf.duplicated(["is_train", "ID"]).any()


def test_seed_and_fold_means_ignore_row_order(spark):
    values = {42: 0.1, 888: 0.2, 2024: 0.3}  # these add up differently in other orders
    rows = [(f"ID_{i}", 7, fold, "test", seed, values[seed]) for i in range(40) for fold in range(3) for seed in values]
    blend = "ID string, horizon int, fold int, role string, seed int, hybrid double"
    expected = (0.1 + 0.2 + 0.3) / 3
    for shuffled in (rows, rows[::-1], sorted(rows, key=lambda r: hash((r[0], r[4])))):
        out = S.test_means(spark.createDataFrame(shuffled, blend).repartition(5)).toPandas()
        assert out.p.nunique() == 1 and out.p[0] == (expected + expected + expected) / 3


@pytest.fixture
def wider(sf0001, tmp_path):
    """The session tables with two more train columns, made up for the test, and no history table."""
    train = pq.read_table(os.path.join(sf0001, "train_sessions.parquet"))
    train = train.append_column("crop", pa.array([("maize", "beans", None)[i % 3] for i in range(len(train))], pa.string()))
    pq.write_table(train.append_column("visits", pa.array(range(len(train)), pa.int64())), tmp_path / "train_sessions.parquet")
    pq.write_table(pq.read_table(os.path.join(sf0001, "test_sessions.parquet")), tmp_path / "test_sessions.parquet")
    return str(tmp_path)


def test_undeclared_columns_become_features(spark, sf0001, wider):
    roles = {r["column"]: r for r in D.column_roles(spark, wider).collect()}
    assert roles["crop"]["categorical"] and roles["crop"]["kept"]
    assert not roles["visits"]["categorical"] and roles["visits"]["kept"]
    assert roles["registration_date"]["reason"] == "date_like" and roles["ID"]["reason"] == "explicit"
    assert len(roles) == 18 + 2 + 1 + 10 + 2 + 50
    train, test = load_sessions(spark, wider, "train", "test")
    table, features = FE.build_features(read_table(spark, sf0001, "prior_sessions"), train, test)
    assert {"crop", "visits"} <= set(features)
    rows = table.toPandas().set_index(["is_train", "ID"])
    assert len(rows) == train.count() + test.count()
    both = pd.concat([train.toPandas().assign(is_train=1), test.toPandas().assign(is_train=0)]).set_index(["is_train", "ID"])
    for column in ("crop", "trainer", "group_name", "gender", "ward"):
        texts = both[column].astype(object).where(both[column].notna(), "nan")
        code = {text: i for i, text in enumerate(sorted(set(texts)))}
        assert (rows[column].reindex(both.index) == texts.map(code)).all(), column
    assert (rows["visits"].reindex(both.index) == both["visits"].fillna(-999)).all()


def test_missing_and_mistyped_columns_are_errors(spark, wider):
    path = os.path.join(wider, "test_sessions.parquet")
    test = pq.read_table(path)
    pq.write_table(test.rename_columns(["village" if c == "ward" else c for c in test.column_names]), path)
    with pytest.raises(ValueError, match="test_sessions: column ward"):
        D.column_roles(spark, wider)
    pq.write_table(test.set_column(test.column_names.index("ward"), "ward", pa.array([1] * len(test))), path)
    with pytest.raises(ValueError, match="ward should be string, found bigint"):
        D.column_roles(spark, wider)
