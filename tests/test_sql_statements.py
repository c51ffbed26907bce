"""Every job that has an SQL statement of its result matches it in DuckDB, on the small and the
odd table sets (the odd set has nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest
from conftest import assert_matches_sql

from uptake.plans import courses as C
from uptake.plans import diagnostics as D
from uptake.plans import features as FE
from uptake.plans import history as H
from uptake.plans import scores as S
from uptake.plans import seasons as SE

CASES = [
    (H.entity_history, H.ENTITY_HISTORY_SQL),
    (H.global_adoption_rates, H.GLOBAL_ADOPTION_RATES_SQL),
    (H.target_encoding, H.TARGET_ENCODING_SQL),
    (H.trainer_leaderboard, H.TRAINER_LEADERBOARD_SQL),
    (H.repeat_attendance_lift, H.REPEAT_ATTENDANCE_LIFT_SQL),
    (H.cold_start_fallback, H.COLD_START_FALLBACK_SQL),
    (H.feature_auc_scan, H.FEATURE_AUC_SCAN_SQL),
    (D.horizon_funnel, D.HORIZON_FUNNEL_SQL),
    (D.split_summary, D.SPLIT_SUMMARY_SQL),
    (D.topic_adoption, D.TOPIC_ADOPTION_SQL),
    (D.notable_topics, D.NOTABLE_TOPICS_SQL),
    (D.training_month_density, D.TRAINING_MONTH_DENSITY_SQL),
    (D.leakage_probe, D.LEAKAGE_PROBE_SQL),
    (D.session_calendar, D.SESSION_CALENDAR_SQL),
    (D.session_topics, D.SESSION_TOPICS_SQL),
    (D.monthly_adoption, D.MONTHLY_ADOPTION_SQL),
    (D.weekday_adoption, D.WEEKDAY_ADOPTION_SQL),
    (D.label_check, D.LABEL_CHECK_SQL),
    (D.history_window_overlap, D.HISTORY_WINDOW_OVERLAP_SQL),
    (D.cold_start_entities, D.COLD_START_ENTITIES_SQL),
    (D.entity_overlap, D.ENTITY_OVERLAP_SQL),
    (D.category_shift, D.CATEGORY_SHIFT_SQL),
    (D.topic_shift, D.TOPIC_SHIFT_SQL),
    (D.topic_terms, D.TOPIC_TERMS_SQL),
    (D.prior_duplicate_audit, D.PRIOR_DUPLICATE_AUDIT_SQL),
    (FE.tfidf_vocabulary, FE.TFIDF_VOCABULARY_SQL),
    (FE.category_modes, FE.CATEGORY_MODES_SQL),
    (FE.one_hot_categories, FE.ONE_HOT_CATEGORIES_SQL),
    (FE.label_codes, FE.LABEL_CODES_SQL),
    (FE.class_weights, FE.CLASS_WEIGHTS_SQL),
    (S.engine_roc_auc, S.ENGINE_ROC_AUC_SQL),
    (S.engine_log_loss, S.ENGINE_LOG_LOSS_SQL),
    (S.engine_average_precision, S.ENGINE_AVERAGE_PRECISION_SQL),
    (S.engine_recall_at_k, S.ENGINE_RECALL_AT_K_SQL),
    (S.model_score_duplicates, S.MODEL_SCORE_DUPLICATES_SQL),
    (SE.point_in_time_history, SE.POINT_IN_TIME_HISTORY_SQL),
    (SE.group_name_resolution, SE.GROUP_NAME_RESOLUTION_SQL),
    (C.next_course_plan, C.NEXT_COURSE_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    if not os.path.exists(os.path.join(odd, "model_scores.parquet")) and job.__module__.endswith("scores"):
        pytest.skip("no model scores in this table set")
    assert_matches_sql(job(spark, odd), sql, odd)


def test_survives_repartitioning(spark, sf001, tmp_path):
    """A result does not depend on how the input is partitioned."""
    for name in ("prior_sessions", "train_sessions", "test_sessions"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(7).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_matches_sql(H.target_encoding(spark, str(tmp_path)), H.TARGET_ENCODING_SQL, sf001)
    assert_matches_sql(D.topic_adoption(spark, str(tmp_path)), D.TOPIC_ADOPTION_SQL, sf001)


def test_model_score_duplicates_built_rows(spark, tmp_path):
    """Repeated score keys: exact copies, copies with a changed score, null scores and null keys."""
    from uptake.schema import MODEL_SCORE_SCHEMA

    rows = [
        ("a", 7, 0, 42, "val", 0.1, 0.2),
        ("a", 7, 0, 42, "val", 0.1, 0.2),
        ("a", 7, 0, 42, "test", 0.1, 0.2),
        ("b", 7, 0, 42, "val", 0.3, 0.4),
        ("b", 7, 0, 42, "val", 0.3, 0.5),
        ("b", 7, 0, 42, "val", 0.3, 0.5),
        ("c", 90, 1, 42, "val", None, 0.4),
        ("c", 90, 1, 42, "val", None, 0.4),
        ("d", 120, 2, 2024, "test", 0.9, 0.8),
        (None, 120, 2, 2024, "test", 0.9, 0.8),
        (None, 120, 2, 2024, "test", 0.7, 0.8),
    ]
    spark.createDataFrame(rows, MODEL_SCORE_SCHEMA).write.parquet(str(tmp_path / "model_scores.parquet"))
    out = S.model_score_duplicates(spark, str(tmp_path))
    got = {(r["ID"], r["role"]): (r["copies"], r["versions"], r["scores_differ"]) for r in out.collect()}
    assert got == {
        ("a", "val"): (2, 1, False),
        ("b", "val"): (3, 2, True),
        ("c", "val"): (2, 1, False),
        (None, "test"): (2, 2, True),
    }
    assert_matches_sql(out, S.MODEL_SCORE_DUPLICATES_SQL, str(tmp_path))
