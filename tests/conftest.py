"""Shared test fixtures: one local Spark session, the test-data folder, and a SQL comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.schema import LABELS, SESSION_SCHEMA

TABLES = (
    "prior_sessions",
    "train_sessions",
    "test_sessions",
    "test_outcomes",
    "submission_template",
    "model_scores",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("uptake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="uptake-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if pd.isna(v) if not isinstance(v, (list, tuple)) else False:
        return None
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((2, v))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-7) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        assert _close(ra, re, tol), f"row {i}: {ra} != {re}"


def assert_matches_sql(df, sql: str, root: str, tol: float = 1e-7) -> None:
    assert_frames_match(df.toPandas(), run_sql(sql, root), tol)


def newton_solution(x, y):
    """Coefficients and intercept of the class-balanced logistic fit with penalty 0.5 * |beta|^2."""
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (w * p * (1 - p))[:, None]) + ridge, x.T @ (w * (p - y)) + ridge @ beta)
    return beta


def made_up_sessions(spark: SparkSession, n: int) -> DataFrame:
    """``n`` made-up sessions: every seventh led to adoption, and other columns repeat a few values."""
    texts = {f.name: F.concat(F.lit(f.name), F.col("id") % (3 + i)) for i, f in enumerate(SESSION_SCHEMA)}
    texts |= {"ID": F.concat(F.lit("s"), "id"), "group_name": F.concat(F.lit("g"), F.floor(F.col("id") / 2)), "training_day": F.lit("2024-05-06")}
    texts |= {"topics_list": F.when(F.col("id") % 2 == 0, "['Soil', 'Seeds']").otherwise("Seeds, Water"), "belong_to_cooperative": F.col("id") % 2, "has_second_training": F.lit(0)}
    texts |= dict.fromkeys(LABELS.values(), (F.col("id") % 7 == 0).cast("int"))
    return spark.range(n).select(*[texts[f.name].cast(f.dataType).alias(f.name) for f in SESSION_SCHEMA])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
