"""Rows told apart by their keys, while most stay where they were read."""

from __future__ import annotations

from conftest import made_up_sessions, physical_plan

from uptake.operators import membership
from uptake.sources.validation import flag_rows


def test_told_keys(spark):
    rows = spark.range(5000).selectExpr("nullif(id, 7) AS k", "id AS n").unionByName(spark.createDataFrame([(None, 5000), (3, 5001)], "k long, n long"))
    keys = membership.repeated(rows, "k")
    assert {r["k"] for r in keys.collect()} == {None, 3}
    assert membership.marked(rows, keys, "k", "m").filter("m").count() < 20
    told = {r["n"]: r["m"] for r in membership.told(rows, keys, "k", "m").collect()}
    assert len(told) == 5002
    assert {n for n, m in told.items() if m} == {3, 7, 5000, 5001}


def test_values_are_known_without_a_join(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("nullif(id, 7) AS k", "id AS n")
    table = rows.selectExpr("k", "n * n % 3 AS v")
    assert membership.guessed(rows, table, "k", "v", range(3)).filter("v IS NULL").count() < 20
    for bits in (membership.BITS, 1 << 12):  # with few bits, most rows need the exact join
        monkeypatch.setattr(membership, "BITS", bits)
        got = membership.valued(rows, table, "k", "v", range(3)).collect()
        assert sorted((r["n"], r["v"]) for r in got) == [(n, n * n % 3) for n in range(5000)]


def test_valid_sessions_are_not_shuffled(spark):
    assert "hashpartitioning(ID" not in physical_plan(flag_rows(made_up_sessions(spark, 50), "prior"))
