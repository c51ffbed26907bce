"""Raw exports, history as of a day and group spellings, on small rows made up for each case."""

from __future__ import annotations

import datetime

import pytest
from conftest import made_up_sessions, physical_plan
from pyspark.sql import types as T
from uptake.schema import SESSION_SCHEMA
from uptake.sources.intake import judge, load_exports

DECLARED = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("trainer", T.StringType()),
        T.StructField("has_second_training", T.IntegerType()),
        T.StructField("adopted_within_07_days", T.IntegerType()),
        T.StructField("adopted_within_90_days", T.IntegerType()),
    ]
)
HEADER = " ID ,trainer  ,has_second_training, adopted_within_07_days,adopted_within_90_days,note"
ROWS = [
    'a, "x" ,1,0,,kept twice',
    'a, "x" ,1,0,,kept twice',
    "b,,0,0,,early version",
    "b,,0,0,1,late version",
    "c,t,0,1,1,one of two",
    "c,u,0,1,1,one of two",
    "d,t,0,yes,1,a word for a label",
    "e,t,0,2,1,no label has this value",
    "f,t,often,1,1,no number",
    ",t,0,1,1,nobody",
    'g,"two\nlines, one record",,,,""',
]


@pytest.mark.parametrize("turned", [False, True])
def test_intake(spark, tmp_path, turned):
    folder = tmp_path / "export"
    folder.mkdir()
    rows = ROWS[::-1] if turned else ROWS
    for i in range(2):
        (folder / f"{1 - i if turned else i}.csv").write_text("\n".join([HEADER, *rows[i::2]]) + "\n")
    accepted, refused = load_exports(spark, {"train": (str(folder), DECLARED)}, str(tmp_path / "store"))
    assert {tuple(r) for r in accepted.collect()} == {
        ("train", "a", ' "x" ', 1, 0, None, "kept twice"),
        ("train", "b", None, 0, 0, 1, "late version"),
        ("train", "g", "two\nlines, one record", None, None, None, None),
    }
    assert sorted((r["ID"] or "", r["reason"]) for r in refused.collect()) == [
        ("", "missing_id"),
        ("b", "superseded"),
        ("c", "conflict"),
        ("c", "conflict"),
        ("d", "bad_value"),
        ("e", "bad_value"),
        ("f", "bad_value"),
    ]


def test_intake_without_a_declared_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("ID,trainer\na,t\n")
    with pytest.raises(ValueError, match="has_second_training"):
        load_exports(spark, {"train": (str(tmp_path / "export.csv"), DECLARED)}, str(tmp_path / "store"))


def _session(name, day, farmer, labels=(None, None, None)):
    return (name, datetime.date.fromisoformat(day) if day else None, farmer, "t", None, *labels)


SESSION = (
    "ID string, day date, farmer_name string, trainer string, group_name string,"
    " adopted_within_07_days int, adopted_within_90_days int, adopted_within_120_days int"
)


def test_records_with_their_own_id_are_not_shuffled(spark):
    rows = made_up_sessions(spark, 50)
    texts = rows.select(*[rows[c].cast("string") for c in rows.columns])
    assert "hashpartitioning(ID" not in physical_plan(judge(texts, SESSION_SCHEMA))
