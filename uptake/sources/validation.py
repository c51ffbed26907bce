"""Validation of raw session tables, with accepted and quarantined rows written apart.

Rules, checked per split (prior, train, test):

* ``duplicate_id``: the ID occurs more than once in its split;
* ``label_null``: some label is null (labelled splits);
* ``label_value``: some label is not 0 or 1;
* ``label_order``: the 7-day label exceeds the 90-day one, or the 90-day the 120-day one;
* ``bad_date``: the trimmed ``training_day`` is not a valid ``YYYY-MM-DD`` date (null included);
* ``test_in_train``: a test ID that also occurs in train.

Row-level rules are flags on each row. For the ID-level rules only IDs are shuffled, and the few rows that
seem to have a repeated or known one; the others stay where they were read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions import session_day
from uptake.operators import membership
from uptake.schema import HORIZONS, LABELS
from uptake.session import stored

_LABELS = [LABELS[h] for h in HORIZONS]


def _row_rules(df: DataFrame) -> list[tuple[str, F.Column]]:
    rules = []
    labelled = all(c in df.columns for c in _LABELS)
    if labelled:
        y7, y90, y120 = (F.col(c) for c in _LABELS)
        rules.append(("label_null", F.greatest(*[F.col(c).isNull() for c in _LABELS])))
        rules.append(
            ("label_value", F.greatest(*[F.coalesce(~F.col(c).isin(0, 1), F.lit(False)) for c in _LABELS]))
        )
        rules.append(("label_order", F.coalesce(y7 > y90, F.lit(False)) | F.coalesce(y90 > y120, F.lit(False))))
    rules.append(("bad_date", session_day(F.col("training_day")).isNull()))
    return rules


def flag_rows(df: DataFrame, split: str, train_ids: DataFrame | None = None) -> DataFrame:
    """``df`` with ``split`` and ``broken``: the array of rules each row breaks."""
    out = membership.told(df, stored(membership.repeated(df, "ID"), "repeated-ids"), "ID", "_repeated")
    rules = _row_rules(df) + [("duplicate_id", F.col("_repeated"))]
    if train_ids is not None:
        out = membership.told(out, train_ids.select("ID").filter("ID IS NOT NULL").distinct(), "ID", "_in_train")
        rules.append(("test_in_train", F.col("_in_train")))
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return out.withColumn("broken", broken).withColumn("split", F.lit(split)).drop("_repeated", "_in_train")


def violations(flagged: DataFrame, rules: str = "broken") -> DataFrame:
    """``split, rule, ID, rows``: rows of that ID in that split breaking the rule."""
    return (
        flagged.select("split", "ID", F.explode(rules).alias("rule"))
        .groupBy("split", "rule", "ID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def validate_sessions(prior: DataFrame, train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Flagged rows per split."""
    return {
        "prior": flag_rows(prior, "prior"),
        "train": flag_rows(train, "train"),
        "test": flag_rows(test, "test", train_ids=train),
    }


def write_quarantine(flagged: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each split once under ``<out_dir>/<split>``, partitioned by ``status``.

    ``status=accepted`` holds the rows that break no rule, ``status=quarantine`` the others; the
    rules a row breaks are in ``rules`` (empty for accepted rows). One pass per split writes both,
    so the flagging plan runs once without caching the table. ``out_dir`` must be a new folder.
    Returns the folder of each split.
    """
    paths = {}
    for split, df in flagged.items():
        path = os.path.join(out_dir, split)
        status = F.when(F.size("broken") == 0, F.lit("accepted")).otherwise(F.lit("quarantine"))
        staged = df.drop("split").withColumn("status", status).withColumnRenamed("broken", "rules")
        staged.write.partitionBy("status").parquet(path)
        paths[split] = path
    return paths


def read_quarantine(flagged: DataFrame, path: str) -> DataFrame:
    """The quarantined rows of one split as written by ``write_quarantine`` (schema from ``flagged``)."""
    schema = flagged.drop("split").withColumnRenamed("broken", "rules").schema.add("status", "string")
    rows = flagged.sparkSession.read.schema(schema).parquet(path)
    return rows.filter(F.col("status") == "quarantine").drop("status")
