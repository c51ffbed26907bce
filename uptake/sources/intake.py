"""Intake of raw CSV exports into one typed session store.

Each split's export is a folder or file of headed CSV. Headers are trimmed, a missing declared column
stops the load, and unknown ones are kept as text. Empty text is null; other text stays as it is.

Every row gets a verdict while it is still text, so that what can't be typed is kept for review:

* ``bad_value``: a label that isn't 0 or 1, or text in another whole-number column;
* ``missing_id``: no ID;
* ``superseded``: another version of the same record knows more labels;
* ``conflict``: several versions of the record know equally many.

Rows that are equal in all columns count once. Accepted rows go to a typed table, the others with
their reason to a quarantine table. Nothing depends on the order of rows or files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators import membership
from uptake.schema import HORIZONS, LABELS
from uptake.session import stored
from uptake.sources.csv import read_csv

_LABELS = [LABELS[h] for h in HORIZONS]


def read_export(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """An export as text columns, with empty text as null; fails if a declared column is missing."""
    raw = read_csv(spark, path)
    missing = [f.name for f in declared if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def judge(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """The distinct ``rows`` with ``reason``: null for those to accept, see the module's list.

    Only rows that share their ID with others are compared, so the rest aren't shuffled.
    """
    numbers = [f.name for f in declared if isinstance(f.dataType, T.IntegerType)]
    labels = [c for c in numbers if c in _LABELS]

    def wrong(name: str) -> F.Column:
        value = F.col(name).try_cast("int")
        right = value.isin(0, 1) if name in labels else value.isNotNull()
        return F.col(name).isNotNull() & ~F.coalesce(right, F.lit(False))

    bad = reduce(lambda a, b: a | b, [wrong(c) for c in numbers], F.lit(False))
    reason = F.when(F.col("ID").isNull(), "missing_id").when(bad, "bad_value")
    known = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in labels], F.lit(0))
    shared = stored(membership.repeated(rows, "ID"), "intake-repeated")
    marked = membership.marked(rows, shared, "ID", "_shared")
    alone = marked.filter("NOT _shared").drop("_shared").withColumn("reason", reason)
    judged = marked.filter("_shared").drop("_shared").distinct().withColumns({"reason": reason, "_known": known})
    # Versions of a record are counted by what they know, so that none has to be gathered with the others.
    versions = judged.filter("reason IS NULL").groupBy("ID", "_known").agg(F.count(F.lit(1)).alias("_same"))
    best = versions.groupBy(F.col("ID").alias("_id")).agg(F.max(F.struct("_known", "_same")).alias("_best"))
    late = F.when(F.col("_best._same") > 1, "conflict").when(F.col("_known") < F.col("_best._known"), "superseded")
    judged = judged.join(best, F.col("ID") == F.col("_id"), "left").withColumn("reason", F.coalesce("reason", late))
    return alone.unionByName(stored(judged.select(*rows.columns, "reason"), "intake-versions"))


def load_exports(
    spark: SparkSession, exports: Mapping[str, tuple[str, T.StructType]], out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load each split's export, a path with its declared columns, into new tables below ``out_dir``.

    Returns the accepted rows, one per ``split`` and ``ID``, and the quarantined ones as text with their
    ``reason``. Columns that a split lacks are null.
    """
    judged = [
        judge(read_export(spark, path, declared), declared).withColumn("split", F.lit(split))
        for split, (path, declared) in exports.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), judged)
    types = {f.name: f.dataType for _, declared in exports.values() for f in declared}
    names = ["split", *types, *[c for c in rows.columns if c not in types and c not in ("split", "reason")]]
    accepted, quarantine = os.path.join(out_dir, "sessions"), os.path.join(out_dir, "quarantine")
    typed = rows.filter("reason IS NULL").select(*[F.col(f"`{c}`").cast(types.get(c, T.StringType())).alias(c) for c in names])
    typed.write.parquet(accepted)
    refused = rows.filter("reason IS NOT NULL").select("reason", *[F.col(f"`{c}`") for c in names])
    refused.write.parquet(quarantine)
    return spark.read.schema(typed.schema).parquet(accepted), spark.read.schema(refused.schema).parquet(quarantine)
