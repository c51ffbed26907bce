"""Table access: every job reads its inputs through here.

Tables live in one folder as ``<name>.parquet``. The columns are those of the files: declared ones
must be there with their type, and any others come along, so new inputs reach the models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.schema import TABLE_SCHEMAS
from uptake.sources.csv import strip_column_names


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, with white space around column names trimmed.

    A missing declared column, or one of another type, is an error that names it.
    """
    table = strip_column_names(spark.read.parquet(table_path(root, name)))
    found = dict(table.dtypes)
    for field in TABLE_SCHEMAS.get(name, ()):
        expected = field.dataType.simpleString()
        if found.get(field.name) != expected:
            raise ValueError(f"{name}: column {field.name} should be {expected}, found {found.get(field.name, 'none')}")
    return table


def load_sessions(spark: SparkSession, root: str, *splits: str) -> list[DataFrame]:
    """The session tables of ``splits``, by default prior, train and test."""
    return [read_table(spark, root, f"{split}_sessions") for split in splits or ("prior", "train", "test")]


def require_unique_ids(df: DataFrame, split: str, key: str = "ID") -> DataFrame:
    """Fail fast when a split has a null or repeated ``key``; returns ``df`` unchanged.

    One distributed aggregate (partial counts per key, then a global max) decides; nothing but
    two numbers reaches the driver.
    """
    stats = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.max("n").alias("max_copies"),
            F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        )
        .first()
    )
    if stats is not None and stats["nulls"]:
        raise ValueError(f"split {split!r}: {stats['nulls']} rows have a null {key}")
    if stats is not None and stats["max_copies"] is not None and stats["max_copies"] > 1:
        raise ValueError(f"split {split!r}: some {key} occurs {stats['max_copies']} times")
    return df


def cast_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    """Cast label columns to int; a null label stops the job with an error naming the column."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null label in {c}"))).otherwise(F.col(c).cast("int"))
            for c in labels
        }
    )


def table_rows(spark: SparkSession, root: str, *names: str) -> int:
    """Total rows of the named tables; for Parquet the count comes from file metadata."""
    return sum(read_table(spark, root, n).count() for n in names)
