"""Headed CSV export and import that lose nothing.

Writing quotes with ``"`` and escapes a quote by doubling it, and keeps leading and trailing white
space (Spark's writer trims it by default). Reading uses a declared schema (no inference, so
``NA`` or a date-looking text never changes a column's type), the same quoting, and multi-line
records, so commas, quotes, brackets, tabs, repeated spaces, line breaks and non-ASCII text all
survive. Only an empty string may come back null. Optional ``null_tokens`` turn listed texts into
null for sources that spell missing values out (``NA``, ``NULL``, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Texts a spreadsheet-style export uses for a missing value.
COMMON_NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None", "null", "nan", "n/a", "#N/A")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV files under the new folder ``path`` (one file only when asked).

    An existing ``path`` is an error: nothing already there is replaced.
    """
    out = df.coalesce(1) if single_file else df
    out.write.options(**_OPTIONS).csv(path)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read headed CSV under ``path``; with ``schema`` the types are declared, else all text.

    Without a schema, header names are trimmed. ``null_tokens`` apply to text before any cast.
    """
    reader = spark.read.options(**_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    if schema is None or not null_tokens:
        df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
        return strip_column_names(df) if schema is None else df
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = reader.schema(text).csv(path)
    tokens = list(null_tokens)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cleaned = F.when(c.isin(tokens), F.lit(None)).otherwise(c)
        cols.append(cleaned.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV under ``path`` and read it back with ``df``'s own schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
