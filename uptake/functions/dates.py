"""Session dates.

Dates arrive as text in several shapes (ISO, ``DD/MM/YYYY``, padded, junk). Only a calendar date
written ``YYYY-MM-DD`` after trimming white space counts; everything else is null. The format is
fixed instead of guessed from the first value, so the result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def session_day(c: Column) -> Column:
    """Parse a session date; null unless it is a valid ``YYYY-MM-DD`` calendar date."""
    s = strip_space(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def weekday_or_sentinel(day: Column, missing: int = -1) -> Column:
    """Monday = 0 ... Sunday = 6, ``missing`` for a null date (``dayofweek`` would give Monday = 2)."""
    return F.coalesce(F.weekday(day), F.lit(missing)).cast("int")


def month_text(day: Column) -> Column:
    """Calendar month as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")


def parse_date_columns(df, suffix: str = "date"):
    """Parse every column whose name ends with ``suffix`` (any case) into a date column."""
    out = df
    for name in df.columns:
        if name.lower().endswith(suffix):
            out = out.withColumn(name, session_day(F.col(name)))
    return out
