"""Probability arithmetic for calibrated scores.

Null propagates through every helper (a ``least(greatest(...))`` clip would turn null into the
lower bound, because ``greatest`` skips nulls).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip bounds: per calibrated model output, and per fold-level out-of-fold value.
MODEL_FLOOR = 1e-15
FOLD_CEILING = 1.0 - 1e-15
# Machine epsilon of float64, the clip used by the log-loss metric.
EPSILON = 2.220446049250313e-16

# Blend weights of the two engines and of the geometric/arithmetic mix.
PRIMARY_WEIGHT = 0.4
SECONDARY_WEIGHT = 0.6
GEOMETRIC_SHARE = 0.7
ARITHMETIC_SHARE = 0.3

# Final dampening onto [0.0005, 0.9995].
DAMPEN_SCALE = 0.999
DAMPEN_SHIFT = 0.0005


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def arithmetic_blend(a: Column, b: Column) -> Column:
    return a * PRIMARY_WEIGHT + b * SECONDARY_WEIGHT


def geometric_blend(a: Column, b: Column) -> Column:
    return F.pow(a, PRIMARY_WEIGHT) * F.pow(b, SECONDARY_WEIGHT)


def hybrid_blend(a: Column, b: Column) -> Column:
    return geometric_blend(a, b) * GEOMETRIC_SHARE + arithmetic_blend(a, b) * ARITHMETIC_SHARE


def dampen(c: Column) -> Column:
    return c * DAMPEN_SCALE + DAMPEN_SHIFT


def running_max_chain(cols: list[Column]) -> list[Column]:
    """Make a sequence non-decreasing: out[0] = c0, out[i] = max(c_i, out[i-1]); null propagates."""
    out = [cols[0]]
    for c in cols[1:]:
        prev = out[-1]
        out.append(F.when(c.isNull() | prev.isNull(), F.lit(None)).otherwise(F.greatest(c, prev)))
    return out
