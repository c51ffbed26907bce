"""Running aggregates and ranks in a global order, without sending a whole group to one task.

A window ordered over a whole group puts that group into one task; when one group holds a third
of the rows, that task is the job. Instead the rows are cut into ordered buckets by boundaries
sampled from the data (the way a range partitioner picks its bounds), the running aggregate is
computed inside each (bucket, group), and what precedes a bucket is added from a small table of
bucket totals. The bucket count is a parameter, so that table stays bounded.

Order keys must be ascending and non-null; negate a numeric key to order it descending. For row
ranks the full key (group and order columns) should be unique, so ties break deterministically.
The bucket boundaries are fixed literals once chosen, so recomputing a lost partition assigns
every row to the same bucket again. Deciding the bucket count takes one count of the input, so
the input is persisted (memory and disk) first and its upstream plan runs only once. A caller that
knows an upper ``bound`` on the input's rows (from table metadata) skips that count when the bound
already fits one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
SAMPLES_PER_BUCKET = 20
# Past this many buckets the buckets grow instead: the sample sent to the driver and the bounds
# each row is compared with stay bounded, and the result stays exact (a window partition spills).
MAX_BUCKETS = 1024
_BUCKET = "_bucket"


def bucket_column(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int,
    bound: int | None = None,
    max_buckets: int = MAX_BUCKETS,
) -> Column | None:
    """Bucket index per row, or None when the input fits one bucket.

    At most ``max_buckets`` buckets are made, so at most ``SAMPLES_PER_BUCKET * max_buckets``
    sampled keys reach the driver whatever the input size.
    """
    if bound is not None and bound <= rows_per_bucket:
        return None
    n = df.count()
    buckets = min(max(1, max_buckets), max(1, math.ceil(n / max(1, rows_per_bucket))))
    if buckets == 1:
        return None
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    sample = [tuple(r) for r in df.select(*keys).sample(False, fraction, seed=17).collect()]
    sample.sort()
    bounds = []
    for j in range(1, buckets):
        b = sample[min(len(sample) - 1, (j * len(sample)) // buckets)]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    if not bounds:
        return None
    types = [f.dataType for f in df.select(*keys).schema.fields]
    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    lits = F.array(
        *[F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(b, types))]) for b in bounds]
    )
    return F.size(F.filter(lits, lambda b: b <= key))


def running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggs: dict[str, tuple[str, Column]],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """Add inclusive running aggregates in ``order_cols`` order within ``group_cols``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``, ``max`` or ``min``.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    if bound is None or bound > rows_per_bucket:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    bucket = bucket_column(df, group_cols + order_cols, rows_per_bucket, bound)
    staged = df.withColumn(_BUCKET, F.lit(0) if bucket is None else bucket)
    inner = (
        Window.partitionBy(_BUCKET, *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fn = {"sum": F.sum, "max": F.max, "min": F.min}
    for name, (kind, expr) in aggs.items():
        staged = staged.withColumn(f"_local_{name}", fn[kind](expr).over(inner))
    if bucket is None:
        out = staged
        for name in aggs:
            out = out.withColumnRenamed(f"_local_{name}", name)
        return out.drop(_BUCKET)

    totals = staged.groupBy(_BUCKET, *group_cols).agg(
        *[fn[kind](expr).alias(f"_total_{name}") for name, (kind, expr) in aggs.items()]
    )
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        _BUCKET,
        *group_cols,
        *[fn[kind](F.col(f"_total_{name}")).over(before).alias(f"_carry_{name}") for name, (kind, _) in aggs.items()],
    )
    out = staged.join(carry, [_BUCKET, *group_cols], "left")
    for name, (kind, _) in aggs.items():
        local, prev = F.col(f"_local_{name}"), F.col(f"_carry_{name}")
        if kind == "sum":
            value = local + F.coalesce(prev, F.lit(0))
        elif kind == "max":
            value = F.greatest(local, prev)
        else:
            value = F.least(local, prev)
        out = out.withColumn(name, value).drop(f"_local_{name}", f"_carry_{name}")
    return out.drop(_BUCKET)


def row_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str = "rank",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bound: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_cols`` order within its group (row_number)."""
    out = running_aggregates(df, group_cols, order_cols, {name: ("sum", F.lit(1))}, rows_per_bucket, bound)
    return out.withColumn(name, F.col(name).cast("long"))
