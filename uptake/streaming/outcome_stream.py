"""Expected against observed adopters, kept current while a season's outcomes arrive as a stream.

Each outcome is joined to its session's forecast, a fixed table, and adds to a few sums per horizon and slice
of the season. The state grows with the number of slices, not with the outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.schema import HORIZONS, LABELS, OUTCOME_SCHEMA, TAGS
from uptake.streaming.snapshots import parquet_stream, publish_available


def _deviation(sums: DataFrame) -> DataFrame:
    """How many standard deviations the adopters seen are above those expected; null where none is possible."""
    z = (F.col("observed") - F.col("expected")) / F.nullif(F.sqrt("variance"), F.lit(0.0))
    return sums.select("horizon", "slice", "value", "sessions", "observed", "expected", z.alias("z"))


def stream_forecast_monitor(forecasts: DataFrame, source: str, checkpoint: str, out_dir: str, files_per_trigger: int = 64) -> DataFrame:
    """``horizon, slice, value, sessions, observed, expected, z`` after all outcomes available now.

    ``forecasts`` is a stored table with one row per session: ``ID``, a probability per horizon (``p07, p90,
    p120``) and ``slices``, an array of (slice, value). Outcomes without a session, a forecast or a label don't
    count.
    """
    outcomes = parquet_stream(forecasts.sparkSession, source, OUTCOME_SCHEMA, files_per_trigger)
    each = [F.struct(F.lit(h).alias("horizon"), F.col(LABELS[h]).alias("y"), F.col(f"p{TAGS[h]}").alias("p")) for h in HORIZONS]
    known = outcomes.join(forecasts, "ID").select("slices", F.explode(F.array(*each)).alias("o")).filter("o.y IS NOT NULL AND o.p IS NOT NULL")
    sums = known.select("o.*", F.explode("slices").alias("s")).groupBy("horizon", "s.slice", "s.value").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("y") == 1).alias("observed"),
        F.sum("p").alias("expected"),
        F.sum(F.col("p") * (1.0 - F.col("p"))).alias("variance"),
    )
    return publish_available(sums, checkpoint, out_dir, _deviation)
