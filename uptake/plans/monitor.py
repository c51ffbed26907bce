"""Following a forecast while its season's outcomes arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import session_day
from uptake.plans.scores import final_answer_sheet
from uptake.schema import HORIZONS, TAGS
from uptake.session import fresh_dir, stored
from uptake.sources import load_sessions
from uptake.sources.tables import table_path
from uptake.streaming import stream_forecast_monitor


def sliced_forecasts(sheet: DataFrame, test: DataFrame, prior: DataFrame) -> DataFrame:
    """``ID, p07, p90, p120, slices``: each test session's forecast and the parts of the season it belongs to."""
    known = prior.select(F.col("farmer_name").alias("_farmer")).filter("_farmer IS NOT NULL").distinct()
    sessions = test.join(known, F.col("farmer_name") == F.col("_farmer"), "left")
    slices = {
        "all": F.lit("all"),
        "month": F.month(session_day(F.col("training_day"))).cast("string"),
        "county": F.col("county"),
        "trainer": F.col("trainer"),
        "farmer": F.when(F.col("_farmer").isNotNull(), "known").otherwise("new"),
    }
    array = F.array(*[F.struct(F.lit(name).alias("slice"), value.alias("value")) for name, value in slices.items()])
    chances = sheet.select("ID", *[F.col(f"Target_{TAGS[h]}_LogLoss").alias(f"p{TAGS[h]}") for h in HORIZONS])
    return sessions.select("ID", array.alias("slices")).join(chances, "ID")


def live_forecast_monitor(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Adopters expected and seen by month, county, trainer and known or new farmer, from the stream of outcomes.

    A later call with the same ``work_dir`` goes on where the last one stopped.
    """
    prior, test = load_sessions(spark, root, "prior", "test")
    forecasts = stored(sliced_forecasts(final_answer_sheet(spark, root), test, prior), "sliced-forecasts")
    work = work_dir or fresh_dir(spark, "live-forecast-monitor")
    return stream_forecast_monitor(forecasts, table_path(root, "test_outcomes"), os.path.join(work, "checkpoint"), os.path.join(work, "published"))
