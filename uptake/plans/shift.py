"""Weights that make the training season resemble the season to forecast.

A classifier learns to tell sessions of the next season from those of the training season. The odds it
gives a training session say how much more common such sessions are in the next season, so weighing by
them counters the shift in months, places, topics and known farmers. Adoption labels are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import session_day
from uptake.operators import tfidf
from uptake.operators.history import tag_sessions
from uptake.operators.logistic import fit_together, predict
from uptake.plans.backtest import category_slots
from uptake.schema import BASELINE_CATEGORIES
from uptake.session import stored
from uptake.sources import load_sessions


def resemblance_weights(prior: DataFrame, train: DataFrame, test: DataFrame, columns: Sequence[str] = BASELINE_CATEGORIES) -> DataFrame:
    """``ID, p_test, weight`` of every training session; the weights average 1.

    The classifier sees the month, ``columns`` (null is a value like any other), whether the farmer has prior
    sessions, and the topic terms. Without sessions to resemble, all weights are 1.
    """
    both = tag_sessions(train, test, ["ID", "farmer_name", "training_day", "topics_list", *columns])
    words = tfidf.collect_vocabulary(tfidf.fit_vocabulary(both))
    farmers = prior.select("farmer_name", F.lit(1.0).alias("_known")).filter("farmer_name IS NOT NULL").distinct()
    known = F.array(F.coalesce(F.col("_known"), F.lit(0.0)))
    inputs = tfidf.with_tfidf(both.join(farmers, "farmer_name", "left"), "topics_list", words, "_tfidf").select(
        "is_train", "ID", *columns, F.month(session_day(F.col("training_day"))).alias("_month"), F.concat(known, "_tfidf").alias("numbers")
    )
    coded, begins = category_slots(stored(inputs, "shift-inputs"), ["_month", *columns], ["is_train", "ID", "numbers"])
    rows = stored(coded.withColumn("labels", F.array(1 - F.col("is_train"))), "shift-rows")
    penalty = np.ones((1, begins[-1] + 1 + tfidf.VOCABULARY_SIZE))
    fitted = fit_together(rows.select("slots", "numbers", "labels"), begins, penalty=penalty, own_missing=True)
    judged = predict(rows.filter("is_train = 1").select("ID", "slots", "numbers"), fitted)
    odds = stored(judged.select("ID", F.get("p", F.lit(0)).alias("p_test")).withColumn("_odds", F.col("p_test") / (1 - F.col("p_test"))), "shift-odds")
    mean = odds.agg(F.avg("_odds").alias("_mean"))  # one row
    return odds.crossJoin(F.broadcast(mean)).select("ID", "p_test", (F.col("_odds") / F.col("_mean")).alias("weight"))


def season_shift_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the training sessions that make them resemble the test season together."""
    return resemblance_weights(*load_sessions(spark, root))
