"""Trials of feature sets: what each group of inputs adds to the forecast of a season it hasn't seen.

The columns a model may use are those that the leakage rule keeps. A trial leaves out some blocks of
them, or adds blocks in spite of the rule, to show how much a leak or a seasonal column would flatter
or mislead the forecast. All trials and horizons are fitted together over one table of inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import session_day, topic_count, weekday_or_sentinel
from uptake.operators import encoders, tfidf
from uptake.operators.history import encoding_columns, tag_sessions, target_encode
from uptake.operators.logistic import fit_together, predict
from uptake.operators.metrics import roc_auc
from uptake.plans.backtest import category_slots
from uptake.plans.features import leakage_decision
from uptake.schema import BASELINE_CATEGORIES, HORIZONS, LABELS
from uptake.session import stored
from uptake.sources import load_sessions, read_table

BLOCKS = {
    "history": tuple(encoding_columns()),
    "topics": ("topic_count", *[f"tfidf_{i}" for i in range(tfidf.VOCABULARY_SIZE)]),
    "profile": BASELINE_CATEGORIES,
    "weekday": ("training_day_of_week",),
    "month": ("training_day_month",),
    "second": ("has_second_training",),
}
CATEGORIES = (*BLOCKS["profile"], *BLOCKS["weekday"], *BLOCKS["month"])
SCALED = (*BLOCKS["history"], *BLOCKS["topics"])
NUMBERS = (*SCALED, *BLOCKS["second"])


class Trial(NamedTuple):
    """Blocks left out of what the leakage rule keeps, and blocks added in spite of it."""

    without: tuple[str, ...] = ()
    also: tuple[str, ...] = ()


TRIALS = {
    "default": Trial(),
    "no_history": Trial(without=("history",)),
    "no_topics": Trial(without=("topics",)),
    "no_profile": Trial(without=("profile",)),
    "no_weekday": Trial(without=("weekday",)),
    "add_month": Trial(also=("month",)),
    "add_second": Trial(also=("second",)),
}


def trial_columns(trial: Trial, rule: Callable[[str], tuple[bool, str | None]] = leakage_decision) -> set[str]:
    """The input columns of a trial under a leakage rule, which says of a column whether it is kept and why not."""
    kept = {c for block, columns in BLOCKS.items() if block not in trial.without for c in columns if rule(c)[0]}
    return kept.union(*[BLOCKS[block] for block in trial.also])


def trial_inputs(prior: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """``is_train, ID``, the labels, ``CATEGORIES`` and the array ``numbers`` (in the order of ``NUMBERS``)."""
    columns = ["ID", "farmer_name", "group_name", "training_day", "topics_list", "has_second_training", *BASELINE_CATEGORIES]
    labels = [LABELS[h] for h in HORIZONS]
    both = tag_sessions(train.select(*columns, *labels), test.select(*columns))
    words = tfidf.collect_vocabulary(tfidf.fit_vocabulary(both))
    usual = {r["column"]: r["mode"] for r in encoders.fit_modes(train, BASELINE_CATEGORIES).collect()}  # one row per column
    encoded = tfidf.with_tfidf(target_encode(both, prior), "topics_list", words, "_tfidf")
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in BLOCKS["history"]]
    second = F.coalesce(F.col("has_second_training").cast("double"), F.lit(0.0))
    day = session_day(F.col("training_day"))
    return encoded.select(
        "is_train",
        "ID",
        *labels,
        *[F.coalesce(F.col(c).cast("string"), F.lit(usual.get(c))).alias(c) for c in BASELINE_CATEGORIES],
        weekday_or_sentinel(day).alias("training_day_of_week"),
        F.month(day).alias("training_day_month"),
        F.concat(F.array(*numbers, topic_count(F.col("topics_list")).cast("double")), "_tfidf", F.array(second)).alias("numbers"),
    )


def deviations(rows: DataFrame) -> np.ndarray:
    """Sample deviation of each number among the rows with a known label, by horizon; 0 if it doesn't vary."""
    each = rows.select(*[LABELS[h] for h in HORIZONS], F.posexplode("numbers").alias("place", "x"))
    known = [F.when(F.col(LABELS[h]).isNotNull(), F.col("x")) for h in HORIZONS]
    spread = [F.when(F.max(x) > F.min(x), F.stddev_samp(x)).otherwise(0.0).alias(f"s{h}") for h, x in zip(HORIZONS, known)]
    out = np.zeros((len(HORIZONS), len(NUMBERS)))
    for r in each.groupBy("place").agg(*spread).collect():  # one row per number
        out[:, r["place"]] = [r[f"s{h}"] for h in HORIZONS]
    return out


def compare_feature_sets(
    prior: DataFrame,
    train: DataFrame,
    test: DataFrame,
    outcomes: DataFrame,
    trials: Mapping[str, Trial] = TRIALS,
    rule: Callable[[str], tuple[bool, str | None]] = leakage_decision,
) -> DataFrame:
    """``trial, horizon, auc, log_loss`` of class-balanced logistic fits on ``train``, judged by ``outcomes`` of ``test``.

    History and topic numbers count in units of their deviation among the rows of the fit. Values are null
    where the fit or the outcomes lack a class (log loss: where there are no outcomes).
    """
    inputs = stored(trial_inputs(prior, train, test), "trial-inputs")
    spread = deviations(inputs.filter("is_train = 1"))
    unit = np.where(spread.max(axis=0) > 0, spread.max(axis=0), 1.0)
    unit[len(SCALED) :] = 1.0
    coded, begins = category_slots(inputs, CATEGORIES, ["is_train", "ID", "numbers", *[LABELS[h] for h in HORIZONS]])
    fits = [(name, h) for name in trials for h in HORIZONS]
    labels = F.array(*[F.coalesce(F.col(LABELS[h]), F.lit(-1)).cast("byte") for _, h in fits])
    scaled = F.zip_with("numbers", F.array(*[F.lit(float(u)) for u in unit]), lambda x, u: x / u)
    rows = stored(coded.withColumns({"numbers": scaled, "labels": labels}), "trial-rows")

    penalty = np.full((len(fits), begins[-1] + len(NUMBERS)), np.inf)
    for i, (name, h) in enumerate(fits):
        used = trial_columns(trials[name], rule)
        for c, begin, end in zip(CATEGORIES, begins, begins[1:]):
            if c in used:
                penalty[i, begin:end] = 1.0
        for j, c in enumerate(NUMBERS):
            own = spread[HORIZONS.index(h), j] / unit[j] if c in SCALED else 1.0
            if c in used and own > 0:
                penalty[i, begins[-1] + j] = own**2
    fitted = fit_together(rows.filter("is_train = 1").select("slots", "numbers", "labels"), begins, penalty=penalty, own_missing=True)

    truth = outcomes.select("ID", *[F.col(LABELS[h]).alias(f"y{h}") for h in HORIZONS])
    judged = predict(rows.filter("is_train = 0").select("ID", "slots", "numbers"), fitted).join(truth, "ID")
    own = [F.struct(F.lit(i).alias("fit"), F.get("p", F.lit(i)).alias("p"), F.col(f"y{h}").alias("y")) for i, (_, h) in enumerate(fits)]
    scores = stored(judged.select(F.explode(F.array(*own)).alias("s")).select("s.*").filter("y IS NOT NULL"), "trial-scores")
    metrics = roc_auc(scores, ["fit"], "p", "y", with_log_loss=True)
    about = [(i, name, h, bool(both)) for i, ((name, h), both) in enumerate(zip(fits, fitted.both_classes()))]
    table = prior.sparkSession.createDataFrame(about, "fit int, trial string, horizon int, fitted boolean")
    shown = [F.when(F.col("fitted"), F.col(c)).alias(c) for c in ("auc", "log_loss")]
    return table.join(metrics, "fit", "left").select("trial", "horizon", *shown)


def feature_set_trials(spark: SparkSession, root: str) -> DataFrame:
    """What history, topics, profile and weekday add to the forecast of the test season, and what month and the leak would."""
    return compare_feature_sets(*load_sessions(spark, root), read_table(spark, root, "test_outcomes"))
