"""Operational jobs: validation with quarantine, CSV export round trip, incremental and streaming
history maintenance, and the exploratory report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import session_day
from uptake.operators import upsert
from uptake.plans import diagnostics
from uptake.session import fresh_dir, stored
from uptake.sources import load_sessions, read_table
from uptake.sources.csv import csv_roundtrip
from uptake.sources.tables import table_path
from uptake.sources.validation import read_quarantine, validate_sessions, violations, write_quarantine
from uptake.streaming import stream_entity_history


def session_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every rule violation per split, rule and ID; accepted and quarantined rows are written."""
    prior, train, test = load_sessions(spark, root)
    flagged = validate_sessions(prior, train, test)
    paths = write_quarantine(flagged, out_dir or fresh_dir(spark, "session_validation"))
    # Violations come only from quarantined rows, so they are read back from what was written
    # instead of flagging the whole table a second time.
    out = None
    for split, df in flagged.items():
        v = violations(read_quarantine(df, paths[split]).withColumn("split", F.lit(split)), "rules")
        out = v if out is None else out.unionByName(v)
    return out


def session_csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train sessions written as headed CSV and read back with the declared schema."""
    train = read_table(spark, root, "train_sessions")
    return csv_roundtrip(train, path or os.path.join(fresh_dir(spark, "csv_roundtrip"), "train_sessions"))


def yearly_batches(prior: DataFrame) -> list[tuple[str, DataFrame]]:
    """Entity counts by the year of the session date, oldest first; undated rows last.

    The sessions are read and counted once, for all years together.
    """
    dated = prior.withColumn("year", F.year(session_day(F.col("training_day"))))
    counts = stored(upsert.batch_counts(dated, by=["year"]), "yearly-counts")
    years = sorted(r[0] for r in counts.select("year").filter("year is not null").distinct().collect())
    batches = [(f"year{y}", counts.filter(F.col("year") == y).drop("year")) for y in years]
    batches.append(("undated", counts.filter("year is null").drop("year")))
    return batches


def history_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Entity history counts merged batch by batch; re-runs skip merged batches."""
    prior = read_table(spark, root, "prior_sessions")
    return upsert.upsert_batches(spark, yearly_batches(prior), store or fresh_dir(spark, "history_upsert"))


def streaming_entity_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Entity adoption rates maintained by a streaming query over the prior sessions."""
    work = work_dir or fresh_dir(spark, "streaming_entity_history")
    return stream_entity_history(
        spark,
        table_path(root, "prior_sessions"),
        os.path.join(work, "checkpoint"),
        os.path.join(work, "published"),
    )


def eda_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """One long report ``section, item, metric, value``: month shift between seasons, cold-start
    overlap, the horizon adoption funnel and the notable topics."""
    density = diagnostics.training_month_density(spark, root).select(
        F.lit("month_shift").alias("section"),
        F.concat_ws(":", "split", F.lpad(F.col("month").cast("string"), 2, "0")).alias("item"),
        F.lit("density").alias("metric"),
        F.col("density").alias("value"),
    )
    overlap = diagnostics.entity_overlap(spark, root)
    overlap = overlap.select(
        F.lit("cold_start").alias("section"),
        F.col("entity").alias("item"),
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("history_only", "shared", "test_only")]
            )
        ).alias("m"),
    ).select("section", "item", "m.metric", "m.value")
    funnel = diagnostics.horizon_funnel(spark, root).select(
        F.lit("funnel").alias("section"),
        F.concat(F.col("horizon").cast("string"), F.lit("d")).alias("item"),
        F.lit("adoption_pct").alias("metric"),
        F.col("adoption_pct").alias("value"),
    )
    topics = diagnostics.notable_topics(spark, root)
    topics = topics.select(
        F.lit("notable_topics").alias("section"),
        F.col("clean_topics").alias("item"),
        F.explode(
            F.array(
                F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("value")),
                F.struct(F.lit("adoption_rate_07").alias("metric"), F.col("adoption_rate_07").alias("value")),
            )
        ).alias("m"),
    ).select("section", "item", "m.metric", "m.value")
    return density.unionByName(overlap).unionByName(funnel).unionByName(topics)


def _validation_sql() -> str:
    day = diagnostics._SQL_DAY
    y7, y90, y120 = "adopted_within_07_days", "adopted_within_90_days", "adopted_within_120_days"
    parts = []
    for split in ("prior", "train", "test"):
        t = f"{split}_sessions"
        parts.append(
            f"SELECT '{split}' AS split, 'duplicate_id' AS rule, ID, count(*) AS rows FROM {t} "
            "GROUP BY ID HAVING count(*) > 1"
        )
        parts.append(f"SELECT '{split}', 'bad_date', ID, count(*) FROM {t} WHERE ({day}) IS NULL GROUP BY ID")
        if split != "test":
            parts.append(
                f"SELECT '{split}', 'label_null', ID, count(*) FROM {t} "
                f"WHERE {y7} IS NULL OR {y90} IS NULL OR {y120} IS NULL GROUP BY ID"
            )
            parts.append(
                f"SELECT '{split}', 'label_value', ID, count(*) FROM {t} "
                f"WHERE {y7} NOT IN (0, 1) OR {y90} NOT IN (0, 1) OR {y120} NOT IN (0, 1) GROUP BY ID"
            )
            parts.append(
                f"SELECT '{split}', 'label_order', ID, count(*) FROM {t} "
                f"WHERE {y7} > {y90} OR {y90} > {y120} GROUP BY ID"
            )
    parts.append(
        "SELECT 'test', 'test_in_train', ID, count(*) FROM test_sessions "
        "WHERE ID IN (SELECT ID FROM train_sessions) GROUP BY ID"
    )
    return "\nUNION ALL\n".join(parts)


SESSION_VALIDATION_SQL = _validation_sql()
