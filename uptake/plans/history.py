"""History jobs: entity rates, global rates, target encoding and the reports built on them.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the tables by name; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.operators import history as hist
from uptake.operators.metrics import roc_auc
from uptake.schema import ENTITIES, HORIZONS, LABELS, TAGS
from uptake.sources import load_sessions, read_table
from uptake.sources.tables import table_rows


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Adoption rates per farmer, trainer and group from prior sessions only."""
    return hist.entity_history(read_table(spark, root, "prior_sessions"))


ENTITY_HISTORY_SQL = """
WITH e AS (
  SELECT 'farmer' AS entity, farmer_name AS key, adopted_within_07_days AS y7,
         adopted_within_90_days AS y90, adopted_within_120_days AS y120 FROM prior_sessions
  UNION ALL SELECT 'trainer', trainer, adopted_within_07_days, adopted_within_90_days,
         adopted_within_120_days FROM prior_sessions
  UNION ALL SELECT 'group', group_name, adopted_within_07_days, adopted_within_90_days,
         adopted_within_120_days FROM prior_sessions
)
SELECT entity, key, count(*) AS sessions, avg(y7) AS rate_07, avg(y90) AS rate_90,
       avg(y120) AS rate_120
FROM e WHERE key IS NOT NULL GROUP BY entity, key
"""


def global_adoption_rates(spark: SparkSession, root: str) -> DataFrame:
    """Overall adoption rate per horizon over all prior sessions (the cold-start fallback)."""
    return hist.global_rates(read_table(spark, root, "prior_sessions"))


GLOBAL_ADOPTION_RATES_SQL = """
SELECT count(*) AS rows, avg(adopted_within_07_days) AS rate_07,
       avg(adopted_within_90_days) AS rate_90, avg(adopted_within_120_days) AS rate_120
FROM prior_sessions
"""


def session_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Train and test sessions with their farmer count and nine history rates."""
    prior, train, test = load_sessions(spark, root)
    keys = ["ID"] + [c for _, c in ENTITIES]
    sessions = hist.tag_sessions(train, test, keys)
    return hist.target_encode(sessions, prior)


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """For each train and test session: farmer prior count and nine prior adoption rates."""
    return session_encoding(spark, root).select("is_train", "ID", *hist.encoding_columns())


_TE_RATES = ",\n".join(
    f"  coalesce({a}.r{TAGS[h]}, g.g{TAGS[h]}) AS {e}_{TAGS[h]}_rate"
    for h in HORIZONS
    for e, a in (("farmer", "f"), ("trainer", "t"), ("group", "gr"))
)
_TE_HIST = """
  SELECT {k} AS k, count(*) AS n, avg(adopted_within_07_days) AS r07,
         avg(adopted_within_90_days) AS r90, avg(adopted_within_120_days) AS r120
  FROM prior_sessions WHERE {k} IS NOT NULL GROUP BY {k}"""

TARGET_ENCODING_SQL = f"""
WITH s AS (
  SELECT 1 AS is_train, ID, farmer_name, trainer, group_name FROM train_sessions
  UNION ALL SELECT 0, ID, farmer_name, trainer, group_name FROM test_sessions
), f AS ({_TE_HIST.format(k="farmer_name")}
), t AS ({_TE_HIST.format(k="trainer")}
), gr AS ({_TE_HIST.format(k="group_name")}
), g AS (
  SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90,
         avg(adopted_within_120_days) AS g120 FROM prior_sessions
)
SELECT s.is_train, s.ID, CAST(coalesce(f.n, 0) AS BIGINT) AS farmer_prior_count,
{_TE_RATES}
FROM s LEFT JOIN f ON s.farmer_name = f.k LEFT JOIN t ON s.trainer = t.k
LEFT JOIN gr ON s.group_name = gr.k CROSS JOIN g
"""


def trainer_leaderboard(spark: SparkSession, root: str, top: int = 10, min_sessions: int = 10) -> DataFrame:
    """Top trainers by 7-day rate among those with more than ``min_sessions`` prior sessions."""
    prior = read_table(spark, root, "prior_sessions")
    stats = (
        prior.filter(F.col("trainer").isNotNull())
        .groupBy("trainer")
        .agg(F.count(F.lit(1)).alias("sessions"), *hist.label_means())
        .filter((F.col("sessions") > min_sessions) & F.col("rate_07").isNotNull())
    )
    order = [F.col("rate_07").desc(), F.col("sessions").desc(), F.col("trainer").asc()]
    best = stats.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "trainer", "sessions", "rate_07", "rate_90", "rate_120")


TRAINER_LEADERBOARD_SQL = """
WITH s AS (
  SELECT trainer, count(*) AS sessions, avg(adopted_within_07_days) AS rate_07,
         avg(adopted_within_90_days) AS rate_90, avg(adopted_within_120_days) AS rate_120
  FROM prior_sessions WHERE trainer IS NOT NULL GROUP BY trainer
)
SELECT CAST(row_number() OVER (ORDER BY rate_07 DESC, sessions DESC, trainer) AS INTEGER) AS rank,
       trainer, sessions, rate_07, rate_90, rate_120
FROM s WHERE sessions > 10 AND rate_07 IS NOT NULL
ORDER BY rate_07 DESC, sessions DESC, trainer LIMIT 10
"""


def repeat_attendance_lift(spark: SparkSession, root: str) -> DataFrame:
    """Train-season adoption by how many prior sessions the farmer attended."""
    prior, train = load_sessions(spark, root, "prior", "train")
    counts = (
        prior.filter(F.col("farmer_name").isNotNull())
        .groupBy("farmer_name")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    c = F.coalesce(F.col("c"), F.lit(0))
    bucket = (
        F.when(c == 0, "0").when(c == 1, "1").when(c <= 4, "2-4").when(c <= 9, "5-9").otherwise("10+")
    )
    return (
        train.join(counts, "farmer_name", "left")
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"), *hist.label_means())
    )


REPEAT_ATTENDANCE_LIFT_SQL = """
WITH c AS (SELECT farmer_name, count(*) AS c FROM prior_sessions
           WHERE farmer_name IS NOT NULL GROUP BY farmer_name),
t AS (SELECT t.*, coalesce(c.c, 0) AS n FROM train_sessions t LEFT JOIN c USING (farmer_name))
SELECT CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4'
            WHEN n <= 9 THEN '5-9' ELSE '10+' END AS bucket,
       count(*) AS rows, avg(adopted_within_07_days) AS rate_07,
       avg(adopted_within_90_days) AS rate_90, avg(adopted_within_120_days) AS rate_120
FROM t GROUP BY 1
"""


def cold_start_fallback(spark: SparkSession, root: str) -> DataFrame:
    """How many train and test sessions have no prior history per entity."""
    prior, train, test = load_sessions(spark, root)
    sessions = hist.tag_sessions(train, test, [c for _, c in ENTITIES])
    rows = hist.entity_rows(sessions, keep=["is_train"])
    known = hist.entity_rows(prior).filter(F.col("key").isNotNull()).select("entity", "key").distinct()
    known = known.withColumn("_known", F.lit(True))
    return (
        rows.join(known, ["entity", "key"], "left")
        .groupBy(F.when(F.col("is_train") == 1, "train").otherwise("test").alias("split"), "entity")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("long").alias("fallback_rows"),
        )
        .withColumn("share", F.col("fallback_rows") / F.col("rows"))
    )


COLD_START_FALLBACK_SQL = """
WITH s AS (
  SELECT 'train' AS split, farmer_name, trainer, group_name FROM train_sessions
  UNION ALL SELECT 'test', farmer_name, trainer, group_name FROM test_sessions
), r AS (
  SELECT split, 'farmer' AS entity, farmer_name AS key FROM s
  UNION ALL SELECT split, 'trainer', trainer FROM s
  UNION ALL SELECT split, 'group', group_name FROM s
), k AS (
  SELECT DISTINCT 'farmer' AS entity, farmer_name AS key FROM prior_sessions WHERE farmer_name IS NOT NULL
  UNION SELECT DISTINCT 'trainer', trainer FROM prior_sessions WHERE trainer IS NOT NULL
  UNION SELECT DISTINCT 'group', group_name FROM prior_sessions WHERE group_name IS NOT NULL
)
SELECT r.split, r.entity, count(*) AS rows,
       CAST(sum(CASE WHEN k.key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS fallback_rows,
       sum(CASE WHEN k.key IS NULL THEN 1 ELSE 0 END) / count(*) AS share
FROM r LEFT JOIN k ON r.entity = k.entity AND r.key = k.key
GROUP BY r.split, r.entity
"""


def feature_auc_scan(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each history feature on its own against each train label."""
    prior, train = load_sessions(spark, root, "prior", "train")
    feats = hist.encoding_columns()
    labelled = hist.target_encode(train.select("ID", *[c for _, c in ENTITIES], *LABELS.values()), prior)
    long = labelled.select(
        "ID",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.lit(h).alias("horizon"),
                        F.col(f).cast("double").alias("value"),
                        F.col(LABELS[h]).alias("y"),
                    )
                    for f in feats
                    for h in HORIZONS
                ]
            )
        ).alias("r"),
    ).select("r.*")
    long = long.filter(F.col("y").isNotNull())
    bound = 3 * len(feats) * table_rows(spark, root, "train_sessions")
    return roc_auc(long, ["feature", "horizon"], "value", "y", bound=bound).select(
        "feature", F.col("horizon").cast("int").alias("horizon"), "auc"
    )


def feature_shift(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of each history feature in train against test, with fallback shares."""
    prior, train, test = load_sessions(spark, root)
    keys = ["ID"] + [c for _, c in ENTITIES]
    sessions = hist.tag_sessions(train, test, keys)
    enc = hist.target_encode(sessions, prior)
    known = {}
    for entity, key_col in ENTITIES:
        k = (
            prior.filter(F.col(key_col).isNotNull())
            .groupBy(F.col(key_col).alias(f"_kk_{entity}"))
            .agg(*[F.count(F.col(LABELS[h])).alias(f"_n_{entity}_{TAGS[h]}") for h in HORIZONS])
        )
        enc = enc.join(k, enc[key_col] == k[f"_kk_{entity}"], "left").drop(f"_kk_{entity}")
        for h in HORIZONS:
            known[hist.rate_name(entity, h)] = F.coalesce(F.col(f"_n_{entity}_{TAGS[h]}"), F.lit(0)) == 0
    known["farmer_prior_count"] = F.col("farmer_prior_count") == 0
    feats = hist.encoding_columns()
    long = enc.select(
        "is_train",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f).cast("double").alias("value"),
                        known[f].alias("fallback"),
                    )
                    for f in feats
                ]
            )
        ).alias("r"),
    ).select("is_train", "r.*")
    tr = F.col("is_train") == 1
    fb = F.col("fallback").cast("double")
    return long.groupBy("feature").agg(
        F.avg(F.when(tr, F.col("value"))).alias("train_mean"),
        F.avg(F.when(~tr, F.col("value"))).alias("test_mean"),
        F.stddev_samp(F.when(tr, F.col("value"))).alias("train_std"),
        F.stddev_samp(F.when(~tr, F.col("value"))).alias("test_std"),
        F.avg(F.when(tr, fb)).alias("fallback_train"),
        F.avg(F.when(~tr, fb)).alias("fallback_test"),
    )


def _feature_auc_scan_sql() -> str:
    feats = hist.encoding_columns()
    longs = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {h} AS horizon, CAST({f} AS DOUBLE) AS v, y{h} AS y FROM r WHERE y{h} IS NOT NULL"
        for f in feats
        for h in HORIZONS
    )
    labels = ", ".join(f"t.{LABELS[h]} AS y{h}" for h in HORIZONS)
    return f"""
WITH te AS ({TARGET_ENCODING_SQL}),
r AS (SELECT te.*, {labels} FROM te JOIN train_sessions t ON te.ID = t.ID WHERE te.is_train = 1),
l AS ({longs}),
g AS (SELECT DISTINCT feature, horizon FROM l),
a AS (SELECT p.feature, p.horizon,
             sum(CASE WHEN p.v > n.v THEN 1.0 WHEN p.v = n.v THEN 0.5 ELSE 0.0 END) / count(*) AS auc
      FROM (SELECT * FROM l WHERE y = 1) p JOIN (SELECT * FROM l WHERE y = 0) n
        ON p.feature = n.feature AND p.horizon = n.horizon GROUP BY p.feature, p.horizon)
SELECT g.feature, CAST(g.horizon AS INTEGER) AS horizon, a.auc FROM g LEFT JOIN a USING (feature, horizon)
"""


FEATURE_AUC_SCAN_SQL = _feature_auc_scan_sql()
