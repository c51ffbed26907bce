"""Jobs over all seasons together: history without hindsight, and groups stored under several names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import session_day
from uptake.operators.asof import history_as_of
from uptake.operators.history import rate_name
from uptake.schema import ENTITIES, HORIZONS, LABELS, TAGS
from uptake.sources import load_sessions

SPLITS = ("prior", "train", "test")


def point_in_time_history(spark: SparkSession, root: str) -> DataFrame:
    """For every session of every season: its history rates as they could be known on its day."""
    columns = ["ID", "training_day", *[c for _, c in ENTITIES]]
    labels = [LABELS[h] for h in HORIZONS]
    prior, train, test = (t.withColumn("day", session_day(F.col("training_day"))) for t in load_sessions(spark, root, *SPLITS))
    labelled = prior.select("day", *columns, *labels).unionByName(train.select("day", *columns, *labels))
    tables = [t.select(F.lit(split).alias("split"), "day", *columns) for split, t in zip(SPLITS, (prior, train, test))]
    known = history_as_of(reduce(DataFrame.unionByName, tables), labelled)
    return known.select("split", "ID", "day", "farmer_past_count", *[rate_name(e, h) for h in HORIZONS for e, _ in ENTITIES])


_SQL_TRIMMED = r"regexp_replace(training_day, '^\s+|\s+$', '', 'g')"
_SQL_DAY = f"CASE WHEN regexp_full_match({_SQL_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_SQL_TRIMMED} AS DATE) END"
_SQL_KNOWN = ",\n".join(
    f"""  {e}_{TAGS[h]} AS (SELECT q.k, q.day, sum(d.s) / sum(d.n) AS r
    FROM (SELECT DISTINCT {c} AS k, day FROM s WHERE {c} IS NOT NULL AND day IS NOT NULL) q
    JOIN (SELECT {c} AS k, day, count({LABELS[h]}) AS n, sum({LABELS[h]}) AS s FROM l GROUP BY ALL HAVING n > 0) d
      ON q.k = d.k AND d.day + {h} < q.day GROUP BY q.k, q.day)"""
    for h in HORIZONS
    for e, c in (("everyone", "'all'"), *ENTITIES)
)
_SQL_RATES = ", ".join(f"coalesce({e}_{TAGS[h]}.r, everyone_{TAGS[h]}.r) AS {e}_{TAGS[h]}_rate" for h in HORIZONS for e, _ in ENTITIES)
_SQL_JOINS = "\n".join(
    f"LEFT JOIN {e}_{TAGS[h]} ON s.day = {e}_{TAGS[h]}.day" + ("" if c is None else f" AND s.{c} = {e}_{TAGS[h]}.k")
    for h in HORIZONS
    for e, c in (("everyone", None), *ENTITIES)
)
POINT_IN_TIME_HISTORY_SQL = f"""
WITH s AS (
  SELECT 'prior' AS split, ID, {_SQL_DAY} AS day, farmer_name, trainer, group_name FROM prior_sessions
  UNION ALL SELECT 'train', ID, {_SQL_DAY}, farmer_name, trainer, group_name FROM train_sessions
  UNION ALL SELECT 'test', ID, {_SQL_DAY}, farmer_name, trainer, group_name FROM test_sessions
), l AS (
  SELECT {_SQL_DAY} AS day, farmer_name, trainer, group_name, {", ".join(LABELS.values())} FROM prior_sessions
  UNION ALL SELECT {_SQL_DAY}, farmer_name, trainer, group_name, {", ".join(LABELS.values())} FROM train_sessions
), past AS (
  SELECT q.k, q.day, count(*) AS n FROM (SELECT DISTINCT farmer_name AS k, day FROM s) q
  JOIN l ON q.k = l.farmer_name AND l.day < q.day GROUP BY q.k, q.day
),
{_SQL_KNOWN}
SELECT s.split, s.ID, s.day, CASE WHEN s.day IS NOT NULL THEN coalesce(past.n, 0) END AS farmer_past_count, {_SQL_RATES}
FROM s LEFT JOIN past ON s.farmer_name = past.k AND s.day = past.day
{_SQL_JOINS}
"""


def group_key(name: F.Column) -> F.Column:
    """What all spellings of a group's name have in common: its letters in lower case, single spaces."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))


def resolve_names(sessions: DataFrame, name: str, history: str) -> DataFrame:
    """Stored names of one column with the name, size and history of the group they mean.

    ``history`` is a boolean column: the rows whose labels count. Names are added up before they are
    compared, so a group with very many sessions is a few rows.
    """
    past = F.col(history)
    sums = [F.count(F.lit(1)).alias("rows"), F.count_if(past).alias("past")]
    for h in HORIZONS:
        label = F.when(past, F.col(LABELS[h]))
        sums += [F.count(label).alias(f"n_{TAGS[h]}"), F.sum(label).alias(f"pos_{TAGS[h]}")]
    names = sessions.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(*sums).withColumn("key", group_key(F.col("name")))
    groups = names.groupBy("key").agg(
        F.min(F.struct((-F.col("rows")).alias("less"), "name"))["name"].alias("canonical"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("past").alias("prior_sessions"),
        *[(F.sum(f"pos_{TAGS[h]}") / F.nullif(F.sum(f"n_{TAGS[h]}"), F.lit(0))).alias(f"rate_{TAGS[h]}") for h in HORIZONS],
    )
    rates = [f"rate_{TAGS[h]}" for h in HORIZONS]
    return names.join(groups, "key").select(F.col("name").alias(name), "canonical", "spellings", "rows", "prior_sessions", *rates)


def group_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every stored group name with the group's usual name and the history of all its spellings."""
    labels = [LABELS[h] for h in HORIZONS]
    tables = [t.select("group_name", *[c for c in labels if c in t.columns], F.lit(split == "prior").alias("past")) for split, t in zip(SPLITS, load_sessions(spark, root, *SPLITS))]
    return resolve_names(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables), "group_name", "past")


_SQL_KEY = r"lower(regexp_replace(regexp_replace(group_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"
GROUP_NAME_RESOLUTION_SQL = f"""
WITH s AS (
  SELECT group_name, {_SQL_KEY} AS key, TRUE AS past, {", ".join(LABELS.values())} FROM prior_sessions WHERE group_name IS NOT NULL
  UNION ALL SELECT group_name, {_SQL_KEY}, FALSE, NULL, NULL, NULL FROM train_sessions WHERE group_name IS NOT NULL
  UNION ALL SELECT group_name, {_SQL_KEY}, FALSE, NULL, NULL, NULL FROM test_sessions WHERE group_name IS NOT NULL
), n AS (SELECT key, group_name, count(*) AS rows FROM s GROUP BY key, group_name),
c AS (SELECT key, group_name AS canonical, count(*) OVER (PARTITION BY key) AS spellings FROM n
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY rows DESC, group_name) = 1),
g AS (SELECT key, count_if(past) AS prior_sessions, {", ".join(f"avg({LABELS[h]}) AS rate_{TAGS[h]}" for h in HORIZONS)} FROM s GROUP BY key)
SELECT group_name, canonical, spellings, rows, prior_sessions, rate_07, rate_90, rate_120
FROM n JOIN c USING (key) JOIN g USING (key)
"""
