"""Diagnostics over the session tables: funnels, calendars, topics, overlaps and shifts.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in SQL over the tables by name (tested in DuckDB).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import month_text, session_day, strip_space, topic_pieces, weekday_or_sentinel
from uptake.functions.text import raw_topic_pieces
from uptake.operators import history as hist
from uptake.operators.metrics import roc_auc
from uptake.operators.tfidf import term_stats
from uptake.schema import BASELINE_CATEGORIES, ENTITIES, HORIZONS, LABELS, TAGS
from uptake.sources import load_sessions, read_table
from uptake.sources.tables import table_rows

# SQL fragments for DuckDB that mirror the Column helpers.
_SQL_DAY = (
    "CASE WHEN regexp_matches(regexp_replace(training_day, '^\\s+|\\s+$', '', 'g'), "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN "
    "CAST(try_strptime(regexp_replace(training_day, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END"
)
_SQL_PIECES = (
    "list_transform(string_split(lower(coalesce(topics_list, 'unknown')), ','), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))"
)


def horizon_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of train sessions adopted within 7, 90 and 120 days."""
    train = read_table(spark, root, "train_sessions")
    row = F.explode(
        F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(LABELS[h]).alias("y")) for h in HORIZONS])
    ).alias("r")
    return (
        train.select(row)
        .select("r.*")
        .groupBy("horizon")
        .agg(F.count("y").alias("rows"), (F.avg(F.col("y").cast("double")) * 100.0).alias("adoption_pct"))
    )


HORIZON_FUNNEL_SQL = " UNION ALL ".join(
    f"SELECT {h} AS horizon, count({LABELS[h]}) AS rows, 100.0 * avg({LABELS[h]}) AS adoption_pct "
    "FROM train_sessions"
    for h in HORIZONS
)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, 7-day positives and positive rate of the prior and train splits."""
    prior, train = load_sessions(spark, root, "prior", "train")
    y = F.col(LABELS[7])

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("positives")
        ).select(F.lit(name).alias("set"), "rows", "positives")

    out = one(prior, "prior").unionByName(one(train, "train"))
    return out.withColumn("pos_rate", F.try_divide(F.col("positives").cast("double"), F.col("rows")))


SPLIT_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS set, count(*) AS rows, "
    f"CAST(count(*) FILTER (WHERE adopted_within_07_days = 1) AS BIGINT) AS positives, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE adopted_within_07_days = 1) / count(*) END AS pos_rate "
    f"FROM {s}_sessions"
    for s in ("prior", "train")
)


def topic_mentions(prior: DataFrame) -> DataFrame:
    """One row per topic piece occurrence: ``clean_topics`` and the 7-day label."""
    # Exploding first and stripping after keeps the strip a native (codegen) expression.
    pieces = prior.select(F.explode(raw_topic_pieces(F.col("topics_list"))).alias("_p"), LABELS[7])
    return pieces.select(strip_space(F.col("_p")).alias("clean_topics"), LABELS[7])


def topic_stats(prior: DataFrame, min_frequency: int = 10) -> DataFrame:
    """Frequency and 7-day rate per topic, keeping topics with frequency above ``min_frequency``."""
    return (
        topic_mentions(prior)
        .groupBy("clean_topics")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.avg(F.col(LABELS[7]).cast("double")).alias("adoption_rate_07"),
        )
        .filter(F.col("frequency") > min_frequency)
    )


def topic_adoption(spark: SparkSession, root: str) -> DataFrame:
    """How often each topic was taught in the history and its 7-day adoption rate."""
    return topic_stats(read_table(spark, root, "prior_sessions"))


TOPIC_ADOPTION_SQL = f"""
SELECT clean_topics, count(*) AS frequency, avg(adopted_within_07_days) AS adoption_rate_07
FROM (SELECT unnest({_SQL_PIECES}) AS clean_topics, adopted_within_07_days FROM prior_sessions)
GROUP BY clean_topics HAVING count(*) > 10
"""


def notable_topics_from(stats: DataFrame, k: int = 5) -> DataFrame:
    """Flag the ``k`` most taught topics and the ``k`` with the highest 7-day rate."""
    by_f = stats.orderBy(F.col("frequency").desc(), F.col("clean_topics").asc()).limit(k)
    by_r = stats.orderBy(F.col("adoption_rate_07").desc_nulls_last(), F.col("clean_topics").asc()).limit(k)
    flags = (
        by_f.select("clean_topics", F.lit(True).alias("f"), F.lit(False).alias("r"))
        .unionByName(by_r.select("clean_topics", F.lit(False).alias("f"), F.lit(True).alias("r")))
        .groupBy("clean_topics")
        .agg(F.max("f").alias("top_by_frequency"), F.max("r").alias("top_by_rate"))
    )
    # At most 2k rows, so broadcasting them is bounded by the parameter.
    return stats.join(F.broadcast(flags), "clean_topics", "inner").select(
        "clean_topics", "frequency", "adoption_rate_07", "top_by_frequency", "top_by_rate"
    )


def notable_topics(spark: SparkSession, root: str) -> DataFrame:
    """Five most taught and five best-adopted topics among those taught more than ten times."""
    return notable_topics_from(topic_stats(read_table(spark, root, "prior_sessions")))


NOTABLE_TOPICS_SQL = f"""
WITH s AS ({TOPIC_ADOPTION_SQL}),
f AS (SELECT clean_topics FROM s ORDER BY frequency DESC, clean_topics LIMIT 5),
r AS (SELECT clean_topics FROM s ORDER BY adoption_rate_07 DESC NULLS LAST, clean_topics LIMIT 5)
SELECT clean_topics, frequency, adoption_rate_07,
       clean_topics IN (SELECT clean_topics FROM f) AS top_by_frequency,
       clean_topics IN (SELECT clean_topics FROM r) AS top_by_rate
FROM s WHERE clean_topics IN (SELECT clean_topics FROM f) OR clean_topics IN (SELECT clean_topics FROM r)
"""


def month_density(months: DataFrame, grid: tuple[int, ...] = tuple(range(1, 13))) -> DataFrame:
    """Gaussian kernel density of ``month`` per ``split`` on ``grid``, bandwidth 1.5 n^(-1/5) s.

    Rows are first counted per (split, month), so the kernel sum runs over at most twelve values
    per split; a split with fewer than two rows or zero spread yields no rows.
    """
    counts = months.groupBy("split", "month").agg(F.count(F.lit(1)).alias("c"))
    stats = months.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col("month").cast("double")).alias("s")
    )
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "b", F.lit(1.5) * F.pow(F.col("n").cast("double"), F.lit(-0.2)) * F.col("s")
    )
    spark = months.sparkSession
    xs = spark.createDataFrame([(x,) for x in grid], "x int")
    z = (F.col("x") - F.col("month")) / F.col("b")
    return (
        counts.join(stats, "split")
        .crossJoin(F.broadcast(xs))
        .groupBy("split", F.col("x").alias("month"))
        .agg(
            (
                F.sum(F.col("c") * F.exp(-(z * z) / 2.0))
                / F.first(F.col("n") * F.col("b") * F.lit(math.sqrt(2.0 * math.pi)))
            ).alias("density")
        )
        .withColumn("month", F.col("month").cast("int"))
    )


def training_month_density(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed density of the session month in train and in test, at months 1 to 12."""
    train, test = load_sessions(spark, root, "train", "test")
    months = hist.tag_sessions(train, test, ["training_day"]).select(
        F.when(F.col("is_train") == 1, "train").otherwise("test").alias("split"),
        F.month(session_day(F.col("training_day"))).alias("month"),
    )
    return month_density(months.filter(F.col("month").isNotNull()))


TRAINING_MONTH_DENSITY_SQL = f"""
WITH m AS (
  SELECT 'train' AS split, month({_SQL_DAY}) AS m FROM train_sessions
  UNION ALL SELECT 'test', month({_SQL_DAY}) FROM test_sessions
), v AS (SELECT * FROM m WHERE m IS NOT NULL),
st AS (SELECT split, count(*) AS n, stddev_samp(m) AS s FROM v GROUP BY split
       HAVING count(*) >= 2 AND stddev_samp(m) > 0),
g AS (SELECT unnest(range(1, 13)) AS x)
SELECT v.split, CAST(g.x AS INTEGER) AS month,
       sum(exp(-power((g.x - v.m) / (1.5 * power(st.n, -0.2) * st.s), 2) / 2))
         / (any_value(st.n) * 1.5 * power(any_value(st.n), -0.2) * any_value(st.s) * sqrt(2 * pi())) AS density
FROM v JOIN st USING (split) CROSS JOIN g GROUP BY v.split, g.x
"""


def leakage_probe(spark: SparkSession, root: str) -> DataFrame:
    """AUC of has_second_training as a score per label, and rates with and without the flag."""
    train = read_table(spark, root, "train_sessions")
    long = train.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("horizon"),
                        F.col("has_second_training").cast("double").alias("flag"),
                        F.col(LABELS[h]).alias("y"),
                    )
                    for h in HORIZONS
                ]
            )
        ).alias("r")
    ).select("r.*")
    long = long.filter(F.col("flag").isNotNull() & F.col("y").isNotNull())
    bound = 3 * table_rows(spark, root, "train_sessions")
    auc = roc_auc(long, ["horizon"], "flag", "y", bound=bound).select("horizon", "auc")
    rates = long.groupBy("horizon").agg(
        F.avg(F.when(F.col("flag") == 1, F.col("y").cast("double"))).alias("rate_flag1"),
        F.avg(F.when(F.col("flag") == 0, F.col("y").cast("double"))).alias("rate_flag0"),
    )
    return auc.join(rates, "horizon").select(
        F.col("horizon").cast("int").alias("horizon"), "auc", "rate_flag1", "rate_flag0"
    )


def _pairwise_auc_sql(source: str, group: str, score: str) -> str:
    """AUC by its pair definition; used only as an independent statement of the result."""
    return f"""
    SELECT p.{group} AS g, (sum(CASE WHEN p.{score} > n.{score} THEN 1.0
                                 WHEN p.{score} = n.{score} THEN 0.5 ELSE 0 END)
            / count(*)) AS auc
    FROM (SELECT * FROM {source} WHERE y = 1) p JOIN (SELECT * FROM {source} WHERE y = 0) n
      ON p.{group} = n.{group} GROUP BY p.{group}"""


_LEAK_ROWS = " UNION ALL ".join(
    f"SELECT {h} AS horizon, CAST(has_second_training AS DOUBLE) AS flag, {LABELS[h]} AS y "
    "FROM train_sessions WHERE has_second_training IS NOT NULL AND " + f"{LABELS[h]} IS NOT NULL"
    for h in HORIZONS
)
LEAKAGE_PROBE_SQL = f"""
WITH r AS ({_LEAK_ROWS}),
a AS ({_pairwise_auc_sql('r', 'horizon', 'flag')})
SELECT CAST(r.horizon AS INTEGER) AS horizon, any_value(a.auc) AS auc,
       avg(CASE WHEN flag = 1 THEN y END) AS rate_flag1, avg(CASE WHEN flag = 0 THEN y END) AS rate_flag0
FROM r LEFT JOIN a ON r.horizon = a.g GROUP BY r.horizon
"""


def trainer_reach_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Sessions (exact) and distinct farmers (HyperLogLog++, relative error ``rsd``) per trainer."""
    prior = read_table(spark, root, "prior_sessions")
    return (
        prior.filter(F.col("trainer").isNotNull())
        .groupBy("trainer")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.approx_count_distinct("farmer_name", rsd).cast("double").alias("farmers"),
        )
    )


def session_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Parsed date, weekday (-1 if unparseable) and month of every train and test session."""
    train, test = load_sessions(spark, root, "train", "test")
    s = hist.tag_sessions(train, test, ["ID", "training_day"])
    day = session_day(F.col("training_day"))
    return s.select(
        F.when(F.col("is_train") == 1, "train").otherwise("test").alias("split"),
        "ID",
        day.alias("day"),
        weekday_or_sentinel(day).alias("weekday"),
        F.month(day).cast("int").alias("month"),
    )


SESSION_CALENDAR_SQL = f"""
WITH s AS (SELECT 'train' AS split, ID, {_SQL_DAY} AS day FROM train_sessions
           UNION ALL SELECT 'test', ID, {_SQL_DAY} FROM test_sessions)
SELECT split, ID, day, CAST(coalesce(isodow(day) - 1, -1) AS INTEGER) AS weekday,
       CAST(month(day) AS INTEGER) AS month FROM s
"""


def session_topics(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalised topic piece of every train and test session, in order."""
    train, test = load_sessions(spark, root, "train", "test")
    s = hist.tag_sessions(train, test, ["ID", "topics_list"])
    return s.select(
        F.when(F.col("is_train") == 1, "train").otherwise("test").alias("split"),
        "ID",
        F.posexplode(raw_topic_pieces(F.col("topics_list"))).alias("pos", "_p"),
    ).select("split", "ID", F.col("pos").cast("int").alias("pos"), strip_space(F.col("_p")).alias("topic"))


SESSION_TOPICS_SQL = f"""
WITH s AS (SELECT 'train' AS split, ID, {_SQL_PIECES} AS p FROM train_sessions
           UNION ALL SELECT 'test', ID, {_SQL_PIECES} FROM test_sessions)
SELECT split, ID, CAST(i - 1 AS INTEGER) AS pos, p[i] AS topic
FROM (SELECT split, ID, p, unnest(range(1, len(p) + 1)) AS i FROM s)
"""


def monthly_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Monthly session volume and adoption rates per county over the history."""
    prior = read_table(spark, root, "prior_sessions")
    day = session_day(F.col("training_day"))
    return (
        prior.withColumn("_day", day)
        .filter(F.col("_day").isNotNull())
        .groupBy("county", month_text(F.col("_day")).alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), *hist.label_means())
    )


_RATES_SQL = (
    "avg(adopted_within_07_days) AS rate_07, avg(adopted_within_90_days) AS rate_90, "
    "avg(adopted_within_120_days) AS rate_120"
)
MONTHLY_ADOPTION_SQL = f"""
SELECT county, strftime(d, '%Y-%m') AS month, count(*) AS sessions, {_RATES_SQL}
FROM (SELECT *, {_SQL_DAY} AS d FROM prior_sessions) WHERE d IS NOT NULL GROUP BY 1, 2
"""


def weekday_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Adoption rates by weekday of the session (-1 for unparseable dates) over the history."""
    prior = read_table(spark, root, "prior_sessions")
    return prior.groupBy(weekday_or_sentinel(session_day(F.col("training_day"))).alias("weekday")).agg(
        F.count(F.lit(1)).alias("sessions"), *hist.label_means()
    )


WEEKDAY_ADOPTION_SQL = f"""
SELECT CAST(coalesce(isodow({_SQL_DAY}) - 1, -1) AS INTEGER) AS weekday, count(*) AS sessions, {_RATES_SQL}
FROM prior_sessions GROUP BY 1
"""


def label_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, invalid values, positives and nesting breaks of each label in prior and train."""
    prior, train = load_sessions(spark, root, "prior", "train")
    order = [LABELS[h] for h in HORIZONS]

    def one(df: DataFrame, split: str) -> DataFrame:
        aggs = []
        for i, lab in enumerate(order):
            y = F.col(lab)
            nxt = F.col(order[i + 1]) if i + 1 < len(order) else None
            breaks = (
                F.sum(F.when((y == 1) & (nxt == 0), 1).otherwise(0)).cast("long")
                if nxt is not None
                else F.lit(None).cast("long")
            )
            aggs.append(
                F.struct(
                    F.lit(lab).alias("label"),
                    F.sum(F.when(y.isNull(), 1).otherwise(0)).cast("long").alias("nulls"),
                    F.sum(F.when(y.isNotNull() & ~y.isin(0, 1), 1).otherwise(0)).cast("long").alias("invalid"),
                    F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("positives"),
                    breaks.alias("nesting_breaks"),
                )
            )
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*aggs).alias("labels"))
        return row.select(F.lit(split).alias("split"), "rows", F.explode("labels").alias("l")).select(
            "split", "l.label", "rows", "l.nulls", "l.invalid", "l.positives", "l.nesting_breaks"
        )

    return one(prior, "prior").unionByName(one(train, "train"))


def _label_check_sql() -> str:
    parts = []
    order = [LABELS[h] for h in HORIZONS]
    for split in ("prior", "train"):
        for i, lab in enumerate(order):
            nb = (
                f"CAST(count(*) FILTER (WHERE {lab} = 1 AND {order[i + 1]} = 0) AS BIGINT)"
                if i + 1 < len(order)
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{split}' AS split, '{lab}' AS label, count(*) AS rows, "
                f"count(*) FILTER (WHERE {lab} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {lab} IS NOT NULL AND {lab} NOT IN (0, 1)) AS invalid, "
                f"count(*) FILTER (WHERE {lab} = 1) AS positives, {nb} AS nesting_breaks "
                f"FROM {split}_sessions"
            )
    return " UNION ALL ".join(parts)


LABEL_CHECK_SQL = _label_check_sql()


def history_window_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Prior sessions per month dated on or after the first train session."""
    prior, train = load_sessions(spark, root, "prior", "train")
    cutoff = train.agg(F.min(session_day(F.col("training_day"))).alias("_cutoff"))
    day = session_day(F.col("training_day"))
    return (
        prior.withColumn("_day", day)
        .filter(F.col("_day").isNotNull())
        .crossJoin(F.broadcast(cutoff))
        .filter(F.col("_day") >= F.col("_cutoff"))
        .groupBy(month_text(F.col("_day")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col(LABELS[7]) == 1, 1).otherwise(0)).cast("long").alias("positives_07"),
        )
    )


HISTORY_WINDOW_OVERLAP_SQL = f"""
WITH c AS (SELECT min({_SQL_DAY}) AS cutoff FROM train_sessions),
p AS (SELECT {_SQL_DAY} AS d, adopted_within_07_days AS y FROM prior_sessions)
SELECT strftime(d, '%Y-%m') AS month, count(*) AS rows,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives_07
FROM p, c WHERE d IS NOT NULL AND d >= c.cutoff GROUP BY 1
"""

_OVERLAP_ENTITIES = (("farmer", "farmer_name"), ("trainer", "trainer"))


def _values(df: DataFrame, entities=_OVERLAP_ENTITIES) -> DataFrame:
    return hist.entity_rows(df, entities).distinct()


def cold_start_entities(spark: SparkSession, root: str) -> DataFrame:
    """Test farmers and trainers never seen in prior or train sessions (null is one value)."""
    prior, train, test = load_sessions(spark, root)
    history = _values(prior).unionByName(_values(train))
    # subtract is EXCEPT DISTINCT: null equals null, unlike a plain anti-join.
    return _values(test).subtract(history)


COLD_START_ENTITIES_SQL = """
WITH h AS (
  SELECT 'farmer' AS entity, farmer_name AS key FROM prior_sessions
  UNION SELECT 'farmer', farmer_name FROM train_sessions
  UNION SELECT 'trainer', trainer FROM prior_sessions
  UNION SELECT 'trainer', trainer FROM train_sessions
), t AS (
  SELECT 'farmer' AS entity, farmer_name AS key FROM test_sessions
  UNION SELECT 'trainer', trainer FROM test_sessions
)
SELECT entity, key FROM t EXCEPT SELECT entity, key FROM h
"""


def entity_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Members only in history, in both, and only in test, for farmers and trainers."""
    prior, train, test = load_sessions(spark, root)
    h = (
        _values(prior)
        .unionByName(_values(train))
        .select("entity", "key", F.lit(1).alias("h"), F.lit(0).alias("t"))
    )
    t = _values(test).select("entity", "key", F.lit(0).alias("h"), F.lit(1).alias("t"))
    members = h.unionByName(t).groupBy("entity", "key").agg(F.max("h").alias("h"), F.max("t").alias("t"))
    return members.groupBy("entity").agg(
        F.sum(F.when((F.col("h") == 1) & (F.col("t") == 0), 1).otherwise(0)).cast("long").alias("history_only"),
        F.sum(F.when((F.col("h") == 1) & (F.col("t") == 1), 1).otherwise(0)).cast("long").alias("shared"),
        F.sum(F.when((F.col("h") == 0) & (F.col("t") == 1), 1).otherwise(0)).cast("long").alias("test_only"),
    )


ENTITY_OVERLAP_SQL = " UNION ALL ".join(
    f"""SELECT '{e}' AS entity,
  (SELECT count(*) FROM (SELECT {c} FROM prior_sessions UNION SELECT {c} FROM train_sessions
                          EXCEPT SELECT {c} FROM test_sessions)) AS history_only,
  (SELECT count(*) FROM ((SELECT {c} FROM prior_sessions UNION SELECT {c} FROM train_sessions)
                          INTERSECT SELECT {c} FROM test_sessions)) AS shared,
  (SELECT count(*) FROM (SELECT {c} FROM test_sessions EXCEPT
                          (SELECT {c} FROM prior_sessions UNION SELECT {c} FROM train_sessions))) AS test_only"""
    for e, c in _OVERLAP_ENTITIES
)


def category_values(sessions: DataFrame, columns=BASELINE_CATEGORIES, keep=()) -> DataFrame:
    """Long form ``(keep..., column, value)`` with every value as text; nulls stay null."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("_p")
    return sessions.select(*keep, pairs).select(*keep, "_p.column", "_p.value")


def category_shift(spark: SparkSession, root: str) -> DataFrame:
    """Train against test frequency of each value of the baseline's eight categories."""
    train, test = load_sessions(spark, root, "train", "test")
    s = hist.tag_sessions(train, test, list(BASELINE_CATEGORIES))
    totals = s.agg(
        F.sum(F.col("is_train")).alias("_n_train"), F.sum(1 - F.col("is_train")).alias("_n_test")
    )
    counts = (
        category_values(s, keep=["is_train"])
        .groupBy("column", "value")
        .agg(
            F.sum(F.col("is_train")).cast("long").alias("train_rows"),
            F.sum(1 - F.col("is_train")).cast("long").alias("test_rows"),
        )
    )
    return counts.crossJoin(F.broadcast(totals)).select(
        "column",
        "value",
        "train_rows",
        "test_rows",
        F.try_divide(F.col("train_rows").cast("double"), F.col("_n_train")).alias("train_share"),
        F.try_divide(F.col("test_rows").cast("double"), F.col("_n_test")).alias("test_share"),
        (F.col("train_rows") == 0).alias("unseen_in_train"),
    )


def _category_shift_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT 1 AS t, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM train_sessions "
        f"UNION ALL SELECT 0, '{c}', CAST({c} AS VARCHAR) FROM test_sessions"
        for c in BASELINE_CATEGORIES
    )
    return f"""
WITH l AS ({longs}),
n AS (SELECT (SELECT count(*) FROM train_sessions) AS ntr, (SELECT count(*) FROM test_sessions) AS nte)
SELECT col AS "column", value, CAST(sum(t) AS BIGINT) AS train_rows, CAST(sum(1 - t) AS BIGINT) AS test_rows,
       sum(t) / any_value(n.ntr) AS train_share, sum(1 - t) / any_value(n.nte) AS test_share,
       sum(t) = 0 AS unseen_in_train
FROM l, n GROUP BY col, value
"""


CATEGORY_SHIFT_SQL = _category_shift_sql()


def topic_shift(spark: SparkSession, root: str) -> DataFrame:
    """Sessions teaching each topic in train against test, flagging topics new in test."""
    train, test = load_sessions(spark, root, "train", "test")
    s = hist.tag_sessions(train, test, ["topics_list"])
    totals = s.agg(F.sum("is_train").alias("_n_train"), F.sum(1 - F.col("is_train")).alias("_n_test"))
    counts = (
        s.select("is_train", F.explode(F.array_distinct(topic_pieces(F.col("topics_list")))).alias("topic"))
        .groupBy("topic")
        .agg(
            F.sum("is_train").cast("long").alias("train_rows"),
            F.sum(1 - F.col("is_train")).cast("long").alias("test_rows"),
        )
    )
    return counts.crossJoin(F.broadcast(totals)).select(
        "topic",
        "train_rows",
        "test_rows",
        F.try_divide(F.col("train_rows").cast("double"), F.col("_n_train")).alias("train_share"),
        F.try_divide(F.col("test_rows").cast("double"), F.col("_n_test")).alias("test_share"),
        (F.col("train_rows") == 0).alias("new_in_test"),
    )


TOPIC_SHIFT_SQL = f"""
WITH s AS (SELECT 1 AS t, ID, {_SQL_PIECES} AS p FROM train_sessions
           UNION ALL SELECT 0, ID, {_SQL_PIECES} FROM test_sessions),
d AS (SELECT DISTINCT t, ID, unnest(p) AS topic FROM s),
n AS (SELECT (SELECT count(*) FROM train_sessions) AS ntr, (SELECT count(*) FROM test_sessions) AS nte)
SELECT topic, CAST(sum(t) AS BIGINT) AS train_rows, CAST(sum(1 - t) AS BIGINT) AS test_rows,
       sum(t) / any_value(n.ntr) AS train_share, sum(1 - t) / any_value(n.nte) AS test_share,
       sum(t) = 0 AS new_in_test
FROM d, n GROUP BY topic
"""


def prior_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prior IDs seen more than once: copies, distinct versions, and whether labels disagree."""
    prior = read_table(spark, root, "prior_sessions")
    cols = prior.columns
    versions = prior.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    differ = None
    for lab in (LABELS[h] for h in HORIZONS):
        y = F.col(lab)
        d = (F.min(y) != F.max(y)) | ((F.count(y) > 0) & (F.count(y) < F.count(F.lit(1))))
        d = F.coalesce(d, F.lit(False))
        differ = d if differ is None else (differ | d)
    return (
        versions.groupBy("ID")
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            differ.alias("labels_differ"),
        )
        .filter(F.col("copies") > 1)
    )


PRIOR_DUPLICATE_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT * FROM prior_sessions),
c AS (SELECT ID, count(*) AS copies FROM prior_sessions GROUP BY ID HAVING count(*) > 1),
l AS (SELECT ID, count(*) AS label_versions FROM (SELECT DISTINCT ID, adopted_within_07_days,
        adopted_within_90_days, adopted_within_120_days FROM prior_sessions) GROUP BY ID)
SELECT c.ID, c.copies, (SELECT count(*) FROM v WHERE v.ID = c.ID) AS versions,
       l.label_versions > 1 AS labels_differ
FROM c JOIN l ON c.ID = l.ID
"""


def topic_terms(spark: SparkSession, root: str) -> DataFrame:
    """Total occurrences and document count of every word of the topic text over train and test."""
    train, test = load_sessions(spark, root, "train", "test")
    return term_stats(hist.tag_sessions(train, test, ["ID", "topics_list"]))


_SQL_TOKENS = "regexp_extract_all(lower(coalesce(topics_list, 'unknown')), '[\\pL\\pN_]+')"
TOPIC_TERMS_SQL = f"""
WITH d AS (SELECT 1 AS t, ID, {_SQL_TOKENS} AS tok FROM train_sessions
           UNION ALL SELECT 0, ID, {_SQL_TOKENS} FROM test_sessions),
o AS (SELECT t, ID, unnest(tok) AS term FROM d)
SELECT term, count(*) AS total, count(DISTINCT (t, ID)) AS docs FROM o GROUP BY term
"""


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every column of the combined train/test feature frame: categorical and kept."""
    from uptake.plans.features import feature_frame_columns

    train, test = load_sessions(spark, root, "train", "test")
    rows = feature_frame_columns(train, test)
    return spark.createDataFrame(rows, "column string, categorical boolean, kept boolean, reason string")
