"""The session feature table and the encoder jobs behind it.

``build_features`` is the whole feature stage: stack train and test, join the prior-only history
rates (global fallback), derive the weekday and topic count, add 50 TF-IDF terms fitted on train
and test together, replace categorical strings by sorted label codes, apply the leakage rule and
fill remaining nulls with -999. The result is one row per session keyed by ``(is_train, ID)``,
so rows never depend on position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions import session_day, topic_count, weekday_or_sentinel
from uptake.functions.text import topic_column
from uptake.operators import encoders
from uptake.operators import history as hist
from uptake.operators import tfidf
from uptake.operators.folds import N_FOLDS, assign_folds
from uptake.schema import BASELINE_CATEGORIES, HORIZONS, LABELS
from uptake.session import stored
from uptake.sources import load_sessions, read_table
from uptake.sources.tables import table_rows

# Never features: identifiers, the group key, topic text, the tag, the outcome leak and labels.
EXPLICIT_DROPS = ("ID", "farmer_name", "is_train", "topics", "topics_list", "has_second_training") + tuple(
    LABELS[h] for h in HORIZONS
)
# String columns that are identifiers or text, not categories.
NON_CATEGORICAL = ("ID", "farmer_name", "topics", "topics_list")
KEEP_DATE_LIKE = ("training_day_of_week",)
MISSING_NUMBER = -999.0
POSITIVE_WEIGHT = 15.0


def leakage_decision(name: str) -> tuple[bool, str | None]:
    """Whether the leakage rule keeps column ``name``, and why not."""
    if name in EXPLICIT_DROPS:
        return False, "explicit"
    low = name.lower()
    if ("day" in low or "date" in low) and name not in KEEP_DATE_LIKE:
        return False, "date_like"
    return True, None


def engineered_columns(vocabulary_size: int = tfidf.VOCABULARY_SIZE) -> list[str]:
    return hist.encoding_columns() + ["training_day_of_week", "topic_count"] + [
        f"tfidf_{i}" for i in range(vocabulary_size)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in NON_CATEGORICAL
    ]


def feature_frame_columns(train: DataFrame, test: DataFrame) -> list[tuple[str, bool, bool, str | None]]:
    """``(column, categorical, kept, reason)`` for every column of the combined feature frame."""
    types = {}
    for f in list(train.schema.fields) + list(test.schema.fields):
        types.setdefault(f.name, f.dataType)
    names = list(types) + ["is_train"] + engineered_columns()
    rows = []
    for name in names:
        dtype = types.get(name)
        categorical = isinstance(dtype, T.StringType) and name not in NON_CATEGORICAL
        kept, reason = leakage_decision(name)
        rows.append((name, categorical, kept, reason))
    return rows


def combined_sessions(train: DataFrame, test: DataFrame) -> DataFrame:
    return hist.tag_sessions(train, test)


def build_features(
    prior: DataFrame,
    train: DataFrame,
    test: DataFrame,
    vocabulary_size: int = tfidf.VOCABULARY_SIZE,
) -> tuple[DataFrame, list[str]]:
    """Feature table keyed by ``(is_train, ID)`` with ``farmer_name`` and labels kept aside.

    Returns the table and the ordered list of feature columns.
    """
    combined = combined_sessions(train, test)
    encoded = hist.target_encode(combined, prior)
    # Steps whose input column is absent are skipped; the topic text may be named either way.
    if "training_day" in encoded.columns:
        encoded = encoded.withColumn("training_day_of_week", weekday_or_sentinel(session_day(F.col("training_day"))))
    topics = topic_column(encoded.columns)
    if topics is not None:
        encoded = encoded.withColumn("topic_count", topic_count(F.col(topics)))
        docs = combined.select("is_train", "ID", F.col(topics).alias("topics_list"))
        vocab = tfidf.collect_vocabulary(tfidf.fit_vocabulary(docs, vocabulary_size))
        encoded = tfidf.with_tfidf(encoded, topics, vocab, "_tfidf", vocabulary_size).select(
            "*", *[F.col("_tfidf")[i].alias(f"tfidf_{i}") for i in range(vocabulary_size)]
        ).drop("_tfidf")

    # Date-like strings are dropped by the leakage rule, so they are never encoded.
    cats = [c for c in categorical_columns(combined) if leakage_decision(c)[0]]
    codes = encoders.fit_label_codes(combined, cats, bound=len(cats) * (train.count() + test.count()))
    coded = encoders.apply_codes(encoded, stored(codes, "label-codes"), cats)

    numbers = (T.NumericType, T.BooleanType)
    kept = [f.name for f in coded.schema if leakage_decision(f.name)[0] and isinstance(f.dataType, numbers)]
    side = ["is_train", "ID", "farmer_name"] + [LABELS[h] for h in HORIZONS if LABELS[h] in coded.columns]
    table = coded.select(
        *side, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(c) for c in kept]
    )
    return table, kept


def tfidf_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 50-term topic vocabulary with document frequencies and smoothed IDF."""
    train, test = load_sessions(spark, root, "train", "test")
    return tfidf.fit_vocabulary(hist.tag_sessions(train, test, ["ID", "topics_list"]))


_SQL_TOKENS = "regexp_extract_all(lower(coalesce(topics_list, 'unknown')), '[\\pL\\pN_]+')"
TFIDF_VOCABULARY_SQL = f"""
WITH d AS (SELECT 1 AS t, ID, {_SQL_TOKENS} AS tok FROM train_sessions
           UNION ALL SELECT 0, ID, {_SQL_TOKENS} FROM test_sessions),
o AS (SELECT t, ID, unnest(tok) AS term FROM d),
s AS (SELECT term, count(*) AS total, count(DISTINCT (t, ID)) AS docs FROM o GROUP BY term),
top AS (SELECT * FROM s ORDER BY total DESC, term LIMIT 50),
n AS (SELECT count(*) AS n FROM d)
SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, term, total, docs,
       ln((1 + n.n) / (1 + docs)) + 1 AS idf
FROM top, n
"""


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Fifty L2-normalised TF-IDF topic features for every train and test session."""
    train, test = load_sessions(spark, root, "train", "test")
    docs = hist.tag_sessions(train, test, ["ID", "topics_list"])
    vocab = tfidf.collect_vocabulary(tfidf.fit_vocabulary(docs))
    return tfidf.with_tfidf(docs, "topics_list", vocab, "tfidf").select("is_train", "ID", "tfidf")


def category_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent train value of each baseline category, used to fill missing values."""
    return encoders.fit_modes(read_table(spark, root, "train_sessions"), BASELINE_CATEGORIES)


CATEGORY_MODES_SQL = " UNION ALL ".join(
    f"""(SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS mode, count(*) AS rows FROM train_sessions
     WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""
    for c in BASELINE_CATEGORIES
)


def one_hot_slots(train: DataFrame, test: DataFrame, columns=BASELINE_CATEGORIES, bound: int | None = None) -> DataFrame:
    """``split, ID, column, value, slot`` for the baseline categories (mode-filled, unseen -> null)."""
    modes = encoders.fit_modes(train, columns)
    s = hist.tag_sessions(train, test, ["ID", *columns])
    long = encoders.long_values(s, columns, keep=["is_train", "ID"])
    filled = encoders.fill_with_modes(long, modes)
    slots = encoders.fit_one_hot(filled.filter(F.col("is_train") == 1), bound=bound)
    return filled.join(slots, ["column", "value"], "left").select(
        F.when(F.col("is_train") == 1, "train").otherwise("test").alias("split"), "ID", "column", "value", "slot"
    )


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """One-hot positions of the baseline's eight categories for train and test sessions."""
    train, test = load_sessions(spark, root, "train", "test")
    return one_hot_slots(train, test, bound=len(BASELINE_CATEGORIES) * table_rows(spark, root, "train_sessions"))


def _one_hot_sql() -> str:
    parts = []
    for c in BASELINE_CATEGORIES:
        order = "CAST(v AS INTEGER)" if c == "belong_to_cooperative" else "v"
        fill = f"""coalesce(CAST({c} AS VARCHAR), (SELECT mode FROM m WHERE "column" = '{c}'))"""
        parts.append(
            f"""SELECT s.split, s.ID, '{c}' AS "column", s.v AS value, k.slot FROM
  (SELECT 'train' AS split, ID, {fill} AS v FROM train_sessions
   UNION ALL SELECT 'test', ID, {fill} FROM test_sessions) s
  LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY {order}) - 1 AS INTEGER) AS slot
             FROM (SELECT DISTINCT {fill} AS v FROM train_sessions)) k ON s.v = k.v"""
        )
    return f"WITH m AS ({CATEGORY_MODES_SQL})\n" + "\nUNION ALL\n".join(parts)


ONE_HOT_CATEGORIES_SQL = _one_hot_sql()

LABEL_CODE_COLUMNS = ("trainer", "group_name", "gender", "registration", "age", "county", "subcounty", "ward")


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sorted integer codes of the categorical strings reaching the boosted models."""
    train, test = load_sessions(spark, root, "train", "test")
    s = hist.tag_sessions(train, test, list(LABEL_CODE_COLUMNS))
    bound = len(LABEL_CODE_COLUMNS) * table_rows(spark, root, "train_sessions", "test_sessions")
    return encoders.fit_label_codes(s, LABEL_CODE_COLUMNS, bound=bound)


LABEL_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT coalesce({c}, 'nan') AS v FROM
      (SELECT {c} FROM train_sessions UNION ALL SELECT {c} FROM test_sessions))"""
    for c in LABEL_CODE_COLUMNS
)


def class_weights(spark: SparkSession, root: str, positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Boosted (positives x15) and class-balanced weights per train row and horizon."""
    train = read_table(spark, root, "train_sessions")
    long = train.select(
        "ID",
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(LABELS[h]).alias("label")) for h in HORIZONS])).alias("r"),
    ).select("ID", "r.horizon", "r.label")
    long = long.filter(F.col("label").isNotNull())
    sizes = long.groupBy("horizon").agg(F.count(F.lit(1)).alias("_n"))
    per_class = long.groupBy("horizon", "label").agg(F.count(F.lit(1)).alias("_nl"))
    # Both tables have at most one row per (horizon, label): bounded by the horizon count.
    w = long.join(F.broadcast(sizes), "horizon").join(F.broadcast(per_class), ["horizon", "label"])
    return w.select(
        "ID",
        F.col("horizon").cast("int").alias("horizon"),
        F.col("label").cast("int").alias("label"),
        encoders.class_weight_columns("label", positive_weight).alias("boosted_weight"),
        (F.col("_n") / (2.0 * F.col("_nl"))).alias("balanced_weight"),
    )


CLASS_WEIGHTS_SQL = f"""
WITH l AS ({" UNION ALL ".join(f"SELECT ID, {h} AS horizon, {LABELS[h]} AS label FROM train_sessions WHERE {LABELS[h]} IS NOT NULL" for h in HORIZONS)})
SELECT ID, CAST(horizon AS INTEGER) AS horizon, CAST(label AS INTEGER) AS label,
       CASE WHEN label = 1 THEN 15.0 ELSE 1.0 END AS boosted_weight,
       (count(*) OVER (PARTITION BY horizon)) / (2.0 * count(*) OVER (PARTITION BY horizon, label)) AS balanced_weight
FROM l
"""


def horizon_rows(train: DataFrame, keep=("ID", "farmer_name")) -> DataFrame:
    """Long form: one row per (train row, horizon) with a known label ``y``."""
    long = train.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(LABELS[h]).alias("y")) for h in HORIZONS])).alias("r"),
    ).select(*keep, F.col("r.horizon").cast("int").alias("horizon"), "r.y")
    return long.filter(F.col("y").isNotNull())


def stratified_group_folds(spark: SparkSession, root: str, k: int = N_FOLDS) -> DataFrame:
    """15 folds per horizon that never split a farmer and spread positives evenly."""
    train = read_table(spark, root, "train_sessions")
    rows = horizon_rows(train)
    bound = len(HORIZONS) * table_rows(spark, root, "train_sessions")
    return assign_folds(rows, "farmer_name", "y", strata=["horizon"], k=k, bound=bound).select("horizon", "ID", "fold")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model input table: one row per train and test session, keyed by ``(is_train, ID)``,
    with ``farmer_name`` and the labels kept aside, then every feature the boosted models read."""
    prior, train, test = load_sessions(spark, root)
    table, _ = build_features(prior, train, test)
    return table
