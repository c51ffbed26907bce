"""Names, horizons and declared schemas of the session tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Forecast horizons in days, the label column of each, and the two-digit tag used in feature names.
HORIZONS = (7, 90, 120)
LABELS = {
    7: "adopted_within_07_days",
    90: "adopted_within_90_days",
    120: "adopted_within_120_days",
}
TAGS = {7: "07", 90: "90", 120: "120"}

# History entities: (entity name, key column of the session table).
ENTITIES = (("farmer", "farmer_name"), ("trainer", "trainer"), ("group", "group_name"))

# The baseline's eight categorical inputs (belong_to_cooperative is an integer category).
BASELINE_CATEGORIES = (
    "gender",
    "registration",
    "age",
    "trainer",
    "belong_to_cooperative",
    "county",
    "subcounty",
    "ward",
)

_SESSION_FIELDS = [
    ("ID", T.StringType()),
    ("farmer_name", T.StringType()),
    ("trainer", T.StringType()),
    ("group_name", T.StringType()),
    ("training_day", T.StringType()),
    ("topics_list", T.StringType()),
    ("gender", T.StringType()),
    ("registration", T.StringType()),
    ("age", T.StringType()),
    ("belong_to_cooperative", T.IntegerType()),
    ("county", T.StringType()),
    ("subcounty", T.StringType()),
    ("ward", T.StringType()),
    ("registration_date", T.StringType()),
    ("has_second_training", T.IntegerType()),
]
_LABEL_FIELDS = [(LABELS[h], T.IntegerType()) for h in HORIZONS]

# Labelled sessions (prior history and the training season).
SESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _SESSION_FIELDS + _LABEL_FIELDS])
# Unlabelled sessions (the season to forecast).
TEST_SESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _SESSION_FIELDS])

OUTCOME_SCHEMA = T.StructType(
    [T.StructField("ID", T.StringType(), True)] + [T.StructField(n, t, True) for n, t in _LABEL_FIELDS]
)

SUBMISSION_COLUMNS = ["ID"] + [f"Target_{TAGS[h]}_{m}" for h in HORIZONS for m in ("AUC", "LogLoss")]
SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("ID", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in SUBMISSION_COLUMNS[1:]]
)

MODEL_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType(), True),
        T.StructField("horizon", T.IntegerType(), True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("seed", T.IntegerType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("primary_score", T.DoubleType(), True),
        T.StructField("secondary_score", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "prior_sessions": SESSION_SCHEMA,
    "train_sessions": SESSION_SCHEMA,
    "test_sessions": TEST_SESSION_SCHEMA,
    "test_outcomes": OUTCOME_SCHEMA,
    "submission_template": SUBMISSION_SCHEMA,
    "model_scores": MODEL_SCORE_SCHEMA,
}
