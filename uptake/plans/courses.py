"""Planning what to teach next, from what groups with similar interests took up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.schema import LABELS
from uptake.session import stored
from uptake.sources import load_sessions

COURSES_A_GROUP = 3
_EDGES = r"""^[\s\[\]'"]+|[\s\[\]'"]+$"""


def course_names(topics: Column) -> Column:
    """The courses of a session's topic text: lower-case pieces without brackets, quotes and outer white space."""
    return F.filter(F.transform(F.split(F.lower(topics), ",", -1), lambda c: F.regexp_replace(c, _EDGES, "")), lambda c: c != "")


def plan_courses(sessions: DataFrame, group: str = "group_name", label: str = LABELS[120], courses: int = COURSES_A_GROUP) -> DataFrame:
    """``group, rank, course, score``: the courses a group hasn't had that best match those it took up.

    Two courses are similar if many of the groups that took up one took up the other, too (cosine). Sessions are
    reduced to one row per group and course first, so neither a group's size nor repeated rows matter later on,
    and no group has more rows than there are courses. These rows are brought together by group once, and its
    scores are added up and compared where they are. Similarities add up as decimals, whose sum doesn't depend
    on the order, so equal scores tie.
    """
    taught = sessions.filter(F.col(group).isNotNull()).select(F.col(group).alias("_group"), F.explode(course_names(F.col("topics_list"))).alias("course"), F.coalesce(F.col(label) == 1, F.lit(False)).alias("_y"))
    had = stored(taught.groupBy("_group", "course").agg(F.max("_y").alias("_took")), "courses-had")
    took = had.filter("_took")
    groups = took.groupBy("course").agg(F.count(F.lit(1)).alias("_n"))
    lists = took.groupBy("_group").agg(F.collect_list("course").alias("_courses"))
    pairs = lists.select(F.explode("_courses").alias("course"), "_courses").select("course", F.explode("_courses").alias("_other"))
    both = pairs.groupBy("course", "_other").agg(F.count(F.lit(1)).alias("_both"))
    sizes = both.join(groups, "course").join(groups.select(F.col("course").alias("_other"), F.col("_n").alias("_m")), "_other")
    cosine = F.col("_both") / F.sqrt(F.col("_n").cast("double") * F.col("_m"))
    # A course that was taken up counts for all similar ones; any course that a group had rules itself out.
    itself = F.col("course") == F.col("_other")
    counts = F.explode(F.when(itself, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("_took")
    similar = stored(sizes.select("course", "_other", F.when(itself, 0).otherwise(cosine).cast("decimal(20,18)").alias("_similarity"), itself.alias("_had"), counts), "course-similarities")
    by_group = had.withColumnRenamed("course", "_other").repartition("_group").join(similar, ["_other", "_took"])
    scores = by_group.groupBy("_group", "course").agg(F.round(F.sum("_similarity"), 9).cast("double").alias("score"), F.max("_had").alias("_had"))
    best = Window.partitionBy("_group").orderBy(F.desc("score"), "course")
    ranked = scores.filter("score > 0 AND NOT _had").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= courses)
    return ranked.select(F.col("_group").alias(group), "rank", "course", "score")


def next_course_plan(spark: SparkSession, root: str) -> DataFrame:
    """Three courses for each farmer group, judged by what all groups took up in the labelled seasons."""
    prior, train = (t.select("group_name", "topics_list", LABELS[120]) for t in load_sessions(spark, root, "prior", "train"))
    return plan_courses(prior.unionByName(train))


NEXT_COURSE_PLAN_SQL = r"""
WITH s AS (
  SELECT group_name AS g, unnest(string_split(lower(topics_list), ',')) AS piece, adopted_within_120_days AS y
  FROM (SELECT group_name, topics_list, adopted_within_120_days FROM prior_sessions
        UNION ALL SELECT group_name, topics_list, adopted_within_120_days FROM train_sessions)
  WHERE group_name IS NOT NULL
), courses AS (SELECT g, regexp_replace(piece, '^[\s\[\]''"]+|[\s\[\]''"]+$', '', 'g') AS c, y FROM s),
had AS (SELECT g, c, coalesce(max(y = 1), FALSE) AS took FROM courses WHERE c <> '' GROUP BY g, c),
took AS (SELECT g, c FROM had WHERE took),
n AS (SELECT c, count(*) AS n FROM took GROUP BY c),
pairs AS (SELECT a.c, b.c AS d, count(*) AS n FROM took a JOIN took b ON a.g = b.g GROUP BY a.c, b.c),
alike AS (SELECT p.c, p.d, p.n / sqrt(a.n * b.n) AS w FROM pairs p JOIN n a ON p.c = a.c JOIN n b ON p.d = b.c),
scores AS (
  SELECT t.g, w.c, round(sum(w.w ORDER BY w.d), 9) AS score FROM took t JOIN alike w ON t.c = w.d
  WHERE NOT EXISTS (SELECT 1 FROM had h WHERE h.g = t.g AND h.c = w.c) GROUP BY t.g, w.c
)
SELECT g AS group_name, CAST(row_number() OVER (PARTITION BY g ORDER BY score DESC, c) AS INTEGER) AS rank, c AS course, score
FROM scores QUALIFY rank <= 3
"""
