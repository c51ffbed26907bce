"""Allow or block web addresses, by rules first and a trained classifier for the rest.

A rule names a host and the beginning of a path, like ``example.org/news/``. It holds for the host
and all its subdomains; the longest rule that fits an address decides. Addresses that no rule fits
are judged by logistic regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses. Everything runs as DataFrame operations and MLlib stages.

Defined cases: an address that is null or has no ``://`` has an empty host and path, which no rule
fits; when the labelled addresses have a single verdict, that one is given, and ``allow`` when there
are none.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
NGRAM = 3
FEATURES = 1 << 14
TRAINING_ROWS = 2000  # labelled addresses the classifier learns from, at most


class Rule(NamedTuple):
    where: str
    verdict: str


# The house rules for crawled pages.
PAGE_RULES = (
    Rule("org/", ALLOW),
    Rule("example.org/es/", BLOCK),
    Rule("example.org/en/1", BLOCK),
    Rule("com/fr/", ALLOW),
    Rule("com/de/", BLOCK),
)

URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), split AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(r, v) AS (
  VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')
)
SELECT page_id, host, path, arg_max(r, length(r)) AS rule, arg_max(v, length(r)) AS rule_verdict
FROM split LEFT JOIN rules
  ON ('.' || host) LIKE ('%.' || split_part(r, '/', 1)) AND starts_with(path, substr(r, strpos(r, '/')))
GROUP BY ALL
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and the path up to the query or fragment."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _decided(rules: tuple[Rule, ...], answer: str) -> Column:
    """The ``answer`` field of the longest rule that fits columns host and path, or null."""
    value = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.where), r.where)):
        host, slash, path = rule.where.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        value = F.when(fits, getattr(rule, answer)).otherwise(value)
    return value


def ngrams(addresses: DataFrame) -> DataFrame:
    """Add ``features``: which hashed n-grams the columns host and path hold."""
    out = addresses
    for part in ("host", "path"):
        chars = F.split(F.concat(F.lit("<"), part, F.lit(">")), "")
        out = NGram(n=NGRAM, inputCol=f"{part}_chars", outputCol=f"{part}_grams").transform(out.withColumn(f"{part}_chars", chars))
    # Path n-grams are marked, so that the same characters count apart in host and path.
    out = out.withColumn("grams", F.concat("host_grams", F.transform("path_grams", lambda gram: F.concat(F.lit("/"), gram))))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(out)
    return hashed.drop("host_chars", "path_chars", "host_grams", "path_grams", "grams")


def train(labelled: DataFrame) -> LogisticRegressionModel | str:
    """A model from columns host, path and verdict; the verdict itself when all rows share one.

    An address counts once, however often it was crawled.
    """
    addresses = labelled.select("host", "path", "verdict").distinct()
    sample = addresses.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_ROWS)
    rows = ngrams(sample).select("features", F.when(F.col("verdict") == BLOCK, 1.0).otherwise(0.0).alias("label")).persist()
    try:
        seen = [r[0] for r in rows.select("label").distinct().collect()]
        if len(seen) < 2:
            return BLOCK if seen == [1.0] else ALLOW
        return LogisticRegression(regParam=0.01, maxIter=50).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, rules: tuple[Rule, ...], labelled: DataFrame | None = None, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Columns page_id, host, path, rule and verdict.

    ``labelled`` has columns host, path and verdict. Without it, the pages that a rule decides are
    the labelled addresses.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = parts.withColumns({"rule": _decided(rules, "where"), "verdict": _decided(rules, "verdict")})
    model = train(ruled.filter("verdict IS NOT NULL") if labelled is None else labelled)
    if isinstance(model, str):
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(model)))
    judged = model.transform(ngrams(ruled))
    learned = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, by their address."""
    return judge(spark.read.parquet(os.path.join(folder, "pages.parquet")), PAGE_RULES)
