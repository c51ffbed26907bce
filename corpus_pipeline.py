"""From raw documents to training shards.

Each stage is a function of the session, the documents so far and the folder of tables. Its result is
written and read again as the next stage's documents, so a lost executor never costs a finished
stage. Rows keep all columns of ``documents``; the last stage adds ``shard``.

Decisions hold for a document's id and text together, so documents without an id, or with one that
others have too, are judged on their own; exact repeats of a row count as near duplicates, of which
one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import decontamination, language_id, mixing, near_dedup, postings, sharding
from uptake.operators import membership
from uptake.session import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows (id, doc): a key of the row and all its columns, whatever their names."""
    return docs.select(postings.row_key("doc_id", "text").alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def _sifted(docs: DataFrame, judged: DataFrame, once: bool = False) -> DataFrame:
    """``docs`` without the rows that ``judged``, with columns id and stays, turns away.

    Rows that aren't judged stay. Most of them are told by a bitmap and never shuffled. With ``once``,
    judged rows that are equal become one.
    """
    judged = stored(judged, "pipeline-judged")
    rows = postings.marked(_keyed(docs), judged.select("id"), "likely")
    rest = rows.filter("likely").join(judged, "id", "left").filter(F.coalesce("stays", F.lit(True)))
    if once:
        rest = rest.dropDuplicates(["id"])
    return rows.filter("NOT likely").select("doc.*").unionByName(rest.select("doc.*"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without letters go."""
    model = language_id.train(docs)
    if model is None:  # no document names its language, so only the letters decide
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    keyed = docs.select(postings.row_key("doc_id", "text").alias("row"), "text")
    found = language_id.identify(keyed, model, doc_id="row")
    unknown = found.filter(F.col("lang_pred") == language_id.UNKNOWN).select(F.col("doc_id").alias("id")).distinct()
    return _sifted(docs, unknown.withColumn("stays", F.lit(False)))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keys = near_dedup.group_rows(docs).groupBy(F.col("row_key").alias("id")).agg(F.bool_or("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
    return _sifted(docs, keys.filter("NOT stays OR rows > 1").select("id", "stays"), once=True)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    items = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    hits = decontamination.benchmark_hits(docs, items).select(F.col("row_key").alias("id"))
    return _sifted(docs, hits.withColumn("stays", F.lit(False)))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Bitmaps tell how often for most documents, so only the texts of the others may be shuffled.
    """
    keyed = docs.select(postings.row_key("doc_id", "text").alias("row"), "source", "text")
    copies = mixing.take_copies(keyed, doc_id="row").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "copies")
    taken = membership.valued(_keyed(docs), stored(copies, "pipeline-copies"), "id", "copies", range(mixing.MOST_COPIES + 1))
    return taken.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard``, which replaces a column of that name."""
    return sharding.assign(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` in ``sf_dir`` through all stages."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
