"""Streaming tables: Parquet in, and after every micro-batch the whole current table out.

The checkpoint location records offsets and state, so a restarted query neither loses nor double-counts rows.
Each micro-batch publishes a new Parquet folder; readers take the newest complete one (Spark's ``_SUCCESS``
marker is written last), so they never see half a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from uptake.sources.storage import is_directory, list_names, path_exists


def parquet_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int = 64) -> DataFrame:
    """A stream over a folder of Parquet files, or over a single one (then its folder is watched for that name)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete table below ``out_dir``."""
    done = [n for n in list_names(spark, out_dir) if path_exists(spark, os.path.join(out_dir, n, "_SUCCESS"))]
    if not done:
        raise ValueError(f"nothing published under {out_dir}")
    return spark.read.parquet(os.path.join(out_dir, max(done)))


def publish_available(sums: DataFrame, checkpoint: str, out_dir: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the aggregated stream ``sums`` over everything available now and return the table then published.

    ``finish`` makes the published table of the current sums.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # A new folder per epoch attempt, so a repeated attempt never meets its own files.
        finish(batch).write.parquet(os.path.join(out_dir, f"{epoch_id:012d}-{uuid.uuid4().hex}"))

    query = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(sums.sparkSession, out_dir)
