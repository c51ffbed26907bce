"""Session-level helpers: the shared checkpoint folder, scratch folders and stored intermediate tables."""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_stored_at: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it. A local session without the setting uses a
    folder under ``/tmp``; on a cluster that would scatter the files over the machines, so there
    the missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join("/tmp", "uptake-checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``purpose``."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps then start from the written rows instead of repeating the plan behind them, an
    executor's loss costs nothing that was finished, and the planner knows the table's true size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored_at[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing will read it again."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored_at.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
