"""Connected components of a graph of links, as joins and aggregations.

Alternating large-star and small-star steps (Kiveris et al., 2014) re-attach every node to the
smallest one known near it, which needs few rounds whatever the graph's shape. Each step takes a
minimum per node and joins it back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a, b) with a > b, from such links."""
    if large:  # every node hangs its larger neighbours on the smallest one near it
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = near.groupBy("a").agg(F.min("b").alias("m"))
        smallest = smallest.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = links.select(F.col("b").alias("node"), F.col("a").alias("v")).join(smallest, "node").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:  # every node hangs itself and its smaller neighbours on the smallest of them
        smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        moved = links.withColumnRenamed("a", "node").join(smallest, "node").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(smallest.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) of every linked node but the roots; ``root`` is its component's smallest node.

    ``links`` has integer columns a and b, in any order and number. Nodes without links have no row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    seen = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "component-links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
