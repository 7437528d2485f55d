"""Connected components of a graph given as a table of links.

Every round replaces the links by links to smaller nodes: first each node
hands its larger neighbours to the smallest node it knows, then each node
hands its smaller neighbours to the smallest of them.  Both steps are grouped
minimums and joins, so a node with very many links costs one partial minimum
per task and is never expanded into pairs.  Chains shrink by a factor each
round, so the number of rounds grows with the logarithm of their length, and
the loop ends only when nothing is left to hand down.  Each round is written to the
working folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import new_run_dir


def _handed_down(links: DataFrame) -> DataFrame:
    """`links` has rows (node, other); every other node is linked to the smallest of its node's group instead."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return links.join(lowest.select("node", F.least("node", "lowest").alias("lowest")), "node")


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _handed_down(both).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    down = _handed_down(larger.distinct())
    return (down.select(F.explode(F.array(F.struct("node", F.col("lowest").alias("other")),
                                          F.struct(F.col("other").alias("node"), F.col("lowest").alias("other")))).alias("l"))
            .select("l.*").where("node != other").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that `links`, two columns of equal type, ties to a smaller one.

    The component is named by its smallest node, which itself has no row, nor has a node without links.
    """
    spark = links.sparkSession
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    while True:
        path = new_run_dir(spark, "components")
        now.write.parquet(path)
        stored = spark.read.schema(now.schema).parquet(path)
        # Done when every node has one smaller node, which has none itself.
        above = stored.unionByName(stored.select(F.col("other").alias("node"), "other"))
        if not above.groupBy("node").agg((F.min("other") != F.max("other")).alias("open")).where("open").take(1):
            return stored.withColumnRenamed("other", "component")
        now = _round(stored)
