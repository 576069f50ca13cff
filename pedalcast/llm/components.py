"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``id`` and ``component``.

    ``links`` holds two columns of node ids.  Each turn hangs the neighbours of every node under the
    smallest of them, first the larger neighbours, then the smaller ones, until all nodes hang
    directly under the root of their component.  The number of turns grows with the logarithm of the
    longest path.  Links of a node with itself, repeated links and nulls change nothing.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root")
    now = settle(now.distinct())
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).selectExpr("node", "least(node, least) AS least")
        hung = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hung = hung.distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        joined = hung.join(least, "node")
        after = joined.select("node", F.col("least").alias("root")).union(joined.where("root > least").select("root", "least"))
        after = settle(after.distinct())
        mark = [F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))]
        if after.agg(*mark).first() == now.agg(*mark).first():
            return after.toDF("id", "component")
        now = after
