"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every linked node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Paths
    shrink by about half each time.  The smallest neighbours are written out
    before they are joined, so that Spark can split a node with many links.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = pairs.filter("node <> low").distinct().checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        handed = both.join(_smallest(both), "node").filter("low > node")
        edges = handed.select(F.col("low").alias("node"), F.least("node", "smallest").alias("low")).distinct().checkpoint()
        smallest = _smallest(edges)
        handed = edges.join(smallest, "node").select(F.col("low").alias("node"), F.col("smallest").alias("low"))
        own = smallest.select("node", F.col("smallest").alias("low"))
        edges = handed.filter("node <> low").unionByName(own).distinct().checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.withColumnRenamed("low", "component").unionByName(roots.withColumn("component", F.col("node")))


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("low").alias("smallest")).checkpoint()

