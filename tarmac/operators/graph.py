"""Connected components of graphs that may have more links than any one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stage


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to the smallest of them.

    With ``both_ways`` only larger neighbours move, otherwise only smaller ones and the node.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("node").alias("smaller"), F.col("smaller").alias("node")))
    smallest = links.groupBy("node").agg(F.min("smaller").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = links.join(smallest, "node")
    if both_ways:
        moved = moved.where("smaller > node").select(F.col("smaller").alias("node"), F.col("least").alias("smaller"))
    else:
        own = smallest.select("node", F.col("least").alias("smaller"))
        moved = moved.select(F.col("smaller").alias("node"), F.col("least").alias("smaller")).unionByName(own)
    return moved.where("node <> smaller").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (two columns of ids): node, component (its smallest node).

    Alternates the large-star and small-star steps until each component is a star around its
    smallest node.  The number of passes grows with the logarithm of the longest path.  Links with
    a null end and links of a node to itself are ignored.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller"))
    links = stage(links.distinct(), "component-links")
    seen = None
    while True:
        links = stage(_towards_smallest(_towards_smallest(links, True), False), "component-links")
        # The links are a set, so their count and hash sum tell whether a pass changed any.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "smaller").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("smaller").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("smaller").alias("component")).unionByName(roots)
