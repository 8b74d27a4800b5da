"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b) that is
    not the smallest of its component.

    Alternates large-star and small-star steps: each links a node's neighbours to the
    smallest among them. The number of links never grows, and the steps needed grow
    with the logarithm of the number of nodes. Each step's links are written to the
    shared folder."""
    ordered = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = stored(links.where("a != b").select(*ordered).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root")).withColumn("root", F.least("root", "high"))
        # large star: every larger neighbour of a node points to the node's smallest one
        links = (links.join(smallest.withColumnRenamed("high", "low"), "low")
                 .select(F.col("root").alias("low"), "high").distinct())
        # small star: the smaller neighbours of a node, and the node, point to the smallest
        smallest = links.groupBy("high").agg(F.min("low").alias("root"))
        links = stored(links.join(smallest, "high")
                       .select(F.col("root").alias("low"), F.col("low").alias("high"))
                       .unionByName(smallest.select(F.col("root").alias("low"), "high"))
                       .where("low != high").distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
