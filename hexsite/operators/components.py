"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; ``root`` is the smallest node of its component.

    Each round ties the larger neighbours of a node to the smallest one, then
    the smaller ones, so even long chains shrink to stars in few rounds.  No
    neighbourhood is gathered in one place: only its smallest node is.
    """
    checkpoint_root(links.sparkSession)

    def nearest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = nearest(both).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = nearest(edges)
        edges = (edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
