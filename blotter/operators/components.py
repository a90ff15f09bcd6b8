"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the component's smallest node.

    ``links`` has two columns of comparable ids without NULLs. Alternates large
    and small stars, which ends after about log2(longest path) passes; each pass
    is stored, so a lost executor repeats one pass at most.
    """
    links = materialize(links.toDF("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen or not found[0]:
            return links.toDF("node", "root")
        seen = found
        links = materialize(_small_star(_large_star(links)).distinct())
