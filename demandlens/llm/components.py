"""Connected components of a large graph, by joins and small aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a long, b long), named by their
    smallest node: one row (node, component) for each linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step
    keeps components intact and turns them into stars around their smallest
    node after a number of rounds that grows with the logarithm of their size.
    Links live in the checkpoint folder between rounds, never on the driver.
    """
    edges = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while size[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a")
        edges = cut_lineage(small.select("b", "m").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(below.select("a", F.col("m").alias("b"))).distinct())
        before, size = size, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
