"""Connected components of an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def _digest(links: DataFrame) -> tuple:
    """Count and a 128-bit checksum of a table of distinct links, in any order."""
    sums = [F.sum(F.xxhash64("a", "b", F.lit(k)).cast("decimal(38,0)")) for k in range(2)]
    return tuple(links.agg(F.count("*"), *sums).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node of ``edges`` (a, b).

    Each round links the larger neighbours of every node to its smallest
    neighbour, then its smaller ones, until every component is a star around
    its smallest node.  Only minima are aggregated, so a node with very many
    neighbours is no bottleneck.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (state := _digest(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).withColumn("m", F.least("n", "m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("n"))
        links = cut_lineage(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
