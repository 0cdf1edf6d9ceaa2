"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.tables import land


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node next to it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.filter("b < a")
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("a", "m").alias("m"))
    moved = near.join(smallest, F.col("a") == F.col("hub"))
    pointed = moved.filter("b > a") if larger else moved
    out = pointed.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(smallest.select(F.col("hub").alias("a"), F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """One row (node, component) per node of the links (a, b); a component is its smallest node.

    Alternating star steps shrink every component to a star around its smallest
    node in a number of rounds logarithmic in its size.  Only links are ever
    moved; a node with very many of them is a join key that Spark can split.
    """
    links, before = land(links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        count = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if count == before or not count["n"]:
            break
        links, before = land(_star(land(_star(links, larger=True), "links"), larger=False), "links"), count
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
