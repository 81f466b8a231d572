"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stored import stored


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link neighbours of each node a to its least one: the smaller neighbours and a itself, or the larger neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.where("b < a") if smaller else both
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = near.join(least, "a")
    if smaller:
        linked = near.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    else:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return linked.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` (long), the least node that it is connected with, for the links' columns a and b.

    Roots themselves and nodes without links have no row. Alternating large and small stars turn
    the graph into one star for each component; no step gathers a node's links in one place.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = stored(_stars(_stars(edges, False), True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
