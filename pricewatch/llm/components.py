"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_lowest(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _lowest(down)
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns u, v) to the lowest node it reaches.

    Returns node, root for all nodes but the roots themselves. Links are
    rewritten into stars around the lowest nodes until nothing changes; the
    number of passes grows with the logarithm of the nodes. Each pass is
    written to the shared folder, so no plan or lineage builds up.
    """
    def tidy(edges: DataFrame) -> DataFrame:
        return stored(edges.where(F.col("u") != F.col("v")).distinct(), "components")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = tidy(links.select("u", "v"))
    before, now = None, state(edges)
    while now != before and now[0]:
        edges = tidy(_small_star(tidy(_large_star(edges))))
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
