"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.sources.intermediate import stored


def _to_lowest(links: DataFrame, with_node: bool) -> DataFrame:
    """Joins each node's neighbours, and the node if asked, to the lowest of them all."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("lowest", "node"))
    joined = links.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    if with_node:
        joined = joined.union(lowest.select("node", F.col("lowest").alias("other")))
    return joined.where("node > other").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's lowest node.

    ``links`` has two columns of one ordered type, ``node`` and ``other``; rows may repeat.
    Each round hangs every node's larger neighbours on the lowest one it knows, then
    its smaller ones, so chains shrink to stars in a number of rounds that grows with
    the logarithm of their length. The links of a round are written before the next.
    """
    links = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node > other").distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if mark == before or mark[0] == 0:
            return links.withColumnRenamed("other", "root")
        before = mark
        both = links.union(links.select("other", "node"))
        larger = _to_lowest(both, with_node=False)
        links = stored(_to_lowest(larger, with_node=True), "links")
