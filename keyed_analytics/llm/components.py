"""Connected components of a graph given as a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.session import work_root


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Replace every link (``a``, ``b``) by one from ``b`` to the smallest neighbour of ``a``, and one from ``a``."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("to", "b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with a link.

    ``links`` has two numeric columns ``a`` and ``b``. Each round hangs larger neighbours, then
    smaller ones, on the smallest neighbour of a node, until every component is a star around
    its smallest node; rounds grow with the logarithm of a component's width. Each round is
    checkpointed. Links of a node to itself are ignored.
    """
    work_root(links.sparkSession)
    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a <> b").select(down.alias("_l")).select("_l.*").distinct().checkpoint()
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        outward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = _toward_smallest(outward.where("a <> b").distinct()).checkpoint()
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = found
