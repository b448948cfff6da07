"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import ready, stored


def _move_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("other", "node"))
    smallest = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                      .select("node", F.least("node", "least").alias("least")))
    return both.where("other > node").join(smallest.hint("merge"), "node").select(F.col("other").alias("node"),
                                                                  F.col("least").alias("other")).distinct()


def _move_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    smallest = stored(links.groupBy("node").agg(F.min("other").alias("least")))
    moved = links.join(smallest.hint("merge"), "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(smallest).where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; direction, repeats, links
    of a node to itself and links with a null end don't matter. Returns
    ``node, component`` for every node that is not the smallest of its component.

    Two steps take turns until each component is a star around its smallest
    node: all larger neighbours of a node move to its smallest neighbour, then
    all smaller ones do. A step groups and joins by node, so the links of a hub
    are pre-aggregated and split over tasks, and the number of links doesn't grow.
    """
    ready(links)
    links = links.toDF("a", "b").where("a != b")
    stars = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    while True:
        shared = stars.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
        chained = stars.join(stars.select(F.col("node").alias("other")).hint("merge"), "other", "left_semi").select("node")
        if shared.union(chained).isEmpty():
            return stars.toDF("node", "component")
        stars = stored(_move_smaller(stored(_move_larger(stars))))
