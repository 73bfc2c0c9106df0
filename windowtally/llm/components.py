"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowtally.llm.tables import stored


def _to_smallest(links: DataFrame, both_sides: bool) -> DataFrame:
    """Point neighbours of each node at its smallest neighbour.

    ``both_sides``: the node's larger neighbours are moved (large star), else
    its smaller ones and the node itself (small star). ``links`` run from a
    larger ``node`` to a smaller ``other``.
    """
    if both_sides:
        near = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        moved = near.join(least, "node").where("other > node").select(F.col("other").alias("node"), "least")
    else:
        least = links.groupBy("node").agg(F.min("other").alias("least"))
        moved = links.join(least, "node").select(F.col("other").alias("node"), "least").unionByName(least)
    return moved.where("node > least").select("node", F.col("least").alias("other"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link only, to a node that has none to a smaller one."""
    ends = links.select("node", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("other").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 or smaller = 1 and larger = 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that isn't the smallest of its component.

    ``links`` holds two id columns ``a, b`` in any order; ``component`` is the
    smallest id reachable. Alternates large and small stars until only stars
    are left, which takes a number of rounds near the logarithm of the longest
    chain. Each round is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    while not _settled(links):
        links = stored(_to_smallest(_to_smallest(links, True), False).distinct(), "links")
    return links.select("node", F.col("other").alias("component"))
