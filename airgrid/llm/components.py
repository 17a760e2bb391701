"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.plans.store import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Every round points each node at its smallest neighbour, then renames the
    links by these pointers; links inside one node vanish.  Links only shrink,
    and a round removes at least every node that has a smaller neighbour and
    is nobody's smallest, so few rounds are needed even for long chains.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b"))
        pointers = cut_lineage(smallest.select(F.col("a").alias("_from"), F.least("a", "b").alias("_to")))

        def renamed(rows: DataFrame, column: str) -> DataFrame:
            moved = rows.join(pointers, F.col(column) == F.col("_from"), "left")
            return moved.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")

        labels = cut_lineage(renamed(labels, "component"))
        links = cut_lineage(renamed(renamed(links, "a"), "b").where("a <> b").distinct())
    return labels
