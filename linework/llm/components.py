"""Connected components of a graph given as links, by repeated contraction.

In each round every node points to its smallest neighbour, links move to the nodes pointed to, and links
within one node vanish. Only joins and aggregations with map-side combining are used, so a node with very
many links never lands in one task, and each round is stored, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to (node, component): the smallest node reachable, for each linked node.

    Repeated links, links in both directions and links of a node to itself are fine; rows with a null end
    are ignored. No links give no rows.
    """
    clean = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    found = None
    left = materialize(clean.distinct())
    while found is None or not left.isEmpty():
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        if found is None:
            found = smallest.withColumnRenamed("next", "component")
        else:
            step = smallest.withColumnRenamed("node", "component")
            found = materialize(found.join(step, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")))
        ends = left
        for end in ("a", "b"):
            step = smallest.select(F.col("node").alias(end), F.col("next").alias("to"))
            ends = ends.join(step, end).drop(end).withColumnRenamed("to", end)
        left = materialize(ends.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return found
