"""Connected components of a table of links, as a few rounds of joins.

Each round re-hangs every node below the smallest neighbour it can see, first for the
larger neighbours of each node, then for the smaller ones, until only stars are left.
The number of rounds grows with the logarithm of a component's diameter, and a node with
many neighbours stays a matter of pre-aggregated minima and splittable joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.storage import stored


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node that occurs in a link; root is the component's smallest node.

    Repeated links, links in both directions and links of a node to itself are fine; an
    empty table gives an empty one.
    """
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    edges = stored(edges, "links")
    mark = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state["n"] == 0 or state == mark:
            return edges.select("node", F.col("near").alias("root")).union(
                edges.select(F.col("near"), F.col("near")).distinct())
        mark = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("near", "node"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where(F.col("near") > F.col("node")).join(least, "node")
            .select(F.col("near").alias("node"), F.least("least", F.col("node")).alias("near")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    moved = edges.join(least, "node").where(F.col("near") != F.col("least")).select(F.col("near").alias("node"), "least")
    return moved.union(least.select("node", "least")).toDF("node", "near").distinct()
