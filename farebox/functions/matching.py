"""Pairing up the nodes of a weighted graph held as a DataFrame of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint


def heavy_matching(edges: DataFrame) -> DataFrame:
    """Edges (``u, v, weight`` and any other columns) of which no two share a node, and which together weigh at
    least half as much as any such choice. Edges that weigh nothing or less are left out.

    In every round each node names its heaviest edge, and edges that both ends name are taken. The heaviest edge
    left is always among them, so no edge is passed over for lighter ones only. Each pair of nodes may have one
    edge."""
    left, taken = reliable_checkpoint(edges.where("weight > 0 and u <> v")), []
    while not left.isEmpty():
        # One order for all edges, so that ties are broken alike at both ends.
        order = F.struct("weight", F.least("u", "v"), F.greatest("u", "v"))
        ends = left.select(F.explode(F.array("u", "v")).alias("node"), order.alias("edge"))
        best = ends.groupBy("node").agg(F.max("edge").alias("edge"))
        agreed = best.groupBy("edge").agg(F.count(F.lit(1)).alias("n")).where("n = 2").select("edge")
        taken.append(reliable_checkpoint(left.join(agreed, order == F.col("edge"), "left_semi")))
        used = taken[-1].select(F.explode(F.array("u", "v")).alias("node"))
        for end in ("u", "v"):
            left = left.join(used.withColumnRenamed("node", end), end, "left_anti")
        left = reliable_checkpoint(left.select(*edges.columns))
    return reduce(DataFrame.union, taken, left)
