"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.joins import skew_safe_join
from farebox.session import reliable_checkpoint


def _fold(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Attach the neighbours of every node to the smallest node among them and itself.
    ``both_ways`` moves the larger neighbours, otherwise the smaller ones."""
    if both_ways:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = edges.groupBy("u").agg(F.min("v").alias("_low")) \
        .select("u", F.least("u", "_low").alias("low"))
    joined = skew_safe_join(edges, low, ["u"], "inner", salt_from="v")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")) \
            .union(low.select("u", F.col("low").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u, v``, long): the smallest node
    reachable from it. Self-loops and null ends are left out, so a node with no other edge does not
    appear.

    Alternates two folding steps until nothing changes: each points neighbours at the smallest node
    next to them, which halves long chains, so the number of passes grows with the logarithm of the
    component size. Every pass is checkpointed; links never leave the cluster."""
    current = reliable_checkpoint(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                            F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = reliable_checkpoint(_fold(_fold(current, both_ways=True), both_ways=False))
    # At rest every edge joins a node to the smallest node of its component.
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(current.select("v", "v").distinct())
