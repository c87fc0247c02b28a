"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component size rather than its diameter, and at the fixed point each
component is a star around its least node. Each round's edges are
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    m = sym.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (sym.where(F.col("b") > F.col("a")).join(m, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    smaller = sym.where(F.col("b") < F.col("a"))
    m = smaller.groupBy("a").agg(F.min("b").alias("m"))
    leaves = smaller.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centers = m.select("a", F.col("m").alias("b"))
    return leaves.unionByName(centers).where(F.col("a") != F.col("b")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the least node of the node's component.

    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b`` (any
    comparable type). Self-loops are ignored; isolated nodes form their own
    component.
    """
    work_dir(nodes.sparkSession)
    current = _canonical(edges.where(F.col("a") != F.col("b"))).checkpoint()
    while True:
        nxt = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        # fixed point: the edge set no longer changes
        if nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).isEmpty():
            break
        current = nxt
    # at the fixed point every edge joins a leaf (b) to its component's least node (a)
    labels = current.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
