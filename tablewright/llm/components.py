"""Connected components of a large graph by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node next to each node: the larger neighbours, or the rest."""
    ways = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
    if not larger:
        ways = ways.where("v < u")
    least = ways.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least")).withColumn("least", F.least("node", "least"))
    if larger:
        moved = ways.where("v > u").join(least, F.col("u") == F.col("node")).select(F.col("v").alias("a"), F.col("least").alias("b"))
    else:
        moved = (ways.join(least, F.col("u") == F.col("node")).where("v != least")
                 .select(F.col("v").alias("a"), F.col("least").alias("b"))
                 .union(least.where("least != node").select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of edges (a, b).

    Each round moves links towards the smallest neighbours, first of larger nodes
    and then of smaller ones, until every component is a star.  The number of
    rounds grows with the logarithm of the graph, and a node with very many links
    only ever meets one row, its own minimum.
    """
    checkpoint_root(edges.sparkSession)
    state = edges.where("a != b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = _contract(_contract(state, True), False).checkpoint()
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        before = now
