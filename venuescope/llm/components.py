"""Connected components of a graph given by its edges, with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (long columns a, b): ``node`` and ``root``,
    the smallest node it is connected with.

    Every round hangs each node's larger neighbours, and then its smaller ones,
    on its smallest neighbour, until only stars are left. The number of rounds
    grows with the logarithm of the longest path. A node with very many edges is
    a hot join key against one row, which adaptive execution splits.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if not state["n"] or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = stored(edges, "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                       F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "edges")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
