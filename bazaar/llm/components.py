"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root


def _signature(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b), the least node it is connected to: columns node, component.

    Edges may repeat or come in either direction; a node linked only to itself
    or to null is left out. Each round hangs every node's larger neighbours,
    then its smaller ones, on the least node near it, until only stars remain;
    the rounds grow with the logarithm of the longest chain. Minima are
    combined before the shuffle, so a node with very many neighbours costs no
    single task their number, and the edges are cut from their lineage by a
    reliable checkpoint each round.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.filter("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = _signature(pairs)
    while before[0]:
        both = pairs.union(pairs.select("parent", "node"))
        least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
        large = (both.filter("parent > node").join(least, "node")
                 .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
        small = large.groupBy("node").agg(F.min("parent").alias("least"))
        hung = (large.join(small, "node")
                .select(F.explode(F.array(F.struct("node", F.col("least").alias("parent")),
                                          F.struct(F.col("parent").alias("node"), F.col("least").alias("parent"))))
                        .alias("edge")).select("edge.*"))
        pairs = hung.filter("node <> parent").distinct().checkpoint()
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs.select("node", F.col("parent").alias("component"))
