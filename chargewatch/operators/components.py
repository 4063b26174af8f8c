"""Connected components of an edge table in a logarithmic number of rounds.

Alternates the two star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014).  A *large star* links every larger neighbour of a
node to the node's smallest neighbour; a *small star* does the same for the
smaller neighbours.  Each round about halves the length of the longest path, so
a chain of a thousand nodes takes some ten rounds, and the table never grows
beyond the number of edges.  Both operations are an aggregate and a join on the
node, so a hub's edges are combined before the shuffle and its join partition
can be split.  Every round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.sinks.versioned import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    # The larger neighbours of a node are the edges in which it is the low end.
    return edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    moved = edges.join(least, edges["high"] == least["node"]).where(F.col("low") != F.col("least"))
    kept = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(kept).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is
    named after its smallest node.  Edges with a null end are ignored; a node
    linked only with itself is its own component."""
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct(), "component-edges")
    alone = edges.where(F.col("high") == F.col("low")).select("high")
    links, seen = edges.where(F.col("high") != F.col("low")), None
    while (now := _fingerprint(links)) != seen:
        seen = now
        links = materialize(_small_star(_large_star(links)), "component-links")
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    single = alone.join(links.select("high").unionByName(links.select("low").toDF("high")), "high", "left_anti")
    return members.unionByName(roots.unionByName(single.select(F.col("high").alias("node"), F.col("high"))
                                                 .toDF("node", "component")).distinct())
