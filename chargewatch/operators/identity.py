"""Identity clusters: phones and shared subscription ids joined by use.

A cluster is a connected component, named after its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewatch.operators.components import connected_components


def identity_edges(*sources: DataFrame) -> DataFrame:
    """Distinct phone--id edges from frames with ``msisdn`` and ``rockman_id``.

    Nodes are ``m:<msisdn>`` (non-empty) and ``r:<id>`` (not empty and not
    the placeholder ``Unknown``).
    """
    edges = None
    for src in sources:
        e = src.where(
            F.col("msisdn").isNotNull()
            & (F.col("msisdn") != "")
            & F.col("rockman_id").isNotNull()
            & (F.col("rockman_id") != "")
            & (F.col("rockman_id") != "Unknown")
        ).select(
            F.concat(F.lit("m:"), F.col("msisdn")).alias("a"),
            F.concat(F.lit("r:"), F.col("rockman_id")).alias("b"),
        )
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def identity_clusters(edges: DataFrame) -> DataFrame:
    comp = connected_components(edges).withColumnRenamed("component", "cluster")
    sizes = comp.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster").select("node", "cluster", "cluster_size")
