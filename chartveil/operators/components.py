"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest
path. Each step is a per-node minimum and a join, so no task collects all the neighbors of a
high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.operators.joins import join_derived
from chartveil.operators.numbering import Materializer


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, materialize: Materializer
) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``."""
    edges = materialize(
        df.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            break
    members = edges.select("node", F.col("parent").alias("root"))
    roots = members.select("root").distinct().withColumn("node", F.col("root"))
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    return _deduplicate_edges(
        join_derived(edges, grandparents, "parent", "left").select(
            "node",
            F.coalesce("above", "parent").alias("parent"),
            F.isnotnull("above").alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_non_min_parent = F.col("parent") != F.col("smallest")
    return _deduplicate_edges(
        join_derived(edges, min_parents, "node").select(
            F.when(is_non_min_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("parent"),
            (F.col("moved") | is_non_min_parent).alias("moved"),
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "parent").agg(F.bool_or("moved").alias("moved"))
