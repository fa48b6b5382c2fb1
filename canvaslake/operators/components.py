"""Connected components of a graph given as an edge list.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): a round is a few
aggregations and joins over the edge list, never emits more edges than it
reads, and the number of rounds grows as O(log^2 n).  Each round's edges are
checkpointed to the session's shared checkpoint folder, so lineage stays short
and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Every node ``a`` points at one smaller node ``b``, and no node that is pointed at points further."""
    twice = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    further = edges.select(F.col("b").alias("a")).distinct().join(edges, "a", "left_semi")
    return not twice.unionByName(further).take(1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; edges with a
    null end are ignored and an edge from a node to itself keeps that node as
    its own component.  Returns ``node, component``.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    alone = current.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    current = current.where("a != b")
    while not _is_forest_of_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = linked.select(F.col("component").alias("node"), "component").distinct()
    stars = linked.unionByName(roots)
    return stars.unionByName(alone.join(stars, "node", "left_anti"))
