"""User communities: users connected through pixels they both painted.

The graph is bipartite: one node per (edition, user) and one per (edition,
pixel), with an edge wherever the user set that pixel.  Two users are in one
community when a chain of shared pixels connects them.  Working on the
bipartite graph keeps the edge count at the number of distinct (user, pixel)
pairs; no pair of users is ever formed, so a hotspot pixel painted by many
users costs one edge per user, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.operators.components import connected_components
from canvaslake.operators.prepare import known_user, with_point_and_colour
from canvaslake.operators.regions import pixel_id
from canvaslake.session import checkpoint_root

# Pixel node ids carry this bit; user node ids stay below it.
_PIXEL_BIT = 1 << 62


def user_communities(p: DataFrame) -> DataFrame:
    """Per user linked to at least one other user: its community and the community's size.

    ``community`` is the smallest user id (byte order) of the community.
    User node ids come from ``monotonically_increasing_id`` on the distinct
    users, checkpointed so the ids stay fixed while the components are found;
    they are unique and below the pixel ids, so every component's smallest
    node is a user.
    """
    checkpoint_root(p.sparkSession)
    v = with_point_and_colour(p).where(known_user() & F.col("x").isNotNull())
    pairs = v.select("edition", "user_id", "x", "y").distinct()
    user_nodes = (
        pairs.select("edition", "user_id").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    edges = pairs.join(user_nodes, ["edition", "user_id"]).select(
        F.col("node").alias("a"),
        (pixel_id(F.col("edition"), F.col("x"), F.col("y")).bitwiseOR(F.lit(_PIXEL_BIT))).alias("b"),
    )
    labels = connected_components(edges)
    users = user_nodes.join(labels, "node")
    sized = users.groupBy("edition", "component").agg(
        F.min("user_id").alias("community"), F.count(F.lit(1)).alias("size")
    )
    return (
        users.join(sized, ["edition", "component"])
        .where(F.col("size") > 1)
        .select("edition", "user_id", "community", "size")
    )
