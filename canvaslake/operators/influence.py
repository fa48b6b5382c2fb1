"""Rank users by whom they painted over.

Whoever paints another colour over a user's pixel takes a share of that user's
rank, so painting over someone who dominates others counts for more.  This is
PageRank on the weighted graph of who painted over whom, with a damping of 0.85.
Users stand in the graph as 64-bit hashes of their edition and name, which are
far shorter than the names.  The graph is built once and checkpointed; an
iteration is one join and one partially aggregated sum over its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.operators.pixels import PIXEL
from canvaslake.operators.prepare import known_user, paint_rows
from canvaslake.operators.sequence import with_previous
from canvaslake.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 2e-4  # error of a rank as a share of its value, if each round's changes shrink by the damping


def _node(user: str):
    return F.xxhash64("edition", user)


def overpaint_pairs(p: DataFrame) -> DataFrame:
    """How often user ``b`` changed the colour that another user ``a`` had just set on a pixel, per edition.

    Exact repeats need not be dropped: they follow each other and change no colour.
    """
    rows = with_previous(
        paint_rows(p).select(*PIXEL, "timestamp_utc", "colour", "user_id"), PIXEL, ("timestamp_utc", "colour", "user_id"), ("colour", "user_id")
    )
    changed = (F.col("prev_colour") != F.col("colour")) & (F.col("prev_user_id") != F.col("user_id"))
    return (
        rows.where(changed & known_user() & known_user("prev_user_id"))
        .select("edition", _node("prev_user_id").alias("a"), _node("user_id").alias("b"))
        .groupBy("edition", "a", "b")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def overpaint_rank(p: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per user who painted over another or was painted over: both counts and the rank.

    The ranks of an edition sum to 1.  A user whom nobody painted over passes
    their rank on to all users alike.
    """
    checkpoint_root(p.sparkSession)
    pairs = overpaint_pairs(p).checkpoint()
    none = F.lit(0).cast("long")
    ends = pairs.select("edition", F.col("b").alias("node"), F.col("w").alias("over"), none.alias("under")).unionByName(
        pairs.select("edition", F.col("a").alias("node"), none.alias("over"), F.col("w").alias("under"))
    )
    users = ends.groupBy("edition", "node").agg(F.sum("over").alias("overpaints"), F.sum("under").alias("overpainted"))
    sizes = users.groupBy("edition").agg(F.count(F.lit(1)).alias("n"))
    users = users.join(F.broadcast(sizes), "edition").checkpoint()  # a row per edition
    ranks = users.withColumn("rank", 1 / F.col("n"))
    change = 1.0
    while change > tolerance * (1 - DAMPING):
        ranks = _next_ranks(ranks, pairs).checkpoint()
        change = ranks.agg(F.coalesce(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), F.lit(0.0))).first()[0]
    names = p.where(known_user()).select("edition", "user_id").distinct().withColumn("node", _node("user_id"))
    return ranks.join(names, ["edition", "node"]).select("edition", "user_id", "overpaints", "overpainted", "rank")


def _next_ranks(ranks: DataFrame, pairs: DataFrame) -> DataFrame:
    """One iteration; ``before`` keeps the rank that a user had."""
    given = ranks.where("overpainted > 0").select(F.col("node").alias("a"), (F.col("rank") / F.col("overpainted")).alias("each"))
    shares = pairs.select("a", "b", "w").join(given, "a")
    taken = shares.groupBy(F.col("b").alias("node")).agg(F.sum(F.col("each") * F.col("w")).alias("taken"))
    loose = ranks.groupBy("edition").agg(F.sum(F.when(F.col("overpainted") == 0, F.col("rank")).otherwise(0.0)).alias("loose"))
    rank = (1 - DAMPING) / F.col("n") + DAMPING * (F.col("loose") / F.col("n") + F.coalesce("taken", F.lit(0.0)))
    return (
        ranks.drop("before").withColumnRenamed("rank", "before").join(taken, "node", "left")
        .join(F.broadcast(loose), "edition")  # a row per edition
        .select("edition", "node", "overpaints", "overpainted", "n", "before", rank.alias("rank"))
    )
