"""Connected regions of one colour on the final canvas.

Regions are connected components of the graph whose nodes are painted pixels
and whose edges join 4-neighbours of the same colour.

Node ids are longs that sort like (edition, x, y), so the smallest id of a
component is its anchor pixel: smallest x, then smallest y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvaslake.operators.components import connected_components
from canvaslake.operators.pixels import final_canvas
from canvaslake.session import checkpoint_root

_Y_BITS = 30
_X_BITS = 30


def pixel_id(edition: Column, x: Column, y: Column) -> Column:
    """A long that orders pixels by edition, then x, then y (x and y below 2**30)."""
    code = F.when(edition == "2017", F.lit(0)).otherwise(F.lit(1)).cast("long")
    return F.shiftleft(code, _X_BITS + _Y_BITS) + F.shiftleft(x.cast("long"), _Y_BITS) + y.cast("long")


def same_colour_regions(p: DataFrame) -> DataFrame:
    """Connected same-colour regions of each edition's final canvas, with size and bounding box."""
    checkpoint_root(p.sparkSession)
    pixels = final_canvas(p).select(
        "edition", "x", "y", "colour", pixel_id(F.col("edition"), F.col("x"), F.col("y")).alias("id")
    ).checkpoint()
    a, b = pixels.alias("a"), pixels.alias("b")
    edges = []
    for dx, dy in ((1, 0), (0, 1)):
        cond = (
            (F.col("a.edition") == F.col("b.edition"))
            & (F.col("b.x") == F.col("a.x") + dx)
            & (F.col("b.y") == F.col("a.y") + dy)
            & (F.col("a.colour") == F.col("b.colour"))
        )
        edges.append(a.join(b, cond).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    labels = connected_components(edges[0].unionByName(edges[1]))
    labelled = pixels.join(labels, pixels["id"] == labels["node"], "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    mask_y = (1 << _Y_BITS) - 1
    mask_x = (1 << _X_BITS) - 1
    return labelled.groupBy("edition", "component").agg(
        F.first("colour").alias("colour"),
        F.count(F.lit(1)).alias("pixels"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    ).select(
        "edition",
        F.shiftright("component", _Y_BITS).bitwiseAND(F.lit(mask_x)).alias("anchor_x"),
        F.col("component").bitwiseAND(F.lit(mask_y)).alias("anchor_y"),
        "colour", "pixels", "min_x", "max_x", "min_y", "max_y",
    )
