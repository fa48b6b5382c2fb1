"""The final canvas as image tiles at every zoom level.

An image pixel of level L stands for a square of 2**L by 2**L canvas pixels and
shows their most frequent colour.  Colour counts add up, so every level is one
aggregation that is mostly done before the shuffle, and a task then draws one
tile of 256 by 256 image pixels at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

TILE = 256  # image pixels a side
TILE_KEY = ("edition", "level", "tile_x", "tile_y")


def _draw(tile: pa.Table) -> pa.Table:
    """One tile from its image pixels: ``at`` (place, row by row) and ``rgb``."""
    image = np.zeros((TILE * TILE, 4), np.uint8)
    at, rgb = tile["at"].to_numpy(), tile["rgb"].to_numpy()
    image[at] = np.stack([rgb >> 16, rgb >> 8 & 255, rgb & 255, np.full(len(rgb), 255)], axis=1)
    columns = {key: tile[key][:1] for key in TILE_KEY}
    return pa.table(columns | {"set_pixels": pa.array([len(at)], pa.int64()), "pixels": pa.array([image.tobytes()], pa.binary())})


def image_tiles(canvas: DataFrame) -> DataFrame:
    """Tiles of a canvas (``edition, x, y, colour``, a row per set pixel) from full size to a single tile.

    Equally frequent colours give way to the smallest colour text, and squares
    without a set pixel stay transparent.  ``pixels`` holds red, green, blue and
    alpha of each image pixel, row by row; a tile without a set pixel has no row.
    """
    checkpoint_root(canvas.sparkSession)
    canvas = canvas.select("edition", "x", "y", "colour").checkpoint()
    # The level at which a coordinate has at most eight bits left.
    last = F.greatest(F.length(F.bin(F.greatest(F.max("x"), F.max("y")))) - 8, F.lit(0))
    levels = canvas.groupBy("edition").agg(last.alias("last"))  # a row per edition
    zoomed = canvas.join(F.broadcast(levels), "edition").withColumn("level", F.explode(F.sequence(F.lit(0), "last")))
    counts = zoomed.groupBy("edition", "level", F.expr("x >> level").alias("i"), F.expr("y >> level").alias("j"), "colour").agg(F.count(F.lit(1)).alias("n"))
    image = counts.groupBy("edition", "level", "i", "j").agg(F.min(F.struct(-F.col("n"), "colour")).alias("most"))
    placed = image.select(
        "edition", "level", F.expr(f"i div {TILE}").alias("tile_x"), F.expr(f"j div {TILE}").alias("tile_y"),
        F.expr(f"cast(j % {TILE} * {TILE} + i % {TILE} as int)").alias("at"), F.conv(F.substring("most.colour", 2, 6), 16, 10).cast("int").alias("rgb"),
    )
    schema = "edition string, level int, tile_x long, tile_y long, set_pixels long, pixels binary"
    return placed.groupBy(*TILE_KEY).applyInArrow(_draw, schema)
