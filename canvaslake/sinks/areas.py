"""Publish placements laid out by canvas area, so that a small area's history lies in few files.

Tiles are ordered along a Z-order curve, and the rows in this order are cut into
files of equal size.  A tile's rows are neighbours, so they lie in one file, or in
a run of files if the tile is busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvaslake.layouts import CANONICAL_COLUMNS
from canvaslake.operators.prepare import with_point_and_colour
from canvaslake.sinks.archive import with_positions

FILES, TILE = 64, 100
_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def z_order(x: Column, y: Column) -> Column:
    """Place on the Z-order curve: the bits of two numbers below 2**31 in turn."""
    for shift, mask in _SPREAD:
        x, y = (v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask)) for v in (x, y))
    return x.bitwiseOR(F.shiftleft(y, 1))


def write_by_area(p: DataFrame, path: str, files: int = FILES, tile: int = TILE) -> DataFrame:
    """Write placements with ``x`` and ``y`` as at most ``files`` equally large files; read them back with their ``file``.

    Rows without a valid point come after the last tile of their edition.
    """
    at = lambda c: F.floor(F.col(c) / tile).cast("long")
    rows = with_point_and_colour(p).select("edition", *CANONICAL_COLUMNS, "x", "y", z_order(at("x"), at("y")).alias("_area"))
    positions = with_positions(rows, ("edition", "_area"))
    file = F.expr(f"cast(position * {files} div {max(positions.count(), 1)} as int)")
    positions.repartitionById(files, file).drop("_area", "position").write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    return p.sparkSession.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
