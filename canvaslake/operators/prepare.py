"""Typed views of the canonical placements that most analyses start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.functions import canonical_colour, point_x, point_y

DEDUP_COLUMNS = ("edition", "timestamp_utc", "user_id", "pixel_color", "coordinate")


def with_point_and_colour(p: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` (null unless the coordinate is a valid point) and ``colour``
    (upper-cased, null unless a valid #RRGGBB)."""
    return p.withColumns(
        {"x": point_x("coordinate"), "y": point_y("coordinate"), "colour": canonical_colour("pixel_color")}
    )


def paint_rows(p: DataFrame) -> DataFrame:
    """Rows that can colour the canvas: known time, a valid point, a valid colour."""
    v = with_point_and_colour(p)
    return v.where(F.col("timestamp_utc").isNotNull() & F.col("x").isNotNull() & F.col("colour").isNotNull())


def known_user(col: str = "user_id"):
    """Non-null, non-empty user id."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def drop_exact_repeats(p: DataFrame) -> DataFrame:
    """Distinct canonical rows per edition (nulls equal to each other).

    The shuffle key is the whole row, so a hot user or pixel spreads over many
    tasks; map-side partial aggregation removes repeats before the shuffle.
    """
    return p.select(*DEDUP_COLUMNS).dropDuplicates(list(DEDUP_COLUMNS))


# DuckDB: placements ``p`` with valid point and colour columns, as a CTE ``v``.
VALID_SQL = r"""
, v AS (
  SELECT edition, shard, timestamp_utc, user_id, pixel_color, coordinate,
    CASE WHEN regexp_full_match(coordinate, '[0-9]{1,9},[0-9]{1,9}')
         THEN CAST(split_part(coordinate, ',', 1) AS BIGINT) END AS x,
    CASE WHEN regexp_full_match(coordinate, '[0-9]{1,9},[0-9]{1,9}')
         THEN CAST(split_part(coordinate, ',', 2) AS BIGINT) END AS y,
    CASE WHEN regexp_full_match(pixel_color, '#[0-9A-Fa-f]{6}') THEN upper(pixel_color) END AS colour
  FROM p)
, paint AS (SELECT * FROM v WHERE timestamp_utc IS NOT NULL AND x IS NOT NULL AND colour IS NOT NULL)
"""
