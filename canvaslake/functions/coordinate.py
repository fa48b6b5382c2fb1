"""Coordinate text: compose it from axes, and read points and rectangles from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single point: two unsigned decimal integers of at most 9 digits, one comma,
# nothing else.  This is what every analysis means by a valid point.
POINT_PATTERN = r"^([0-9]{1,9}),([0-9]{1,9})\z"
# A moderation rectangle in the 'kind' classification: four such integers.
RECT_PATTERN = r"^([0-9]{1,9}),([0-9]{1,9}),([0-9]{1,9}),([0-9]{1,9})\z"
# A moderation action as listed: exactly four unsigned integers x1,y1,x2,y2.
RECTANGLE_ACTION_PATTERN = r"^([0-9]+),([0-9]+),([0-9]+),([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_coordinate(x: Column | str, y: Column | str) -> Column:
    """Join x and y text with one comma, skipping a null axis ('' if both are null)."""
    return F.concat_ws(",", _col(x), _col(y))


def is_point(coordinate: Column | str) -> Column:
    """True when the text is exactly one point; false (not null) for null text."""
    return F.coalesce(_col(coordinate).rlike(POINT_PATTERN), F.lit(False))


def point_x(coordinate: Column | str) -> Column:
    c = _col(coordinate)
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 1).cast("bigint"))


def point_y(coordinate: Column | str) -> Column:
    c = _col(coordinate)
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 2).cast("bigint"))


def coordinate_kind(coordinate: Column | str) -> Column:
    """'point', 'rect', 'bad', or null for null text."""
    c = _col(coordinate)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike(POINT_PATTERN), F.lit("point"))
        .when(c.rlike(RECT_PATTERN), F.lit("rect"))
        .otherwise(F.lit("bad"))
    )


def rectangle_part(coordinate: Column | str, i: int) -> Column:
    """Corner value ``i`` (1..4 for x1, y1, x2, y2) of a rectangle action."""
    c = _col(coordinate)
    return F.when(
        c.rlike(RECTANGLE_ACTION_PATTERN),
        F.regexp_extract(c, RECTANGLE_ACTION_PATTERN, i).try_cast("bigint"),
    )


def is_rectangle_action(coordinate: Column | str) -> Column:
    return F.coalesce(_col(coordinate).rlike(RECTANGLE_ACTION_PATTERN), F.lit(False))
