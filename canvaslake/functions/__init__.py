"""Column expressions shared by every job; all are built-in Spark expressions."""

from canvaslake.functions.colour import canonical_colour, colour_form, is_valid_colour
from canvaslake.functions.coordinate import (
    compose_coordinate,
    coordinate_kind,
    is_point,
    is_rectangle_action,
    point_x,
    point_y,
    rectangle_part,
)
from canvaslake.functions.palette import decode_palette
from canvaslake.functions.time import (
    micros_between,
    parse_timestamp,
    strip_utc_suffix,
    utc_date,
    utc_floor,
    utc_hour,
    utc_literal,
    utc_minute,
)

__all__ = [
    "canonical_colour",
    "colour_form",
    "compose_coordinate",
    "coordinate_kind",
    "decode_palette",
    "is_point",
    "is_rectangle_action",
    "is_valid_colour",
    "micros_between",
    "parse_timestamp",
    "point_x",
    "point_y",
    "rectangle_part",
    "strip_utc_suffix",
    "utc_date",
    "utc_floor",
    "utc_hour",
    "utc_literal",
    "utc_minute",
]
