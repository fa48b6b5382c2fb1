"""Colour text of the hex layout: validate, canonicalise and classify it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '#' followed by six hex digits of either case.
HEX_COLOUR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"
# The canonical form: '#' followed by six upper-case hex digits.
UPPER_COLOUR_PATTERN = r"^#[0-9A-F]{6}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_colour(colour: Column | str) -> Column:
    """True for '#' plus six hex digits in any case; false for null."""
    return F.coalesce(_col(colour).rlike(HEX_COLOUR_PATTERN), F.lit(False))


def canonical_colour(colour: Column | str) -> Column:
    """Upper-cased colour when it is valid, otherwise null."""
    c = _col(colour)
    return F.when(c.rlike(HEX_COLOUR_PATTERN), F.upper(c))


def colour_form(colour: Column | str) -> Column:
    """'upper', 'lower' (a valid colour with a-f in it), 'null' or 'bad'."""
    c = _col(colour)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(UPPER_COLOUR_PATTERN), F.lit("upper"))
        .when(c.rlike(HEX_COLOUR_PATTERN), F.lit("lower"))
        .otherwise(F.lit("bad"))
    )
