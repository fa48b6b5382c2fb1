"""Decode the 2017 palette index to a #RRGGBB colour."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvaslake.layouts import PALETTE

# A palette index as text: a whole decimal number with optional sign and
# surrounding white space; leading zeros are allowed.
INDEX_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"


def palette_map(palette: Sequence[str] = PALETTE) -> Column:
    """Literal map from index to colour; Catalyst folds it to a constant."""
    return F.create_map(*chain.from_iterable((F.lit(i), F.lit(c)) for i, c in enumerate(palette)))


def decode_palette(index_text: Column | str, palette: Sequence[str] = PALETTE) -> Column:
    """Palette index text to its colour, null for anything outside the palette.

    ``'03'`` and ``' 5'`` decode; null, empty text, ``'n/a'``, ``'16'``,
    ``'-1'``, decimals such as ``'3.0'`` and numbers beyond 32 bits give null.
    A map lookup (rather than an array index) keeps negative indexes null.
    """
    c = F.col(index_text) if isinstance(index_text, str) else index_text
    index = F.regexp_extract(c, INDEX_TEXT_PATTERN, 1).try_cast("int")
    return F.when(c.rlike(INDEX_TEXT_PATTERN), F.try_element_at(palette_map(palette), index))
