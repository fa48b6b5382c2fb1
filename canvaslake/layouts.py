"""Raw and canonical layouts of a placement, the palette and the event windows."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV header of the 2017 edition ("indexed" layout: colour is a palette index).
INDEXED_COLUMNS: tuple[str, ...] = ("ts", "user_hash", "x_coordinate", "y_coordinate", "color")
# Raw CSV header of the 2022 edition ("hex" layout: colour is #RRGGBB text).
HEX_COLUMNS: tuple[str, ...] = ("timestamp", "user_id", "pixel_color", "coordinate")

LAYOUT_COLUMNS: dict[str, tuple[str, ...]] = {"indexed": INDEXED_COLUMNS, "hex": HEX_COLUMNS}
LAYOUT_EDITION: dict[str, str] = {"indexed": "2017", "hex": "2022"}
EDITION_LAYOUT: dict[str, str] = {v: k for k, v in LAYOUT_EDITION.items()}

# Canonical placement, shared by both editions and by the fact table.
CANONICAL_COLUMNS: tuple[str, ...] = ("timestamp_utc", "user_id", "pixel_color", "coordinate")

# Column renames that bring each raw layout to the canonical names.
RENAMES: dict[str, dict[str, str]] = {
    "indexed": {"ts": "timestamp_utc", "user_hash": "user_id"},
    "hex": {"timestamp": "timestamp_utc"},
}

# The 16-colour palette of the 2017 edition, index 0 to 15, as upper-case #RRGGBB.
PALETTE: tuple[str, ...] = (
    "#FFFFFF", "#E4E4E4", "#888888", "#222222", "#FFA7D1", "#E50000", "#E59500", "#A06A42",
    "#E5D900", "#94E044", "#02BE01", "#00E5F0", "#0083C7", "#0000EA", "#E04AFF", "#820080",
)

# Default event windows per edition, half-open [start, end) in UTC.
EVENT_WINDOWS: dict[str, tuple[str, str]] = {
    "2017": ("2017-03-31 17:00:00", "2017-04-03 17:00:00"),
    "2022": ("2022-04-01 12:45:00", "2022-04-05 00:15:00"),
}

# The four published tables and their columns, fact table last.
PUBLISHED_TABLES: dict[str, tuple[str, ...]] = {
    "user_table": ("timestamp_utc", "user_id"),
    "color_table": ("timestamp_utc", "pixel_color"),
    "coordinate_table": ("timestamp_utc", "coordinate"),
    "fact_table": CANONICAL_COLUMNS,
}


def raw_schema(layout: str, with_shard: bool = False) -> T.StructType:
    """All-string schema of a raw layout, optionally with the shard column."""
    cols = list(LAYOUT_COLUMNS[layout]) + (["shard"] if with_shard else [])
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
