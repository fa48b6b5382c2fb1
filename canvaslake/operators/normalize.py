"""Bring both raw layouts to the canonical placement schema.

Everything here is a projection or a union: no shuffle, no Python on the
executors.  One raw row gives exactly one canonical row; repeats are kept and
nothing is filtered, so row counts always add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.functions import compose_coordinate, decode_palette, parse_timestamp, strip_utc_suffix
from canvaslake.layouts import CANONICAL_COLUMNS, PUBLISHED_TABLES, RENAMES


def rename_columns(raw: DataFrame, layout: str) -> DataFrame:
    """Rename a raw layout's columns to the canonical names; values stay text."""
    return raw.withColumnsRenamed(RENAMES[layout])


def derive_and_drop(indexed: DataFrame) -> DataFrame:
    """On 2017 rows, add pixel_color and coordinate and drop the columns they came from."""
    return indexed.withColumns(
        {
            "pixel_color": decode_palette("color"),
            "coordinate": compose_coordinate("x_coordinate", "y_coordinate"),
        }
    ).drop("color", "x_coordinate", "y_coordinate")


def normalize_indexed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """2017 indexed layout to the canonical schema, one row out per row in.

    ``keep`` names raw columns (such as ``shard``) carried through unchanged.
    """
    renamed = derive_and_drop(rename_columns(raw, "indexed"))
    return renamed.select(
        parse_timestamp("timestamp_utc").alias("timestamp_utc"),
        "user_id",
        "pixel_color",
        "coordinate",
        *keep,
    )


def normalize_hex(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """2022 hex layout to the canonical schema; only the timestamp changes."""
    renamed = rename_columns(raw, "hex")
    return renamed.select(
        parse_timestamp("timestamp_utc").alias("timestamp_utc"),
        "user_id",
        "pixel_color",
        "coordinate",
        *keep,
    )


NORMALIZERS = {"indexed": normalize_indexed, "hex": normalize_hex}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, repeats kept.

    Binding by name means a frame whose columns come in another order cannot
    silently swap values.  Catalyst flattens the chain into one n-ary Union.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def placements(canvas_2017: DataFrame, canvas_2022: DataFrame, with_shard: bool = True) -> DataFrame:
    """The canonical placements of both editions with an ``edition`` column.

    This is the fact table plus ``edition`` (and ``shard``); every analysis
    starts from it.
    """
    keep = ["shard"] if with_shard else []
    old = normalize_indexed(canvas_2017, keep).withColumn("edition", F.lit("2017"))
    new = normalize_hex(canvas_2022, keep).withColumn("edition", F.lit("2022"))
    cols = ["edition", *keep, *CANONICAL_COLUMNS]
    return old.select(cols).unionByName(new.select(cols))


def fact_table(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    """Every placement of both editions in the canonical schema."""
    return placements(canvas_2017, canvas_2022, with_shard=False).select(*CANONICAL_COLUMNS)


def split_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """The four published tables, each a projection of the fact table."""
    return {name: fact.select(*cols) for name, cols in PUBLISHED_TABLES.items()}


def split_table_sizes(fact: DataFrame) -> DataFrame:
    """Row and non-null counts of the four published tables, in one scan.

    The narrow tables are projections of the fact table, so their counts are
    conditional counts over it: one aggregation with map-side partial counts
    instead of four jobs.
    """
    ts_ok = F.col("timestamp_utc").isNotNull()
    counts = fact.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ts_ok).alias("non_null_time"),
        F.count_if(F.col("user_id").isNotNull()).alias("user_table"),
        F.count_if(F.col("pixel_color").isNotNull()).alias("color_table"),
        F.count_if(F.col("coordinate").isNotNull()).alias("coordinate_table"),
        F.count_if(
            ts_ok & F.col("user_id").isNotNull() & F.col("pixel_color").isNotNull() & F.col("coordinate").isNotNull()
        ).alias("fact_table"),
    )
    names = list(PUBLISHED_TABLES)
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return counts.select(
        "n_rows",
        "non_null_time",
        F.expr(f"stack({len(names)}, {stacked}) as (table_name, non_null_value)"),
    ).select("table_name", "n_rows", "non_null_time", "non_null_value")


def raw_time_texts(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    """The raw time text of every row of both tables, as ``raw_text``."""
    return canvas_2017.select(F.col("ts").alias("raw_text")).unionByName(
        canvas_2022.select(F.col("timestamp").alias("raw_text"))
    )


def strip_utc_suffix_rows(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    texts = raw_time_texts(canvas_2017, canvas_2022)
    return texts.select("raw_text", strip_utc_suffix("raw_text").alias("stripped"))


def parse_timestamp_rows(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    texts = raw_time_texts(canvas_2017, canvas_2022)
    return texts.select("raw_text", parse_timestamp("raw_text").alias("timestamp_utc"))


def decode_palette_rows(canvas_2017: DataFrame) -> DataFrame:
    return canvas_2017.select("color", decode_palette("color").alias("pixel_color"))


def compose_coordinate_rows(canvas_2017: DataFrame) -> DataFrame:
    return canvas_2017.select(
        "x_coordinate", "y_coordinate", compose_coordinate("x_coordinate", "y_coordinate").alias("coordinate")
    )


def renamed_rows(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    """Both raw layouts renamed to canonical names and unified, values still text."""
    old = rename_columns(canvas_2017.drop("shard"), "indexed").withColumn("edition", F.lit("2017"))
    new = rename_columns(canvas_2022.drop("shard"), "hex").withColumn("edition", F.lit("2022"))
    cols = ["edition", "timestamp_utc", "user_id", "x_coordinate", "y_coordinate", "color", "pixel_color", "coordinate"]
    return old.unionByName(new, allowMissingColumns=True).select(*cols)


def union_by_shard(canvas_2017: DataFrame, canvas_2022: DataFrame) -> DataFrame:
    """Normalized placements of every shard value, concatenated by name with the shard kept.

    Each shard value of each edition is normalized as its own input and the
    inputs are unioned by column name, which is how a load combines the shards
    it read; Catalyst fuses the per-shard projections back into one scan per table.
    """
    out_cols = [*CANONICAL_COLUMNS, "shard"]
    old = normalize_indexed(canvas_2017, ["shard"]).select(*out_cols)
    # Reversing the column order of one side shows that binding is by name.
    new = normalize_hex(canvas_2022, ["shard"]).select(*reversed(out_cols))
    return union_all([old, new]).select(*out_cols)


# --- Reference queries (DuckDB SQL over the raw tables as views) -------------

# Canonical placements of both editions, with edition and shard, as a CTE ``p``.
PLACEMENTS_SQL = r"""
WITH raw17 AS (SELECT *, replace(ts, ' UTC', '') AS s FROM canvas_2017),
raw22 AS (SELECT *, replace("timestamp", ' UTC', '') AS s FROM canvas_2022),
p AS (
  SELECT '2017' AS edition, shard,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
          AND (length(s) = 10 OR (TRY_CAST(substr(s, 12, 2) AS INT) < 24 AND TRY_CAST(substr(s, 15, 2) AS INT) < 60
               AND TRY_CAST(substr(s, 18, 2) AS INT) < 60))
         THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) = 10 THEN '00:00:00' ELSE substr(s, 12, 8) END
                       || CASE WHEN length(s) > 20 THEN '.' || substr(s, 21, 6) ELSE '' END AS TIMESTAMP) END AS timestamp_utc,
    user_hash AS user_id,
    CASE WHEN TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) BETWEEN 0 AND 15
         THEN ['#FFFFFF', '#E4E4E4', '#888888', '#222222', '#FFA7D1', '#E50000', '#E59500', '#A06A42',
               '#E5D900', '#94E044', '#02BE01', '#00E5F0', '#0083C7', '#0000EA', '#E04AFF', '#820080']
              [TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) + 1] END AS pixel_color,
    concat_ws(',', x_coordinate, y_coordinate) AS coordinate
  FROM raw17
  UNION ALL
  SELECT '2022' AS edition, shard,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
          AND (length(s) = 10 OR (TRY_CAST(substr(s, 12, 2) AS INT) < 24 AND TRY_CAST(substr(s, 15, 2) AS INT) < 60
               AND TRY_CAST(substr(s, 18, 2) AS INT) < 60))
         THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) = 10 THEN '00:00:00' ELSE substr(s, 12, 8) END
                       || CASE WHEN length(s) > 20 THEN '.' || substr(s, 21, 6) ELSE '' END AS TIMESTAMP) END AS timestamp_utc,
    user_id, pixel_color, coordinate
  FROM raw22
)
"""

FACT_TABLE_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, user_id, pixel_color, coordinate FROM p"
NORMALIZE_INDEXED_SQL = (
    PLACEMENTS_SQL + "SELECT timestamp_utc, user_id, pixel_color, coordinate FROM p WHERE edition = '2017'"
)
NORMALIZE_HEX_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, user_id, pixel_color, coordinate FROM p WHERE edition = '2022'"
UNION_ALL_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, user_id, pixel_color, coordinate, shard FROM p"
USER_TABLE_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, user_id FROM p"
COLOR_TABLE_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, pixel_color FROM p"
COORDINATE_TABLE_SQL = PLACEMENTS_SQL + "SELECT timestamp_utc, coordinate FROM p"

SPLIT_TABLE_SIZES_SQL = PLACEMENTS_SQL + """
, c AS (
  SELECT count(*) AS n_rows, count(timestamp_utc) AS non_null_time,
         count(user_id) AS u, count(pixel_color) AS k, count(coordinate) AS d,
         count(*) FILTER (WHERE timestamp_utc IS NOT NULL AND user_id IS NOT NULL
                          AND pixel_color IS NOT NULL AND coordinate IS NOT NULL) AS f
  FROM p)
SELECT 'user_table' AS table_name, n_rows, non_null_time, u AS non_null_value FROM c
UNION ALL SELECT 'color_table', n_rows, non_null_time, k FROM c
UNION ALL SELECT 'coordinate_table', n_rows, non_null_time, d FROM c
UNION ALL SELECT 'fact_table', n_rows, non_null_time, f FROM c
"""

STRIP_UTC_SUFFIX_SQL = """
SELECT ts AS raw_text, replace(ts, ' UTC', '') AS stripped FROM canvas_2017
UNION ALL
SELECT "timestamp", replace("timestamp", ' UTC', '') FROM canvas_2022
"""

PARSE_TIMESTAMP_SQL = r"""
WITH t AS (SELECT ts AS raw_text FROM canvas_2017 UNION ALL SELECT "timestamp" FROM canvas_2022),
u AS (SELECT raw_text, replace(raw_text, ' UTC', '') AS s FROM t)
SELECT raw_text,
  CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
        AND (length(s) = 10 OR (TRY_CAST(substr(s, 12, 2) AS INT) < 24 AND TRY_CAST(substr(s, 15, 2) AS INT) < 60
             AND TRY_CAST(substr(s, 18, 2) AS INT) < 60))
       THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) = 10 THEN '00:00:00' ELSE substr(s, 12, 8) END
                     || CASE WHEN length(s) > 20 THEN '.' || substr(s, 21, 6) ELSE '' END AS TIMESTAMP) END AS timestamp_utc
FROM u
"""

DECODE_PALETTE_SQL = r"""
SELECT color,
  CASE WHEN TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) BETWEEN 0 AND 15
       THEN ['#FFFFFF', '#E4E4E4', '#888888', '#222222', '#FFA7D1', '#E50000', '#E59500', '#A06A42',
             '#E5D900', '#94E044', '#02BE01', '#00E5F0', '#0083C7', '#0000EA', '#E04AFF', '#820080']
            [TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) + 1] END AS pixel_color
FROM canvas_2017
"""

COMPOSE_COORDINATE_SQL = """
SELECT x_coordinate, y_coordinate, concat_ws(',', x_coordinate, y_coordinate) AS coordinate FROM canvas_2017
"""

RENAME_COLUMNS_SQL = """
SELECT '2017' AS edition, ts AS timestamp_utc, user_hash AS user_id, x_coordinate, y_coordinate, color,
       NULL::VARCHAR AS pixel_color, NULL::VARCHAR AS coordinate FROM canvas_2017
UNION ALL
SELECT '2022', "timestamp", user_id, NULL, NULL, NULL, pixel_color, coordinate FROM canvas_2022
"""

DERIVE_AND_DROP_SQL = r"""
SELECT ts, user_hash,
  CASE WHEN TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) BETWEEN 0 AND 15
       THEN ['#FFFFFF', '#E4E4E4', '#888888', '#222222', '#FFA7D1', '#E50000', '#E59500', '#A06A42',
             '#E5D900', '#94E044', '#02BE01', '#00E5F0', '#0083C7', '#0000EA', '#E04AFF', '#820080']
            [TRY_CAST(regexp_extract(color, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) + 1] END AS pixel_color,
  concat_ws(',', x_coordinate, y_coordinate) AS coordinate
FROM canvas_2017
"""
