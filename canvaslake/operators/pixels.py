"""Pixel-level analyses: heat, contention, the canvas at any instant, and its changes.

The canvas state rule: among rows with a known time, a valid point and a valid
colour, a pixel shows the colour of the row with the greatest time; ties go to
the greatest colour text and then the greatest user id.  That rule is a ``max``
over ``struct(time, colour, user)``, an algebraic aggregate: Spark computes it
partially on the map side, so a hot pixel collapses to one row per task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.functions import utc_floor, utc_hour, utc_literal
from canvaslake.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from canvaslake.operators.normalize import PLACEMENTS_SQL
from canvaslake.operators.prepare import DEDUP_COLUMNS, VALID_SQL, known_user, paint_rows, with_point_and_colour
from canvaslake.operators.sequence import SLICE, with_neighbour, with_previous, with_slices
from canvaslake.session import checkpoint_root

PIXEL = ("edition", "x", "y")


def _winner() -> Column:
    return F.max(F.struct("timestamp_utc", "colour", "user_id"))


def _state(p_paint: DataFrame, keys) -> DataFrame:
    agg = p_paint.groupBy(*keys).agg(_winner().alias("w"))
    return agg.select(
        *keys,
        F.col("w.colour").alias("colour"),
        F.col("w.timestamp_utc").alias("last_ts"),
        F.col("w.user_id").alias("user_id"),
    )


def pixel_heat(p: DataFrame) -> DataFrame:
    """Times each valid pixel was set and by how many distinct (non-null) users."""
    v = with_point_and_colour(p).where(F.col("x").isNotNull())
    return v.groupBy(*PIXEL).agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users")
    )


def pixel_contention(p: DataFrame, k: int = 20) -> DataFrame:
    """The k pixels per edition touched by the most distinct users.

    The window has a row-number filter, so Spark inserts a per-partition
    top-k before the shuffle and only k rows per task cross the network.
    """
    heat = pixel_heat(p)
    w = Window.partitionBy("edition").orderBy(
        F.desc("users"), F.desc("placements"), F.asc("x"), F.asc("y")
    )
    ranked = heat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("edition", F.col("rank").cast("int"), "x", "y", "users", "placements")


def final_canvas(p: DataFrame) -> DataFrame:
    """The last colour set on every pixel per edition."""
    return _state(paint_rows(p), PIXEL)


def canvas_at_time(p: DataFrame, edition: str, instant: str) -> DataFrame:
    """The canvas of one edition as it stood at ``instant`` (UTC, inclusive)."""
    rows = paint_rows(p).where((F.col("edition") == edition) & (F.col("timestamp_utc") <= utc_literal(instant)))
    return _state(rows, ("x", "y"))


def canvas_diff(p: DataFrame, edition: str, before: str, after: str) -> DataFrame:
    """Pixels whose colour differs between two instants, with the number of paint rows between.

    One aggregation computes both states: the state at ``before`` is the
    winner among rows up to it, a conditional max in the same pass.
    """
    t1, t2 = utc_literal(before), utc_literal(after)
    rows = paint_rows(p).where((F.col("edition") == edition) & (F.col("timestamp_utc") <= t2))
    win = F.struct("timestamp_utc", "colour", "user_id")
    agg = rows.groupBy("x", "y").agg(
        F.max(F.when(F.col("timestamp_utc") <= t1, win)).alias("b"),
        F.max(win).alias("a"),
        F.count_if(F.col("timestamp_utc") > t1).alias("changes"),
    )
    out = agg.select(
        "x", "y", F.col("b.colour").alias("before"), F.col("a.colour").alias("after"), "changes"
    )
    return out.where(~F.col("before").eqNullSafe(F.col("after")))


def timelapse_frames(p: DataFrame, edition: str, step_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per frame time, the pixels whose colour changed (or were first set) since the previous frame.

    Frames are ``first + k*step`` for k >= 1, ``first`` being the earliest paint
    time truncated to the step, so frame times lie on the step grid counted
    from the epoch.  A row at time t belongs to the first frame at or after it:
    the step ceiling of t, except that a row exactly at ``first`` belongs to
    ``first + step``.  Rows are reduced to one winner per (pixel, frame) with
    map-side partial aggregation in a single pass over the input; the edge
    case at ``first`` is settled on that reduced table, and the per-pixel
    window sees at most one row per frame, however hot the pixel.
    """
    rows = paint_rows(p).where(F.col("edition") == edition)
    us = F.unix_micros("timestamp_utc")
    ceiling = us + F.pmod(-us, F.lit(step_micros))
    winner = F.struct("timestamp_utc", "colour", "user_id")
    # The reduction (one row per pixel and frame, far fewer than the input rows)
    # is checkpointed to the shared checkpoint folder, so the first frame is
    # read from it instead of scanning the input a second time.
    checkpoint_root(p.sparkSession)
    reduced = (
        rows.groupBy("x", "y", ceiling.alias("f"))
        .agg(F.max(winner).alias("w"), F.min("timestamp_utc").alias("earliest"))
        .checkpoint()
    )
    first = reduced.agg(utc_floor(F.min("earliest"), step_micros).alias("first"))
    # ``first`` is a single row: joining it on a constant key puts it on every row.
    first = first.withColumn("_k", F.lit(1))
    frames = reduced.withColumn("_k", F.lit(1)).join(F.broadcast(first), on="_k")
    frame = F.greatest(F.col("f"), F.unix_micros("first") + F.lit(step_micros))
    per_frame = frames.groupBy("x", "y", frame.alias("f")).agg(F.max("w").alias("w")).select(
        "x", "y", "f", F.col("w.colour").alias("colour")
    )
    w = Window.partitionBy("x", "y").orderBy("f")
    changed = per_frame.withColumn("prev", F.lag("colour").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("colour"))
    )
    return changed.select(F.timestamp_micros("f").alias("frame_ts"), "x", "y", "colour")


def _ordered_paint(p: DataFrame) -> DataFrame:
    """Distinct paint rows with the previous colour on the same pixel.

    Order per pixel: time, then colour, then user id.
    """
    rows = paint_rows(p.select(*DEDUP_COLUMNS))
    seq = with_previous(
        rows,
        keys=PIXEL,
        order=("timestamp_utc", "colour", "user_id"),
        carry=("colour",),
        distinct_on=DEDUP_COLUMNS,
    )
    return seq.select("edition", "x", "y", "timestamp_utc", "colour", "user_id", "prev_colour")


def pixel_overwrites(p: DataFrame) -> DataFrame:
    """Per pixel: paint rows, real colour changes, and distinct users."""
    seq = _ordered_paint(p)
    changed = F.col("prev_colour").isNotNull() & (F.col("prev_colour") != F.col("colour"))
    return seq.groupBy(*PIXEL).agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_if(changed).alias("changes"),
        F.count_distinct("user_id").alias("users"),
    )


def color_transitions(p: DataFrame) -> DataFrame:
    """How often colour A was painted over by colour B on the same pixel."""
    seq = _ordered_paint(p).where(F.col("prev_colour").isNotNull())
    return seq.groupBy(
        "edition", F.col("prev_colour").alias("from_colour"), F.col("colour").alias("to_colour")
    ).agg(F.count(F.lit(1)).alias("n"))


def _tile_rows(p: DataFrame, size: int) -> DataFrame:
    """Rows with a known time and a valid point, with their UTC hour and size x size tile."""
    v = with_point_and_colour(p).where(F.col("timestamp_utc").isNotNull() & F.col("x").isNotNull())
    return v.select(
        "edition",
        utc_hour("timestamp_utc").alias("hour"),
        F.floor(F.col("x") / size).cast("long").alias("tile_x"),
        F.floor(F.col("y") / size).cast("long").alias("tile_y"),
        "user_id",
    )


def tile_activity_rank(p: DataFrame, size: int = 100, k: int = 5) -> DataFrame:
    """The k busiest size x size tiles per edition and UTC hour."""
    tiles = _tile_rows(p, size).groupBy("edition", "hour", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("placements"))
    w = Window.partitionBy("edition", "hour").orderBy(F.desc("placements"), "tile_x", "tile_y")
    ranked = tiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("edition", "hour", F.col("rank").cast("int"), "tile_x", "tile_y", "placements")


def tile_hourly_cube(p: DataFrame, size: int = 100) -> DataFrame:
    """Placements and distinct known users per size x size tile and UTC hour."""
    return _tile_rows(p, size).groupBy("edition", "hour", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct(F.when(known_user(), F.col("user_id"))).alias("users")
    )


def canvas_extent_by_hour(p: DataFrame) -> DataFrame:
    """Bounding box of painted points per hour and the running maximum extent."""
    v = with_point_and_colour(p).where(F.col("timestamp_utc").isNotNull() & F.col("x").isNotNull())
    hourly = v.groupBy("edition", utc_hour("timestamp_utc").alias("hour")).agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y")
    )
    w = Window.partitionBy("edition").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        "edition", "hour", "min_x", "max_x", "min_y", "max_y",
        F.max("max_x").over(w).alias("max_x_so_far"),
        F.max("max_y").over(w).alias("max_y_so_far"),
    )


def edition_pixel_overlap(p: DataFrame, size: int = 1000) -> DataFrame:
    """Both editions' final colours on the shared size x size area, pixel by pixel."""
    final = final_canvas(p).where(
        (F.col("x") >= 0) & (F.col("x") < size) & (F.col("y") >= 0) & (F.col("y") < size)
    )
    old = final.where(F.col("edition") == "2017").select("x", "y", F.col("colour").alias("colour_2017"))
    new = final.where(F.col("edition") == "2022").select("x", "y", F.col("colour").alias("colour_2022"))
    both = old.join(new, on=["x", "y"], how="full_outer")
    same = F.when(
        F.col("colour_2017").isNotNull() & F.col("colour_2022").isNotNull(),
        F.col("colour_2017") == F.col("colour_2022"),
    )
    return both.select("x", "y", "colour_2017", "colour_2022", same.alias("same"))


def pixel_first_painters(p: DataFrame) -> DataFrame:
    """Per pixel: the first paint row, and how long its colour lasted until another colour covered it.

    The first row is the smallest (time, colour, user id); ``survived_us`` is
    the time from it to the earliest row of any other colour (null if the
    pixel never changed colour).  Both come from one aggregation per (pixel,
    colour), partially aggregated inside each map task, followed by a window
    and an aggregation per pixel over one row per colour: no per-row window,
    whatever the number of rows on a pixel.
    """
    per_colour = paint_rows(p).groupBy(*PIXEL, "colour").agg(
        F.min(F.struct("timestamp_utc", "colour", "user_id")).alias("first")
    )
    with_first = per_colour.withColumn("pixel_first", F.min("first").over(Window.partitionBy(*PIXEL)))
    other = F.when(F.col("colour") != F.col("pixel_first.colour"), F.col("first.timestamp_utc"))
    per_pixel = with_first.groupBy(*PIXEL).agg(
        F.min("pixel_first").alias("first"), F.min(other).alias("covered")
    )
    return per_pixel.select(
        *PIXEL,
        F.col("first.timestamp_utc").alias("first_ts"),
        F.col("first.user_id").alias("user_id"),
        F.col("first.colour").alias("colour"),
        (F.unix_micros("covered") - F.unix_micros(F.col("first.timestamp_utc"))).alias("survived_us"),
    )


def hotspot_share_by_hour(p: DataFrame, size: int = 100, k: int = 10) -> DataFrame:
    """Share of each hour's placements that fall in the edition's k busiest size x size tiles.

    Over rows with a known time and a valid point.  The busiest tiles are
    ranked over the whole edition (placements descending, then tile_x,
    tile_y); that list has k rows per edition, so it is broadcast.  Both the
    ranking and the shares come from the checkpointed counts per tile and hour,
    so the placements are read once.
    """
    checkpoint_root(p.sparkSession)
    counts = _tile_rows(p, size).groupBy("edition", "hour", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    tiles = counts.groupBy("edition", "tile_x", "tile_y").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("edition").orderBy(F.desc("total"), "tile_x", "tile_y")
    top = tiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "edition", "tile_x", "tile_y", F.lit(True).alias("hot")
    )
    tagged = counts.join(F.broadcast(top), ["edition", "tile_x", "tile_y"], "left")
    per_hour = tagged.groupBy("edition", "hour").agg(
        F.sum("n").alias("placements"), F.sum(F.when(F.col("hot"), F.col("n")).otherwise(0)).alias("hotspot_placements")
    )
    return per_hour.withColumn("share", F.col("hotspot_placements") / F.col("placements"))


def pixel_color_history(p: DataFrame) -> DataFrame:
    """Every pixel's colours as validity intervals ``[valid_from, valid_to)``.

    At one instant the greatest colour, then the greatest user id, wins.
    Repainting a pixel in its own colour continues the interval.  The last
    interval of a pixel has no ``valid_to``.  All steps share one shuffle of the
    paint by pixel.
    """
    rows = with_slices(paint_rows(p), PIXEL, "timestamp_utc").repartition(*PIXEL, SLICE)
    shown = rows.groupBy(*PIXEL, SLICE, "timestamp_utc").agg(F.max(F.struct("colour", "user_id")).alias("w")).select(
        *PIXEL, SLICE, "timestamp_utc", "w.colour", "w.user_id"
    )
    seq = with_neighbour(shown, PIXEL, order=("timestamp_utc",), carry=("colour",))
    starts = seq.where(F.col("prev_colour").isNull() | (F.col("prev_colour") != F.col("colour"))).drop("prev_colour")
    spans = with_neighbour(starts, PIXEL, order=("timestamp_utc",), carry=("timestamp_utc",), following=True)
    return spans.select(
        *PIXEL, F.col("timestamp_utc").alias("valid_from"), F.col("next_timestamp_utc").alias("valid_to"), "colour", "user_id"
    )


def colour_survival(p: DataFrame) -> DataFrame:
    """How long pixels keep a colour: the Kaplan-Meier estimate per edition and colour, at each whole minute.

    Colours still standing at the edition's last placement count as lasting at
    least until then.  The intervals are summed up by minute first, so the curves
    are drawn from at most one row a minute.
    """
    ends = paint_rows(p).groupBy("edition").agg(F.max("timestamp_utc").alias("last_ts"))  # a row per edition
    lasted = F.unix_micros(F.coalesce("valid_to", "last_ts")) - F.unix_micros("valid_from")
    spans = pixel_color_history(p).join(F.broadcast(ends), "edition").groupBy("edition", "colour", F.floor(lasted / MICROS_PER_MINUTE).alias("minutes"))
    spans = spans.agg(F.count(F.lit(1)).alias("n"), F.count("valid_to").alias("replaced"))
    curve = Window.partitionBy("edition", "colour").orderBy("minutes")
    rows = spans.withColumn("at_risk", F.sum("n").over(curve.rowsBetween(0, Window.unboundedFollowing))).where("replaced > 0")
    survival = F.product(1 - F.col("replaced") / F.col("at_risk")).over(curve)
    return rows.select("edition", "colour", "minutes", "at_risk", "replaced", survival.alias("survival"))


# --- Reference queries (DuckDB) ----------------------------------------------

_BASE = PLACEMENTS_SQL + VALID_SQL

PIXEL_HEAT_SQL = _BASE + """
SELECT edition, x, y, count(*) AS placements, count(DISTINCT user_id) AS users
FROM v WHERE x IS NOT NULL GROUP BY edition, x, y
"""

PIXEL_CONTENTION_SQL = _BASE + """
, h AS (SELECT edition, x, y, count(*) AS placements, count(DISTINCT user_id) AS users
        FROM v WHERE x IS NOT NULL GROUP BY edition, x, y)
SELECT edition, rank, x, y, users, placements FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY edition ORDER BY users DESC, placements DESC, x, y) AS INT) AS rank
  FROM h) WHERE rank <= 20
"""

FINAL_CANVAS_SQL = _BASE + """
SELECT edition, x, y, colour, timestamp_utc AS last_ts, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY edition, x, y
                               ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) AS rn
  FROM paint) WHERE rn = 1
"""

CANVAS_AT_TIME_SQL = _BASE + """
SELECT x, y, colour, timestamp_utc AS last_ts, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY x, y
                               ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) AS rn
  FROM paint WHERE edition = '2022' AND timestamp_utc <= TIMESTAMP '2022-04-03 00:00:00') WHERE rn = 1
"""

CANVAS_DIFF_SQL = _BASE + """
, r AS (SELECT * FROM paint WHERE edition = '2022' AND timestamp_utc <= TIMESTAMP '2022-04-03 12:00:00')
, a AS (SELECT x, y, colour FROM (
    SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) rn
    FROM r) WHERE rn = 1)
, b AS (SELECT x, y, colour FROM (
    SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) rn
    FROM r WHERE timestamp_utc <= TIMESTAMP '2022-04-02 12:00:00') WHERE rn = 1)
, c AS (SELECT x, y, count(*) FILTER (WHERE timestamp_utc > TIMESTAMP '2022-04-02 12:00:00') AS changes
        FROM r GROUP BY x, y)
SELECT a.x, a.y, b.colour AS before, a.colour AS after, c.changes
FROM a LEFT JOIN b ON a.x = b.x AND a.y = b.y JOIN c ON a.x = c.x AND a.y = c.y
WHERE b.colour IS DISTINCT FROM a.colour
"""

TIMELAPSE_FRAMES_SQL = _BASE + """
, r AS (SELECT * FROM paint WHERE edition = '2022')
, f AS (SELECT date_trunc('hour', min(timestamp_utc)) AS first FROM r)
, k AS (SELECT r.*, f.first,
          greatest(1, CAST(ceil((epoch_us(r.timestamp_utc) - epoch_us(f.first)) / 3600000000.0) AS BIGINT)) AS k
        FROM r, f)
, w AS (SELECT x, y, k, first, colour FROM (
    SELECT *, row_number() OVER (PARTITION BY x, y, k
                                 ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) rn
    FROM k) WHERE rn = 1)
SELECT make_timestamp(epoch_us(first) + k * 3600000000) AS frame_ts, x, y, colour FROM (
  SELECT *, lag(colour) OVER (PARTITION BY x, y ORDER BY k) AS prev FROM w)
WHERE prev IS NULL OR prev <> colour
"""

_DISTINCT_PAINT_SQL = """
, d AS (SELECT DISTINCT edition, timestamp_utc, user_id, pixel_color, coordinate FROM p)
, dv AS (
  SELECT edition, timestamp_utc, user_id,
    CAST(split_part(coordinate, ',', 1) AS BIGINT) AS x, CAST(split_part(coordinate, ',', 2) AS BIGINT) AS y,
    upper(pixel_color) AS colour
  FROM d WHERE timestamp_utc IS NOT NULL AND regexp_full_match(coordinate, '[0-9]{1,9},[0-9]{1,9}')
    AND regexp_full_match(pixel_color, '#[0-9A-Fa-f]{6}'))
, s AS (SELECT *, lag(colour) OVER (PARTITION BY edition, x, y ORDER BY timestamp_utc, colour, user_id NULLS FIRST) AS prev
        FROM dv)
"""

PIXEL_OVERWRITES_SQL = _BASE + _DISTINCT_PAINT_SQL + """
SELECT edition, x, y, count(*) AS placements,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> colour) AS changes,
       count(DISTINCT user_id) AS users
FROM s GROUP BY edition, x, y
"""

COLOR_TRANSITIONS_SQL = _BASE + _DISTINCT_PAINT_SQL + """
SELECT edition, prev AS from_colour, colour AS to_colour, count(*) AS n
FROM s WHERE prev IS NOT NULL GROUP BY edition, prev, colour
"""

TILE_ACTIVITY_RANK_SQL = _BASE + """
, t AS (SELECT edition, date_trunc('hour', timestamp_utc) AS hour, x // 100 AS tile_x, y // 100 AS tile_y,
               count(*) AS placements
        FROM v WHERE timestamp_utc IS NOT NULL AND x IS NOT NULL GROUP BY ALL)
SELECT edition, hour, rank, tile_x, tile_y, placements FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY edition, hour ORDER BY placements DESC, tile_x, tile_y) AS INT) AS rank
  FROM t) WHERE rank <= 5
"""

CANVAS_EXTENT_BY_HOUR_SQL = _BASE + """
, h AS (SELECT edition, date_trunc('hour', timestamp_utc) AS hour,
               min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
        FROM v WHERE timestamp_utc IS NOT NULL AND x IS NOT NULL GROUP BY ALL)
SELECT *, max(max_x) OVER (PARTITION BY edition ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS max_x_so_far,
          max(max_y) OVER (PARTITION BY edition ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS max_y_so_far
FROM h
"""

EDITION_PIXEL_OVERLAP_SQL = _BASE + """
, fin AS (SELECT edition, x, y, colour FROM (
    SELECT *, row_number() OVER (PARTITION BY edition, x, y
                                 ORDER BY timestamp_utc DESC, colour DESC, user_id DESC NULLS LAST) rn
    FROM paint WHERE x BETWEEN 0 AND 999 AND y BETWEEN 0 AND 999) WHERE rn = 1)
, a AS (SELECT x, y, colour AS colour_2017 FROM fin WHERE edition = '2017')
, b AS (SELECT x, y, colour AS colour_2022 FROM fin WHERE edition = '2022')
SELECT coalesce(a.x, b.x) AS x, coalesce(a.y, b.y) AS y, colour_2017, colour_2022,
       CASE WHEN colour_2017 IS NOT NULL AND colour_2022 IS NOT NULL THEN colour_2017 = colour_2022 END AS same
FROM a FULL OUTER JOIN b ON a.x = b.x AND a.y = b.y
"""

PIXEL_FIRST_PAINTERS_SQL = _BASE + """
, f AS (SELECT edition, x, y, timestamp_utc AS first_ts, user_id, colour FROM (
    SELECT *, row_number() OVER (PARTITION BY edition, x, y ORDER BY timestamp_utc, colour, user_id NULLS FIRST) rn
    FROM paint) WHERE rn = 1)
, c AS (SELECT f.edition, f.x, f.y, min(paint.timestamp_utc) AS covered
        FROM f JOIN paint ON paint.edition = f.edition AND paint.x = f.x AND paint.y = f.y AND paint.colour <> f.colour
        GROUP BY f.edition, f.x, f.y)
SELECT f.edition, f.x, f.y, f.first_ts, f.user_id, f.colour, epoch_us(c.covered) - epoch_us(f.first_ts) AS survived_us
FROM f LEFT JOIN c ON f.edition = c.edition AND f.x = c.x AND f.y = c.y
"""

HOTSPOT_SHARE_BY_HOUR_SQL = _BASE + """
, v2 AS (SELECT edition, date_trunc('hour', timestamp_utc) AS hour, x // 100 AS tile_x, y // 100 AS tile_y
         FROM v WHERE timestamp_utc IS NOT NULL AND x IS NOT NULL)
, t AS (SELECT edition, tile_x, tile_y, count(*) AS n FROM v2 GROUP BY ALL)
, top AS (SELECT edition, tile_x, tile_y FROM (
    SELECT *, row_number() OVER (PARTITION BY edition ORDER BY n DESC, tile_x, tile_y) AS rank FROM t) WHERE rank <= 10)
SELECT v2.edition, hour, count(*) AS placements, count(top.tile_x) AS hotspot_placements,
       count(top.tile_x) / count(*) AS share
FROM v2 LEFT JOIN top ON v2.edition = top.edition AND v2.tile_x = top.tile_x AND v2.tile_y = top.tile_y
GROUP BY v2.edition, hour
"""

TILE_HOURLY_CUBE_SQL = PLACEMENTS_SQL + VALID_SQL + """
SELECT edition, date_trunc('hour', timestamp_utc) AS hour, x // 100 AS tile_x, y // 100 AS tile_y,
       count(*) AS placements, count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM v WHERE timestamp_utc IS NOT NULL AND x IS NOT NULL GROUP BY ALL
"""

PIXEL_COLOR_HISTORY_SQL = PLACEMENTS_SQL + VALID_SQL + """
, i AS (SELECT *, row_number() OVER (PARTITION BY edition, x, y, timestamp_utc
                                     ORDER BY colour DESC, user_id DESC NULLS LAST) AS rn FROM paint)
, s AS (SELECT *, lag(colour) OVER (PARTITION BY edition, x, y ORDER BY timestamp_utc) AS prev FROM i WHERE rn = 1)
SELECT edition, x, y, timestamp_utc AS valid_from,
       lead(timestamp_utc) OVER (PARTITION BY edition, x, y ORDER BY timestamp_utc) AS valid_to, colour, user_id
FROM s WHERE prev IS NULL OR prev <> colour
"""

COLOUR_SURVIVAL_SQL = PIXEL_COLOR_HISTORY_SQL.replace("SELECT edition, x, y, timestamp_utc AS valid_from", ", o AS (SELECT edition, x, y, timestamp_utc AS valid_from") + """)
, l AS (SELECT edition, colour, valid_to,
               (epoch_us(coalesce(valid_to, (SELECT max(timestamp_utc) FROM paint WHERE paint.edition = o.edition))) - epoch_us(valid_from)) // 60000000 AS minutes FROM o)
, g AS (SELECT edition, colour, minutes, count(*) AS n, count(valid_to) AS replaced FROM l GROUP BY ALL)
, r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY edition, colour ORDER BY minutes DESC) AS BIGINT) AS at_risk FROM g)
SELECT edition, colour, minutes, at_risk, replaced, product(1 - replaced / at_risk) OVER (PARTITION BY edition, colour ORDER BY minutes) AS survival
FROM r WHERE replaced > 0
"""
