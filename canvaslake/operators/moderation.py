"""What moderators painted over: the pixels inside each rectangle and their state just before.

Rectangles meet pixels on a grid whose cells fit the rectangle: an eighth of its
longer side or more, so that a rectangle of any size takes at most 81 cells and a
large one is spread over many.

A pixel's placements are then summed up between the moments at which actions
covered it.  The sums are formed while the placements are read, so a contested
pixel costs no more than a quiet one, and windows run over the moments only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.functions import canonical_colour
from canvaslake.functions.coordinate import coordinate_kind, rectangle_part
from canvaslake.operators.normalize import PLACEMENTS_SQL, normalize_hex
from canvaslake.operators.prepare import VALID_SQL, known_user, paint_rows
from canvaslake.session import checkpoint_root

CORNERS = ("x1", "y1", "x2", "y2")
ACTION = ("timestamp_utc", "user_id", "pixel_color", *CORNERS)


def moderation_actions(placements: DataFrame) -> DataFrame:
    """Rows whose coordinate is a rectangle and whose time is readable, equal ones once."""
    rows = placements.where((coordinate_kind("coordinate") == "rect") & F.col("timestamp_utc").isNotNull())
    corners = [rectangle_part("coordinate", i).alias(name) for i, name in enumerate(CORNERS, start=1)]
    return rows.select("timestamp_utc", "user_id", "pixel_color", *corners).distinct()


def covered_pixels(actions: DataFrame, pixels: DataFrame) -> DataFrame:
    """Every pair of an action and one of the ``pixels`` (distinct ``x, y``) in its rectangle, edges included."""
    longer = F.greatest(F.abs(F.col("x1") - F.col("x2")), F.abs(F.col("y1") - F.col("y2"))) + 1
    placed = actions.withColumn("level", F.greatest(F.length(F.bin(longer)) - 3, F.lit(0)))  # cells of 2 ** level pixels a side
    levels = [r.level for r in placed.select("level").distinct().collect()]  # at most 28, as coordinates have nine digits
    cells = lambda axis: F.explode(F.expr(f"sequence(least({axis}1, {axis}2) >> level, greatest({axis}1, {axis}2) >> level)"))
    rectangles = placed.withColumn("cell_x", cells("x")).withColumn("cell_y", cells("y"))
    points = pixels.withColumn("level", F.explode(F.lit(levels).cast("array<int>"))).withColumns({"cell_x": F.expr("x >> level"), "cell_y": F.expr("y >> level")})
    inside = F.expr("x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)")
    return points.join(rectangles, ["level", "cell_x", "cell_y"]).where(inside).select(*ACTION, "x", "y")


def rectangle_effects(canvas_2022: DataFrame, moderation_2022: DataFrame) -> DataFrame:
    """For each action and painted pixel it covered: the colour just before, and how many users had painted the pixel.

    The colour is that of the latest earlier placement or covering action, ties
    going to the greatest colour text; an action whose colour is invalid paints
    nothing.  Pixels without an earlier placement give no row.
    """
    checkpoint_root(canvas_2022.sparkSession)
    placements = normalize_hex(canvas_2022)
    actions = moderation_actions(placements.unionByName(normalize_hex(moderation_2022))).checkpoint()
    painted = paint_rows(placements).select("x", "y", "timestamp_utc", "colour", "user_id")
    covered = covered_pixels(actions, painted.select("x", "y").distinct()).checkpoint()

    moments = covered.groupBy("x", "y").agg(F.collect_set("timestamp_utc").alias("moments"))
    following = F.array_min(F.filter("moments", lambda t: t > F.col("timestamp_utc")))
    # What each user did on a pixel between two moments, under the later one.
    by_user = (
        painted.join(moments, ["x", "y"]).withColumn("moment", following).where(F.col("moment").isNotNull())
        .groupBy("x", "y", "user_id", "moment").agg(F.max(F.struct("timestamp_utc", "colour")).alias("placed")).checkpoint()
    )
    placed = by_user.groupBy("x", "y", "moment").agg(F.max("placed").alias("placed"))
    arrived = by_user.where(known_user()).groupBy("x", "y", "user_id").agg(F.min("moment").alias("moment"))
    arrived = arrived.groupBy("x", "y", "moment").agg(F.count(F.lit(1)).alias("arrived"))
    acted = covered.groupBy("x", "y", F.col("timestamp_utc").alias("moment")).agg(F.max(canonical_colour("pixel_color")).alias("colour"))
    acted = acted.withColumn("acted", F.when(F.col("colour").isNotNull(), F.struct(F.col("moment").alias("timestamp_utc"), "colour"))).drop("colour")

    up_to = Window.partitionBy("x", "y").orderBy("moment")
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    states = acted.join(placed, ["x", "y", "moment"], "left").join(arrived, ["x", "y", "moment"], "left").select(
        "x", "y", F.col("moment").alias("timestamp_utc"), F.max("placed").over(up_to).alias("placed"),
        F.greatest(F.max("placed").over(up_to), F.max("acted").over(before)).getField("colour").alias("colour_before"),
        F.coalesce(F.sum("arrived").over(up_to), F.lit(0)).alias("painters"),
    )
    shown = states.where(F.col("placed").isNotNull()).drop("placed")
    return covered.join(shown, ["x", "y", "timestamp_utc"]).select(*ACTION, "x", "y", "colour_before", "painters")


# Reference query: every event on a covered pixel is compared with every action.
RECTANGLE_EFFECTS_SQL = PLACEMENTS_SQL.replace("FROM canvas_2022)", "FROM (FROM canvas_2022 UNION ALL FROM moderation_2022))") + VALID_SQL + r"""
, a AS (
  SELECT DISTINCT timestamp_utc, user_id, pixel_color, colour, c[1] AS x1, c[2] AS y1, c[3] AS x2, c[4] AS y2
  FROM (SELECT *, CAST(string_split(coordinate, ',') AS BIGINT[]) AS c
        FROM (SELECT * FROM v WHERE regexp_full_match(coordinate, '[0-9]{1,9}(,[0-9]{1,9}){3}')))
  WHERE edition = '2022' AND timestamp_utc IS NOT NULL)
, px AS (SELECT * FROM paint WHERE edition = '2022' AND shard <> 'moderation')
, c AS (SELECT a.*, x, y FROM a JOIN (SELECT DISTINCT x, y FROM px)
        ON x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
, e AS (SELECT x, y, timestamp_utc AS t, colour, user_id, true AS placed FROM px
        UNION ALL SELECT x, y, timestamp_utc, colour, NULL, false FROM c WHERE colour IS NOT NULL)
SELECT c.timestamp_utc, c.user_id, c.pixel_color, x1, y1, x2, y2, c.x, c.y, arg_max(e.colour, (e.t, e.colour)) AS colour_before,
       count(DISTINCT CASE WHEN placed AND e.user_id <> '' THEN e.user_id END) AS painters
FROM c JOIN e ON e.x = c.x AND e.y = c.y AND e.t < c.timestamp_utc GROUP BY ALL HAVING bool_or(placed)
"""
