"""Activity analyses: per edition, per user, per colour and per time bucket.

All of these are aggregations with map-side partial aggregation, so a hot
user or colour is reduced inside each task before anything is shuffled.
Distinct counts are exact; Spark rewrites them into a first aggregation keyed
by (group, value), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.functions import utc_date, utc_hour, utc_minute
from canvaslake.operators.normalize import PLACEMENTS_SQL
from canvaslake.operators.prepare import VALID_SQL, known_user, with_point_and_colour


def _timed():
    return F.col("timestamp_utc").isNotNull()


def _known_user_id():
    return F.when(known_user(), F.col("user_id"))


def edition_summary(p: DataFrame) -> DataFrame:
    """Headline figures per edition."""
    v = with_point_and_colour(p)
    return v.groupBy("edition").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_distinct(_known_user_id()).alias("users"),
        F.min("timestamp_utc").alias("first_ts"),
        F.max("timestamp_utc").alias("last_ts"),
        F.count_if(F.col("timestamp_utc").isNull()).alias("bad_time"),
        F.count_distinct("pixel_color").alias("colors"),
        F.count_distinct("x", "y").alias("pixels"),
    )


def placements_per_user(p: DataFrame) -> DataFrame:
    """Placements, active period, distinct pixels and colours of every user."""
    v = with_point_and_colour(p).where(known_user())
    return v.groupBy("edition", "user_id").agg(
        F.count(F.lit(1)).alias("placements"),
        F.min("timestamp_utc").alias("first_ts"),
        F.max("timestamp_utc").alias("last_ts"),
        F.count_distinct("x", "y").alias("pixels"),
        F.count_distinct("pixel_color").alias("colors"),
    )


def edition_totals(p: DataFrame) -> DataFrame:
    """Rows per edition: one row per edition, a table of proven size."""
    return p.groupBy("edition").agg(F.count(F.lit(1)).alias("edition_rows"))


def top_users(p: DataFrame, k: int = 10) -> DataFrame:
    """The k most active users per edition, with their share of all the edition's rows."""
    counts = p.where(known_user()).groupBy("edition", "user_id").agg(F.count(F.lit(1)).alias("placements"))
    w = Window.partitionBy("edition").orderBy(F.desc("placements"), F.asc("user_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = top.join(F.broadcast(edition_totals(p)), on="edition")
    return top.select(
        "edition",
        F.col("rank").cast("int"),
        "user_id",
        "placements",
        (F.col("placements") / F.col("edition_rows")).alias("share"),
    )


def color_usage(p: DataFrame) -> DataFrame:
    """Placements and users per valid colour (case folded), with its share of the edition."""
    v = with_point_and_colour(p).where(F.col("colour").isNotNull())
    per = v.groupBy("edition", "colour").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("user_id").alias("users")
    )
    w = Window.partitionBy("edition")
    return per.select(
        "edition", "colour", "placements", "users", (F.col("placements") / F.sum("placements").over(w)).alias("share")
    )


def color_usage_hourly(p: DataFrame) -> DataFrame:
    """Placements per valid colour per UTC hour."""
    v = with_point_and_colour(p).where(_timed() & F.col("colour").isNotNull())
    return v.groupBy("edition", utc_hour("timestamp_utc").alias("hour"), "colour").agg(
        F.count(F.lit(1)).alias("placements")
    )


def placements_per_minute(p: DataFrame) -> DataFrame:
    """Placements and distinct known users per UTC minute."""
    return p.where(_timed()).groupBy("edition", utc_minute("timestamp_utc").alias("minute")).agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct(_known_user_id()).alias("users")
    )


def distinct_users_per_hour(p: DataFrame) -> DataFrame:
    """Exact distinct known users and placements per UTC hour."""
    return p.where(_timed()).groupBy("edition", utc_hour("timestamp_utc").alias("hour")).agg(
        F.count_distinct(_known_user_id()).alias("users"), F.count(F.lit(1)).alias("placements")
    )


def approx_users_per_hour(p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct known users per UTC hour estimated with HyperLogLog++.

    The sketch is a fixed-size partial aggregate, so memory per group does not
    grow with the number of users.
    """
    return p.where(_timed()).groupBy("edition", utc_hour("timestamp_utc").alias("hour")).agg(
        F.approx_count_distinct(_known_user_id(), rsd).alias("users_est"), F.count(F.lit(1)).alias("placements")
    )


def new_users_per_hour(p: DataFrame) -> DataFrame:
    """Users seen for the first time in each hour, and the running total of users.

    The placements shrink to one row per user and hour before anything else.
    """
    hours = p.where(_timed() & known_user()).select("edition", "user_id", utc_hour("timestamp_utc").alias("hour")).distinct()
    first = F.min("hour").over(Window.partitionBy("edition", "user_id"))
    per_hour = hours.withColumn("is_first", F.col("hour") == first).groupBy("edition", "hour").agg(
        F.count_if("is_first").alias("new_users")
    )
    w = Window.partitionBy("edition").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("edition", "hour", "new_users", F.sum("new_users").over(w).alias("total_users"))


def user_daily_return(p: DataFrame) -> DataFrame:
    """Users active each UTC day, and how many of them were active the next day too."""
    days = p.where(_timed() & known_user()).select("edition", "user_id", utc_date("timestamp_utc").alias("day")).distinct()
    w = Window.partitionBy("edition", "user_id").orderBy("day")
    flagged = days.withColumn("back", F.lead("day").over(w) == F.date_add("day", 1))
    return flagged.groupBy("edition", "day").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.coalesce("back", F.lit(False))).alias("returned")
    )


def user_favourite_color(p: DataFrame) -> DataFrame:
    """Each known user's most-placed valid colour; ties go to the smallest colour text."""
    v = with_point_and_colour(p).where(known_user() & F.col("colour").isNotNull())
    per = v.groupBy("edition", "user_id", "colour").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("edition", "user_id").agg(
        F.min_by(F.struct("colour", "n"), F.struct((-F.col("n")).alias("neg"), F.col("colour"))).alias("best"),
        F.sum("n").alias("total"),
    ).select("edition", "user_id", F.col("best.colour").alias("colour"), F.col("best.n").alias("placements"), "total")


# --- Reference queries (DuckDB) ----------------------------------------------

_BASE = PLACEMENTS_SQL + VALID_SQL

EDITION_SUMMARY_SQL = _BASE + """
SELECT edition, count(*) AS placements,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
       min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS bad_time,
       count(DISTINCT pixel_color) AS colors,
       count(DISTINCT CASE WHEN x IS NOT NULL THEN (x, y) END) AS pixels
FROM v GROUP BY edition
"""

PLACEMENTS_PER_USER_SQL = _BASE + """
SELECT edition, user_id, count(*) AS placements, min(timestamp_utc) AS first_ts, max(timestamp_utc) AS last_ts,
       count(DISTINCT CASE WHEN x IS NOT NULL THEN (x, y) END) AS pixels, count(DISTINCT pixel_color) AS colors
FROM v WHERE user_id <> '' GROUP BY edition, user_id
"""

TOP_USERS_SQL = _BASE + """
, tot AS (SELECT edition, count(*) AS n FROM p GROUP BY edition)
, c AS (SELECT edition, user_id, count(*) AS placements FROM p WHERE user_id <> '' GROUP BY ALL)
SELECT c.edition, rank, user_id, placements, placements / tot.n AS share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY edition ORDER BY placements DESC, user_id) AS INT) AS rank FROM c) c
JOIN tot ON c.edition = tot.edition WHERE rank <= 10
"""

COLOR_USAGE_SQL = _BASE + """
SELECT edition, colour, count(*) AS placements, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY edition) AS share
FROM v WHERE colour IS NOT NULL GROUP BY edition, colour
"""

COLOR_USAGE_HOURLY_SQL = _BASE + """
SELECT edition, date_trunc('hour', timestamp_utc) AS hour, colour, count(*) AS placements
FROM v WHERE timestamp_utc IS NOT NULL AND colour IS NOT NULL GROUP BY ALL
"""

PLACEMENTS_PER_MINUTE_SQL = _BASE + """
SELECT edition, date_trunc('minute', timestamp_utc) AS minute, count(*) AS placements,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM p WHERE timestamp_utc IS NOT NULL GROUP BY ALL
"""

DISTINCT_USERS_PER_HOUR_SQL = _BASE + """
SELECT edition, date_trunc('hour', timestamp_utc) AS hour,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users, count(*) AS placements
FROM p WHERE timestamp_utc IS NOT NULL GROUP BY ALL
"""

NEW_USERS_PER_HOUR_SQL = _BASE + """
, r AS (SELECT edition, user_id, timestamp_utc FROM p WHERE timestamp_utc IS NOT NULL AND user_id <> '')
, h AS (SELECT DISTINCT edition, date_trunc('hour', timestamp_utc) AS hour FROM r)
, f AS (SELECT edition, date_trunc('hour', min(timestamp_utc)) AS hour FROM r GROUP BY edition, user_id)
, n AS (SELECT edition, hour, count(*) AS new_users FROM f GROUP BY ALL)
SELECT h.edition, h.hour, coalesce(n.new_users, 0) AS new_users,
       sum(coalesce(n.new_users, 0)) OVER (PARTITION BY h.edition ORDER BY h.hour
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_users
FROM h LEFT JOIN n ON h.edition = n.edition AND h.hour = n.hour
"""

USER_DAILY_RETURN_SQL = _BASE + """
, d AS (SELECT DISTINCT edition, user_id, CAST(timestamp_utc AS DATE) AS day
        FROM p WHERE timestamp_utc IS NOT NULL AND user_id <> '')
SELECT a.edition, a.day, count(*) AS users, count(b.user_id) AS returned
FROM d a LEFT JOIN d b ON a.edition = b.edition AND a.user_id = b.user_id AND b.day = a.day + 1
GROUP BY a.edition, a.day
"""

USER_FAVOURITE_COLOR_SQL = _BASE + """
, c AS (SELECT edition, user_id, colour, count(*) AS n FROM v
        WHERE user_id <> '' AND colour IS NOT NULL GROUP BY ALL)
SELECT edition, user_id, colour, n AS placements, total FROM (
  SELECT *, row_number() OVER (PARTITION BY edition, user_id ORDER BY n DESC, colour) AS rn,
         sum(n) OVER (PARTITION BY edition, user_id) AS total FROM c) WHERE rn = 1
"""

APPROX_USERS_PER_HOUR_SQL = DISTINCT_USERS_PER_HOUR_SQL.replace("AS users,", "AS users_est,")
