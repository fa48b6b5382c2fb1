"""Who is on the canvas: distinct users of any span of hours, and how many are there at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.functions import utc_hour
from canvaslake.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from canvaslake.operators.prepare import known_user
from canvaslake.operators.users import USER_SESSIONS_SQL, user_sessions

# Sketches of 2**14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def hourly_user_sketches(p: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One mergeable sketch of the known users for each edition and hour with placements, at most a few kilobytes each."""
    users = F.when(known_user(), F.col("user_id"))
    return p.where(F.col("timestamp_utc").isNotNull()).groupBy("edition", utc_hour("timestamp_utc").alias("hour")).agg(F.hll_sketch_agg(users, bits).alias("users"))


def day_long_spans(sketches: DataFrame) -> DataFrame:
    """For each edition and hour that has a sketch, the 24 hours of which it is the last."""
    return sketches.select("edition", F.expr("hour - INTERVAL 23 HOURS").alias("from_hour"), F.expr("hour + INTERVAL 1 HOUR").alias("to_hour"))


def users_in_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Estimated distinct users of each span (``edition, from_hour, to_hour``, whole hours, the last excluded).

    Only sketches are read.  A user who was active in several hours counts once.
    """
    span = ["edition", "from_hour", "to_hour"]
    hours = F.when(F.col("from_hour") < F.col("to_hour"), F.expr("sequence(from_hour, to_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR)"))
    wanted = spans.select(*span).distinct().withColumn("hour", F.explode_outer(hours))
    merged = wanted.join(sketches, ["edition", "hour"], "left").groupBy(*span).agg(F.hll_union_agg("users").alias("users"))
    return merged.select(*span, F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("long").alias("users_est"))


def peak_concurrent_users(p: DataFrame, gap_micros: int = 30 * MICROS_PER_MINUTE) -> DataFrame:
    """The greatest number of users present at one instant of each hour, and the earliest such instant.

    Users are present from the start to the end of a session, both included.  The
    changes in their number are summed up by minute, so a task follows one minute
    at a time, and only one row a minute is added up in order.
    """
    sessions = user_sessions(p, gap_micros).select("edition", F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("stop"))
    hour_of = lambda us: F.floor(F.col(us) / MICROS_PER_HOUR)
    # Every hour with someone present has an instant at its start, though nothing may change there.
    hours = sessions.select("edition", F.explode(F.sequence(hour_of("start"), hour_of("stop"))).alias("hour")).distinct()
    changes = (
        sessions.select("edition", F.col("start").alias("us"), F.lit(1).alias("change"))
        .unionByName(sessions.select("edition", (F.col("stop") + 1).alias("us"), F.lit(-1).alias("change")))
        .unionByName(hours.select("edition", (F.col("hour") * MICROS_PER_HOUR).alias("us"), F.lit(0).alias("change")))
        .groupBy("edition", "us").agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("us") / MICROS_PER_MINUTE))
    )
    within = Window.partitionBy("edition", "minute").orderBy("us")
    minutes = changes.withColumn("present", F.sum("change").over(within)).groupBy("edition", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("present", (-F.col("us")).alias("before"))).alias("peak")
    )
    earlier = Window.partitionBy("edition").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    present = F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("peak.present")
    peaks = minutes.select("edition", F.floor(F.col("minute") / 60).alias("hour"), F.struct(present.alias("present"), "peak.before").alias("peak"))
    peaks = peaks.groupBy("edition", "hour").agg(F.max("peak").alias("peak")).where("peak.present > 0")
    return peaks.select(
        "edition", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), F.col("peak.present").alias("peak_users"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_ts"),
    )


# Reference query: the users present are counted at every start of a session or hour.
PEAK_CONCURRENT_USERS_SQL = USER_SESSIONS_SQL.replace("SELECT edition, user_id, CAST(session_no", ", z AS (SELECT edition, user_id, CAST(session_no") + """)
, h AS (SELECT DISTINCT edition, unnest(generate_series(date_trunc('hour', start_ts), date_trunc('hour', end_ts), INTERVAL 1 HOUR)) AS t FROM z)
, i AS (SELECT edition, t FROM h UNION SELECT edition, start_ts FROM z)
, c AS (SELECT i.edition, i.t, count(*) AS n FROM i JOIN z ON z.edition = i.edition AND z.start_ts <= i.t AND z.end_ts >= i.t GROUP BY ALL)
SELECT edition, date_trunc('hour', t) AS hour, max(n) AS peak_users, arg_max(t, (n, -epoch_us(t))) AS peak_ts FROM c GROUP BY ALL
"""
