"""User behaviour: sessions, placement gaps, cooldown violations, automation signals.

Every per-user sequence is computed with ``operators.sequence``, which splits a
user's history into time buckets; the automated account that holds a large
share of all rows is then spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvaslake.functions.time import MICROS_PER_MINUTE, MICROS_PER_SECOND
from canvaslake.operators.normalize import PLACEMENTS_SQL
from canvaslake.operators.prepare import DEDUP_COLUMNS, drop_exact_repeats, known_user, with_point_and_colour
from canvaslake.operators.quantiles import exact_quantiles
from canvaslake.operators.sequence import with_previous
from canvaslake.session import checkpoint_root

USER = ("edition", "user_id")
QUANTILES = (0.5, 0.9, 0.99)


def _timed_known(p: DataFrame) -> DataFrame:
    return p.where(F.col("timestamp_utc").isNotNull() & known_user())


def user_gaps(p: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct placements of each known user, in microseconds."""
    rows = _timed_known(p.select(*DEDUP_COLUMNS))
    seq = with_previous(
        rows, keys=USER, order=("timestamp_utc",), carry=("timestamp_utc",), distinct_on=DEDUP_COLUMNS
    )
    return seq.where(F.col("prev_timestamp_utc").isNotNull()).select(
        *USER, (F.unix_micros("timestamp_utc") - F.unix_micros("prev_timestamp_utc")).alias("gap_us")
    )


def user_sessions(p: DataFrame, gap_micros: int = 30 * MICROS_PER_MINUTE) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap`` without a placement.

    Rows are counted per (user, time bucket) with buckets exactly ``gap``
    wide.  Two rows in one bucket are less than ``gap`` apart, so a session
    can only start at the first row of a bucket: it does when the previous
    non-empty bucket of the user ended more than ``gap`` earlier.  The rows
    themselves are only aggregated (partially, inside each map task); the
    session numbering runs over one row per (user, bucket), a count bounded by
    the time span rather than by how many rows a user has.
    """
    rows = _timed_known(p).select(*USER, "timestamp_utc")
    us = F.unix_micros("timestamp_utc")
    buckets = rows.groupBy(*USER, ((us - F.pmod(us, F.lit(gap_micros))) / F.lit(gap_micros)).cast("long").alias("b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp_utc").alias("first_ts"),
        F.max("timestamp_utc").alias("last_ts"),
    )
    w = Window.partitionBy(*USER).orderBy("b")
    previous_end = F.lag("last_ts").over(w)
    starts = previous_end.isNull() | (
        F.unix_micros("first_ts") - F.unix_micros(previous_end) > F.lit(gap_micros)
    )
    flagged = buckets.withColumn("start", starts.cast("int"))
    numbered = flagged.withColumn(
        "session_no", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy(*USER, "session_no").agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("n").alias("placements"),
    )


def cooldown_violations(p: DataFrame, cooldown_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Users who placed sooner after their previous placement than the cooldown allows."""
    rows = _timed_known(p.select(*DEDUP_COLUMNS))
    seq = with_previous(
        rows,
        keys=USER,
        order=("timestamp_utc", "coordinate", "pixel_color"),
        carry=("timestamp_utc",),
        distinct_on=DEDUP_COLUMNS,
    )
    gap = F.unix_micros("timestamp_utc") - F.unix_micros("prev_timestamp_utc")
    per_user = seq.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_if(gap < F.lit(cooldown_micros)).alias("violations"),
        F.min(gap).alias("min_gap_us"),
    )
    return per_user.where(F.col("violations") > 0)


def user_gap_quantiles(p: DataFrame, qs=QUANTILES) -> DataFrame:
    """Exact 0.5, 0.9 and 0.99 quantiles and the mean of user gaps per edition, in seconds.

    The exact quantiles read the gaps more than once (a coarse and a fine
    histogram), so the two-column gap table is checkpointed to the shared
    checkpoint folder first instead of recomputing every gap.
    """
    checkpoint_root(p.sparkSession)
    gaps = user_gaps(p).checkpoint()
    quant = exact_quantiles(gaps, ["edition"], "gap_us", qs)
    names = {q: f"p{int(round(q * 100))}" for q in qs}
    wide = quant.groupBy("edition").agg(
        F.first("n").alias("n_gaps"),
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(names[q]) for q in qs],
    )
    means = gaps.groupBy("edition").agg((F.avg("gap_us") / MICROS_PER_SECOND).alias("mean_gap"))
    return wide.join(means, on="edition").select(
        "edition",
        F.col("n_gaps").cast("long"),
        *[(F.col(names[q]) / MICROS_PER_SECOND).alias(names[q]) for q in qs],
        "mean_gap",
    )


def approx_gap_quantiles(p: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate gap quantiles per edition from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10,000 has a rank error of about
    1/10,000 of n, well inside 1%.
    """
    gaps = user_gaps(p).withColumn("gap_s", F.col("gap_us") / MICROS_PER_SECOND)
    agg = gaps.groupBy("edition").agg(
        F.percentile_approx("gap_s", list(qs), accuracy).alias("est"), F.count(F.lit(1)).alias("n_gaps")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("est").alias("g"))
    return agg.select("edition", "n_gaps", F.explode(pairs).alias("e")).select(
        "edition", F.col("e.q").alias("q"), F.col("e.g").cast("double").alias("gap_est"), "n_gaps"
    )


def user_features(p: DataFrame, cooldown_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Behaviour features per known user: volume, timing and spatial spread.

    placements (distinct rows), active_hours, rate_per_hour, mean_gap_s,
    gap_cv (standard deviation over mean of gaps; low means machine-regular
    timing), fast_share (gaps shorter than the cooldown), pixels, pixel_reuse,
    colours, and span (bounding-box diagonal of the painted points).
    """
    rows = p.select(*DEDUP_COLUMNS).where(known_user())
    timed = with_previous(
        _timed_known(rows), keys=USER, order=("timestamp_utc",), carry=("timestamp_utc",), distinct_on=DEDUP_COLUMNS
    )
    untimed = drop_exact_repeats(rows.where(F.col("timestamp_utc").isNull()))
    gap = F.unix_micros("timestamp_utc") - F.unix_micros("prev_timestamp_utc")
    placed = with_point_and_colour(timed.unionByName(untimed, allowMissingColumns=True)).withColumn("gap_us", gap)
    f = placed.groupBy(*USER).agg(
        F.avg("gap_us").alias("mean_gap_us"),
        F.stddev_pop("gap_us").alias("sd_gap_us"),
        F.avg((F.col("gap_us") < F.lit(cooldown_micros)).cast("double")).alias("fast_share"),
        F.count(F.lit(1)).alias("placements"),
        ((F.unix_micros(F.max("timestamp_utc")) - F.unix_micros(F.min("timestamp_utc"))) / 3.6e9).alias("active_hours"),
        F.count_distinct("x", "y").alias("pixels"),
        F.count_distinct("colour").alias("colours"),
        F.sqrt((F.max("x") - F.min("x")) ** 2 + (F.max("y") - F.min("y")) ** 2).alias("span"),
    )
    return f.select(
        *USER,
        "placements",
        F.coalesce("active_hours", F.lit(0.0)).alias("active_hours"),
        (F.col("placements") / F.greatest(F.coalesce("active_hours", F.lit(0.0)), F.lit(1.0))).alias("rate_per_hour"),
        (F.col("mean_gap_us") / MICROS_PER_SECOND).alias("mean_gap_s"),
        F.when(F.col("mean_gap_us") > 0, F.col("sd_gap_us") / F.col("mean_gap_us")).alias("gap_cv"),
        F.coalesce("fast_share", F.lit(0.0)).alias("fast_share"),
        "pixels",
        (F.lit(1.0) - F.col("pixels") / F.col("placements")).alias("pixel_reuse"),
        "colours",
        F.coalesce("span", F.lit(0.0)).alias("span"),
    )


def bot_account_scores(p: DataFrame) -> DataFrame:
    """Likelihood in [0, 1] that a user is an automated account.

    Three signals, each in [0, 1], averaged: placing faster than the cooldown
    allows (``fast_share``), machine-regular timing (``1 / (1 + gap_cv)``), and
    sustained volume (placements per active hour against the 12 per hour a
    person can reach under a 5 minute cooldown, capped at 1).  Every known user
    gets a score; few placements give few signs and thus a low one.
    """
    f = user_features(p)
    regular = F.when(F.col("gap_cv").isNull(), F.lit(0.0)).otherwise(1.0 / (1.0 + F.col("gap_cv")))
    volume = F.least(F.lit(1.0), F.col("rate_per_hour") / F.lit(12.0))
    score = (F.col("fast_share") + regular + volume) / 3.0
    return f.select(
        *USER, "placements", "rate_per_hour", "gap_cv", "fast_share", score.alias("score"),
    ).withColumn("likely_bot", F.col("score") >= 0.6)


def user_behaviour_clusters(p: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means clusters of users on standardised behaviour features.

    Spark ML's KMeans runs distributed (each iteration is one pass with
    partial sums per centre).  Clusters are then named from their centres:
    the one with the highest fast-placement share is 'automated', the one
    with the highest rate of the rest 'organised', the others 'casual'.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(p.sparkSession)
    f = user_features(p).fillna(0.0, subset=["gap_cv", "mean_gap_s"])
    f = f.withColumn("log_rate", F.log1p("rate_per_hour")).withColumn("log_gap", F.log1p("mean_gap_s"))
    # The scaler, every K-means iteration and the output read the features.
    f = f.withColumn("log_span", F.log1p("span")).checkpoint()
    cols = ["log_rate", "log_gap", "gap_cv", "fast_share", "pixel_reuse", "colours", "log_span"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(f)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    centres = clustered.groupBy("cluster").agg(
        F.avg("fast_share").alias("c_fast"), F.avg("rate_per_hour").alias("c_rate")
    )
    # ``centres`` has k rows, so ranking them in one unpartitioned window is cheap.
    named = centres.withColumn("by_fast", F.row_number().over(Window.orderBy(F.desc("c_fast"), "cluster")))
    rest_rate = F.when(F.col("by_fast") == 1, F.lit(-1.0)).otherwise(F.col("c_rate"))
    named = named.withColumn("by_rate", F.row_number().over(Window.orderBy(F.desc(rest_rate), "cluster")))
    label = (
        F.when(F.col("by_fast") == 1, F.lit("automated"))
        .when(F.col("by_rate") == 1, F.lit("organised"))
        .otherwise(F.lit("casual"))
    )
    names = named.select("cluster", label.alias("behaviour"))
    return clustered.join(F.broadcast(names), on="cluster").select(
        *USER, "cluster", "behaviour", "placements", "rate_per_hour", "mean_gap_s", "gap_cv", "fast_share",
        "pixel_reuse", "colours", "span",
    )


# --- Reference queries (DuckDB) ----------------------------------------------

_DISTINCT_USER_ROWS_SQL = """
, d AS (SELECT DISTINCT edition, timestamp_utc, user_id, pixel_color, coordinate FROM p
        WHERE timestamp_utc IS NOT NULL AND user_id <> '')
"""

USER_SESSIONS_SQL = PLACEMENTS_SQL + """
, r AS (SELECT edition, user_id, timestamp_utc FROM p WHERE timestamp_utc IS NOT NULL AND user_id <> '')
, s AS (SELECT *, CASE WHEN lag(timestamp_utc) OVER w IS NULL
                        OR epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER w) > 1800000000
                       THEN 1 ELSE 0 END AS start
        FROM r WINDOW w AS (PARTITION BY edition, user_id ORDER BY timestamp_utc))
, n AS (SELECT *, sum(start) OVER (PARTITION BY edition, user_id ORDER BY timestamp_utc, start DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM s)
SELECT edition, user_id, CAST(session_no AS INT) AS session_no, min(timestamp_utc) AS start_ts,
       max(timestamp_utc) AS end_ts, count(*) AS placements
FROM n GROUP BY edition, user_id, session_no
"""

COOLDOWN_VIOLATIONS_SQL = PLACEMENTS_SQL + _DISTINCT_USER_ROWS_SQL + """
, g AS (SELECT edition, user_id,
               epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER (
                 PARTITION BY edition, user_id ORDER BY timestamp_utc, coordinate NULLS FIRST,
                 pixel_color NULLS FIRST)) AS gap
        FROM d)
SELECT edition, user_id, count(*) AS placements, count(*) FILTER (WHERE gap < 300000000) AS violations,
       min(gap) AS min_gap_us
FROM g GROUP BY edition, user_id HAVING count(*) FILTER (WHERE gap < 300000000) > 0
"""

USER_GAP_QUANTILES_SQL = PLACEMENTS_SQL + _DISTINCT_USER_ROWS_SQL + """
, g AS (SELECT edition,
               epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER (
                 PARTITION BY edition, user_id ORDER BY timestamp_utc)) AS gap
        FROM d)
, r AS (SELECT edition, gap, row_number() OVER (PARTITION BY edition ORDER BY gap) AS rn,
               count(*) OVER (PARTITION BY edition) AS n
        FROM g WHERE gap IS NOT NULL)
SELECT edition, max(n) AS n_gaps,
       min(gap) FILTER (WHERE rn >= greatest(1, ceil(0.5 * n))) / 1e6 AS p50,
       min(gap) FILTER (WHERE rn >= greatest(1, ceil(0.9 * n))) / 1e6 AS p90,
       min(gap) FILTER (WHERE rn >= greatest(1, ceil(0.99 * n))) / 1e6 AS p99,
       avg(gap) / 1e6 AS mean_gap
FROM r GROUP BY edition
"""
