"""Alerts, while placements stream in, about users who place sooner than the cooldown allows.

State is kept for a group of users and a slot of time: few enough states that a
batch updates each as one table, and small ones, as a busy account is spread over
the slots.  Placements at the end of a slot are also sent to the next one, whose
first placements may follow them too soon.  A placement that arrives late can only
add alerts, so one that was raised stands.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from canvaslake.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from canvaslake.operators.prepare import known_user
from canvaslake.streaming.placements import exact_headers, placement_stream

COOLDOWN_MICROS = 5 * MICROS_PER_MINUTE
USER_GROUPS = 16  # an hour of the busiest edition then is about 100,000 placements a state
PLACEMENT = ["edition", "user_id", "us", "coordinate", "pixel_color"]  # also the order of a user's placements


def cooldown_alerts(
    placements: DataFrame, cooldown_micros: int = COOLDOWN_MICROS, watermark: str | None = None, user_groups: int = USER_GROUPS
) -> DataFrame:
    """Every placement that follows another of its user within the cooldown, once.

    ``placements`` is a stream of canonical placements with their ``edition``; exact
    repeats count once, and rows without a time or a user raise no alert.  Without a
    ``watermark`` (such as ``"1 day"``) rows may be late by any time and all state is
    kept.  With one, later rows are ignored, and a slot's state is dropped when the
    watermark has passed it.  Users are dealt into ``user_groups`` for each slot.
    """
    slot_micros = max(cooldown_micros, MICROS_PER_HOUR)
    rows = placements.where(F.col("timestamp_utc").isNotNull() & known_user())
    if watermark:
        rows = rows.withWatermark("timestamp_utc", watermark)
    us = F.unix_micros("timestamp_utc")
    slot = F.floor(us / slot_micros)
    is_near_end = F.pmod(us, F.lit(slot_micros)) > slot_micros - cooldown_micros
    slots = F.when(is_near_end, F.array(slot, slot + 1)).otherwise(F.array(slot))
    group = F.pmod(F.xxhash64("edition", "user_id"), F.lit(user_groups))
    rows = rows.select("edition", "user_id", "timestamp_utc", us.alias("us"), "coordinate", "pixel_color", group.alias("users"), F.explode(slots).alias("slot"))

    def raise_alerts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        start = key[1] * slot_micros
        seen = [pickle.loads(state.get[0])] if state.exists else []
        placed = pd.concat([*seen, *(frame[PLACEMENT].assign(alerted=False) for frame in frames)], ignore_index=True)
        # Of repeats the first is kept, which knows whether its alert was raised.
        placed = placed.drop_duplicates(PLACEMENT).sort_values(PLACEMENT, na_position="first", ignore_index=True)
        before = placed.shift()
        soon = (placed["edition"] == before["edition"]) & (placed["user_id"] == before["user_id"]) & (placed["us"].diff() < cooldown_micros)
        found = placed[soon & (placed["us"] >= start) & ~placed["alerted"]]
        placed.loc[found.index, "alerted"] = True
        state.update((pickle.dumps(placed),))
        if watermark:
            state.setTimeoutTimestamp(int(start + slot_micros + cooldown_micros) // 1000)
        if len(found):
            yield found[PLACEMENT]

    alerts = rows.groupBy("users", "slot").applyInPandasWithState(
        raise_alerts, "edition string, user_id string, us long, coordinate string, pixel_color string", "seen binary", "append",
        GroupStateTimeout.EventTimeTimeout if watermark else GroupStateTimeout.NoTimeout,
    )
    return alerts.select("edition", F.timestamp_micros("us").alias("timestamp_utc"), "user_id", "pixel_color", "coordinate")


def run_cooldown_alerts(
    spark: SparkSession, folders: dict[str, str], sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, **settings
) -> DataFrame:
    """Append the alerts about arriving shard files to a Parquet table, batch by batch, and return the table.

    A restart goes on where the stream stopped: no alert is lost or repeated.
    ``settings`` go to ``cooldown_alerts``.
    """
    alerts = cooldown_alerts(placement_stream(spark, folders, max_files_per_trigger), **settings)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with exact_headers(spark):
        query = writer.start(sink)
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(sink)


# Reference query: after the whole stream, the placements that ``cooldown_violations`` counts.
COOLDOWN_ALERTS_SQL = """
, d AS (SELECT DISTINCT edition, timestamp_utc, user_id, pixel_color, coordinate FROM p WHERE timestamp_utc IS NOT NULL AND user_id <> '')
SELECT edition, timestamp_utc, user_id, pixel_color, coordinate
FROM (SELECT *, lag(timestamp_utc) OVER (PARTITION BY edition, user_id ORDER BY timestamp_utc, coordinate NULLS FIRST, pixel_color NULLS FIRST) AS t FROM d)
WHERE epoch_us(timestamp_utc) - epoch_us(t) < 300000000
"""
