"""Spells in which a part of the canvas was fought over, by a two-state burst model.

Each minute of a tile is either usual or part of a burst, and is the dearer the
worse its placements fit the state's rate; starting a burst has a price too.  The
cheapest course of states follows from dynamic programming over the minutes that
have placements, of which a tile has at most as many as its event lasted.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.functions import parse_timestamp
from canvaslake.functions.time import MICROS_PER_MINUTE
from canvaslake.layouts import EVENT_WINDOWS
from canvaslake.operators.prepare import with_point_and_colour

TILE_PIXELS = 100
_SAME = 1e-9  # costs that differ by less are equal


def cheapest_bursts(minutes: list[int], placements: list[int], n: int, factor: float) -> list[tuple[int, int, int]]:
    """First and last minute and placements of each burst, given the minutes (ascending) that have placements.

    Costs are relative to a course without bursts.  Equal ones are told apart by
    how many minutes are in bursts: the fewest win.
    """
    quiet = (factor - 1) * sum(placements) / n  # what a minute without placements costs in a burst
    better = lambda a, b: a if a[0] < b[0] - _SAME or (a[0] < b[0] + _SAME and a[1] < b[1]) else b
    # The best courses that are usual or in a burst at the present minute: cost, burst minutes, and the bursts, latest first.
    usual, burst, previous = (0.0, 0, None), (math.inf, 0, None), 0
    for minute, count in zip(minutes, placements, strict=True):
        before = better(burst, usual)
        gap = minute - previous
        cost = quiet - count * math.log(factor)
        started = (before[0] + math.log(n) + cost, before[1] + 1, (minute, minute, count, before[2]))
        if burst[2]:
            first, _, so_far, earlier = burst[2]
            started = better((burst[0] + (gap - 1) * quiet + cost, burst[1] + gap, (first, minute, so_far + count, earlier)), started)
        usual, burst, previous = before, started, minute
    found, node = [], better(burst, usual)[2]
    while node:
        *run, node = node
        found.append(tuple(run))
    return found[::-1]


def tile_bursts(p: DataFrame, factor: float = 2.0, windows: dict[str, tuple[str, str]] = EVENT_WINDOWS) -> DataFrame:
    """Bursts of every 100x100 tile within its edition's event: ``start_ts``, ``end_ts`` and placements.

    ``factor`` (above 1) is how many times its usual rate a tile has in a burst.
    """
    bounds = [(edition, *window) for edition, window in windows.items()]
    events = p.sparkSession.createDataFrame(bounds, "edition string, first string, last string").select(
        "edition", F.unix_micros(parse_timestamp("first")).alias("first"), F.unix_micros(parse_timestamp("last")).alias("last")
    )
    us = F.unix_micros("timestamp_utc")
    rows = with_point_and_colour(p).where("x IS NOT NULL").join(F.broadcast(events), "edition").where((us >= F.col("first")) & (us < F.col("last")))
    counts = rows.groupBy(
        "edition", F.expr(f"x div {TILE_PIXELS}").alias("tile_x"), F.expr(f"y div {TILE_PIXELS}").alias("tile_y"),
        "first", F.floor((F.col("last") - F.col("first")) / MICROS_PER_MINUTE).alias("n"), F.floor((us - F.col("first")) / MICROS_PER_MINUTE).alias("minute"),
    ).agg(F.count(F.lit(1)).alias("placements"))

    def bursts(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("minute")
        found = cheapest_bursts(tile["minute"].to_pylist(), tile["placements"].to_pylist(), tile["n"][0].as_py(), factor)
        start = tile["first"][0].as_py()
        values = [[start + first * MICROS_PER_MINUTE, start + (last + 1) * MICROS_PER_MINUTE, count] for first, last, count in found]
        columns = {key: [tile[key][0].as_py()] * len(found) for key in ("edition", "tile_x", "tile_y")}
        columns |= {name: [row[i] for row in values] for i, name in enumerate(("start", "stop", "placements"))}
        return pa.table({name: pa.array(x, pa.string() if name == "edition" else pa.int64()) for name, x in columns.items()})

    found = counts.groupBy("edition", "tile_x", "tile_y").applyInArrow(bursts, "edition string, tile_x long, tile_y long, start long, stop long, placements long")
    return found.select("edition", "tile_x", "tile_y", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("stop").alias("end_ts"), "placements")
