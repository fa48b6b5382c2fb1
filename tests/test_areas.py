"""Placements laid out by area keep every row, in files of equal size that hold whole neighbourhoods."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from canvaslake.sinks.areas import write_by_area, z_order
from tests.conftest import as_multiset

SCHEMA = "edition string, timestamp_utc timestamp, user_id string, pixel_color string, coordinate string"


def test_curve(spark):
    points = [(0, 0), (1, 0), (0, 1), (3, 5), (9_999_999, 9_999_999), (2**31 - 1, 0)]
    rows = spark.createDataFrame(points, "x long, y long").select("x", "y", z_order(F.col("x"), F.col("y")).alias("z")).collect()
    assert all(r.z == sum((r.x >> i & 1) << 2 * i | (r.y >> i & 1) << 2 * i + 1 for i in range(31)) for r in rows)


def test_layout(spark, tmp_dir):
    draw, start, n = random.Random(5), dt.datetime(2022, 4, 1), 8
    place = lambda: draw.choice(["7,7", f"{draw.randrange(1000)},{draw.randrange(1000)}", "1,2,3,4", None])
    rows = [(draw.choice("ab"), draw.choice([None, start]), f"u{draw.randrange(9)}", "#000000", place()) for _ in range(3000)]
    found = write_by_area(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_dir}/areas", n).collect()
    assert as_multiset(tuple(r)[:5] for r in found) == as_multiset(rows)
    assert all((r.x is None) == (r.coordinate in (None, "1,2,3,4")) for r in found)
    assert set(Counter(r.file for r in found).values()) == {3000 // n}
    tiles = {(r.edition, r.x // 100, r.y // 100, r.file) for r in found if r.x is not None}
    assert len(tiles) <= n + len({t[:3] for t in tiles})


def test_empty_table(spark, tmp_dir):
    assert write_by_area(spark.createDataFrame([], SCHEMA), f"{tmp_dir}/areas").collect() == []
