"""Bursts equal the cheapest of all possible courses of states."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby, product

import pytest

from canvaslake.operators.bursts import cheapest_bursts, tile_bursts


def _by_trying_all(counts: list[int], factor: float) -> list[tuple[int, int, int]]:
    n, total = len(counts), sum(counts)
    best = None
    for states in product((0, 1), repeat=n):
        cost = sum(q - k * math.log(q) for k, q in zip(counts, (total / n * factor**state for state in states), strict=True))
        cost += math.log(n) * sum(b > a for a, b in zip((0, *states), states, strict=False))
        if best is None or (round(cost, 7), sum(states)) < best[:2]:
            best = (round(cost, 7), sum(states), states)
    runs = [[i for i, _ in run] for state, run in groupby(enumerate(best[2]), key=lambda x: x[1]) if state]
    return [(run[0], run[-1], sum(counts[run[0] : run[-1] + 1])) for run in runs]


@pytest.mark.parametrize("factor", [1.5, 2.0, 4.0])
def test_bursts_are_the_cheapest(factor):
    draw = random.Random(5)
    some = 0
    for _ in range(60):
        counts = [draw.choice([0, 0, 1, 2, 9, 30]) for _ in range(10)]
        counts[draw.randrange(10)] += 1
        busy = [i for i, k in enumerate(counts) if k]
        found = cheapest_bursts(busy, [counts[i] for i in busy], 10, factor)
        assert found == _by_trying_all(counts, factor), counts
        some += bool(found)
    assert some > 20


def test_bursts_of_tiles(spark):
    start = dt.datetime(2022, 4, 2, 10)
    rows = [("e", start + dt.timedelta(minutes=30, seconds=i), "u", "#FFFFFF", f"{100 + i % 9},5") for i in range(100)]
    rows += [("e", start + dt.timedelta(minutes=i), "u", None, "5,5") for i in range(60)] + [("e", start - dt.timedelta(days=1), "u", None, "5,5")] * 50
    p = spark.createDataFrame([*rows, ("e", None, "u", None, "5,5"), ("e", start, "u", None, None)], "edition string, timestamp_utc timestamp, user_id string, pixel_color string, coordinate string")
    (found,) = tile_bursts(p, windows={"e": ("2022-04-02 10:00:00", "2022-04-02 11:00:00")}).collect()
    assert tuple(found) == ("e", 1, 0, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=32), 100)
