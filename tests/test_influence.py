"""Ranks of users by whom they painted over equal those computed in memory."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from canvaslake.operators.influence import overpaint_pairs, overpaint_rank

SCHEMA = "edition string, timestamp_utc timestamp, user_id string, pixel_color string, coordinate string"


def _expected(rows):
    pixels, pairs = defaultdict(list), defaultdict(Counter)
    for edition, time, user, colour, place in set(rows):
        if time is not None and place != "?":
            pixels[edition, place].append((time, colour.upper(), user is not None, user or "", user))
    for (edition, _), own in pixels.items():
        own.sort(key=lambda r: r[:4])
        for before, after in zip(own, own[1:]):
            if before[1] != after[1] and before[4] and after[4] and before[4] != after[4]:
                pairs[edition][before[4], after[4]] += 1
    out = {}
    for edition, w in pairs.items():
        users = {u for pair in w for u in pair}
        over, under = Counter(), Counter()
        for (a, b), n in w.items():
            over[b] += n
            under[a] += n
        rank = dict.fromkeys(users, 1 / len(users))
        for _ in range(300):
            loose = sum(rank[u] for u in users if not under[u])
            new = {u: (0.15 + 0.85 * loose) / len(users) for u in users}
            for (a, b), n in w.items():
                new[b] += 0.85 * rank[a] * n / under[a]
            rank = new
        out |= {(edition, u): (over[u], under[u], rank[u]) for u in users}
    return out


def test_ranks_equal_those_in_memory(spark):
    draw = random.Random(3)
    users = [None, "", *(f"u{i}" for i in range(25))]
    start = dt.datetime(2022, 4, 1)
    rows = [
        (draw.choice("ab"), start + dt.timedelta(seconds=draw.randrange(400)), users[min(draw.randrange(27), draw.randrange(27))],
         draw.choice(["#000000", "#ffffff", "#FF4500"]), f"{draw.randrange(5)},{draw.randrange(5)}")
        for _ in range(900)
    ]
    rows += rows[:50] + [("a", None, "u1", "#000000", "1,1"), ("a", start, "u2", "#000000", "?")]
    found = {(r.edition, r.user_id): (r.overpaints, r.overpainted, r.rank) for r in overpaint_rank(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _expected(rows)
    assert found.keys() == expected.keys()
    for key, (over, under, rank) in expected.items():
        assert found[key] == (over, under, pytest.approx(rank, rel=1e-3))
    assert sum(x[2] for key, x in found.items() if key[0] == "a") == pytest.approx(1)


def test_no_pairs_no_ranks(spark):
    assert overpaint_rank(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_hold_no_names(spark):
    pairs = overpaint_pairs(spark.createDataFrame([], SCHEMA))
    assert dict(pairs.dtypes) == {"edition": "string", "a": "bigint", "b": "bigint", "w": "bigint"}
