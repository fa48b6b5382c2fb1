"""The sliced previous-row helper equals a plain window; exact quantiles equal a sorted list."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canvaslake.operators.quantiles import exact_quantiles
from canvaslake.operators.sequence import with_neighbour, with_previous, with_slices


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    # One hot key with most rows, a few ordinary keys, ties on time, nulls in a carried column.
    for key, n in (("hot", 400), ("a", 30), ("b", 5), ("c", 1)):
        for _ in range(n):
            t = 1_650_000_000_000_000 + rnd.randrange(0, 6 * 3600) * 1_000_000
            colour = rnd.choice(["#000000", "#FFFFFF", None])
            rows.append((key, t, colour))
    return rows


def _frame(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, colour string")
    return df.withColumn("ts", F.timestamp_micros("t")).drop("t")


@pytest.mark.parametrize("task_rows", [1_000_000, 100, 1], ids=["no busy key", "one busy key", "all keys busy"])
def test_with_previous_equals_lag(spark, task_rows):
    df = _frame(spark)
    sliced = with_previous(df, keys=["k"], order=["ts"], carry=["colour", "ts"], task_rows=task_rows)
    w = Window.partitionBy("k").orderBy("ts", "colour")
    plain = df.select("*", F.lag("colour").over(w).alias("prev_colour"), F.lag("ts").over(w).alias("prev_ts"))
    cols = ["k", "ts", "colour", "prev_colour", "prev_ts"]
    got = sorted(map(tuple, sliced.select(cols).collect()), key=str)
    want = sorted(map(tuple, plain.select(cols).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("task_rows", [1_000_000, 100, 1])
def test_following_rows_equal_lead(spark, task_rows):
    df = _frame(spark)
    rows = with_slices(df, ["k"], "ts", task_rows)
    got = with_neighbour(rows, ["k"], order=["ts"], carry=["colour"], following=True).select("k", "ts", "colour", "next_colour")
    w = Window.partitionBy("k").orderBy("ts", "colour")
    want = df.select("k", "ts", "colour", F.lead("colour").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_exact_quantiles_match_sorted_values(spark):
    rnd = random.Random(11)
    values = [("g1", rnd.choice([0, 1, 5, 5, 5, 2**21 + 3, rnd.randrange(0, 10**9)])) for _ in range(700)]
    values += [("g2", v) for v in (7, 7, 7)]
    df = spark.createDataFrame(values, "g string, v long")
    qs = (0.5, 0.9, 0.99)
    got = {(r.g, r.q): (r.value, r.n) for r in exact_quantiles(df, ["g"], "v", qs, shift=20).collect()}
    for g in ("g1", "g2"):
        vs = sorted(v for k, v in values if k == g)
        for q in qs:
            rank = max(1, math.ceil(round(q * len(vs), 9)))
            assert got[(g, q)] == (vs[rank - 1], len(vs))


@pytest.mark.parametrize("task_rows", [1_000_000, 100, 1])
def test_repeats_are_dropped_in_the_sorted_rows(spark, task_rows):
    df = _frame(spark)
    got = with_previous(df.union(df), ["k"], order=["ts"], carry=["ts"], distinct_on=["k", "ts", "colour"], task_rows=task_rows)
    want = df.distinct().select("*", F.lag("ts").over(Window.partitionBy("k").orderBy("ts", "colour")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    if task_rows == 1_000_000:
        assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
