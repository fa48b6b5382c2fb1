"""Hard negatives equal a comparison of all rows.  The vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvaslake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_brute_force(rows, is_anchor, most=5):
    kept = {k: (y, [math.floor(256 * float(np.float32(x))) for x in v]) for k, v, y, _ in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, kept):
        label, vector = kept[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, y) for k, (y, v) in kept.items() if k != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:most]:
            near = [(k, -n) for n, k, y in scored if y != label and 80 * -p <= 100 * -n <= 100 * -p][:most]
            out |= {(a, positive, i, k, -p, n) for i, (k, n) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("sizes", [(1 << 20, 256), (640, 3)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", sizes[0])
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", sizes[1])
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.1, (4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.1, 20)).tolist(), int(i % 4 if i % 5 else rng.integers(4)), "x") for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], i % 2, None) for i in range(60)]  # repeated vectors: ties
    rows += [(500, None, 1, ""), (501, [0.1, None], 1, ""), (502, [math.nan] * 20, 1, ""), (503, [math.inf] * 20, 1, ""), (504, rows[0][1], None, "")]
    rows += [(505, [0.3, 0.2], 2, ""), (510, [], 3, ""), (520, [0.0] * 20, 1, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == by_brute_force(rows, lambda k: k % 10 == 0)


def test_large_components_are_exact(spark):
    rows = [(0, [3e6, 1.0], 0, ""), (1, [3e6, 1.0], 0, ""), (2, [3e6, 0.99], 1, ""), (3, [3e6, 1.01], 1, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert set(map(tuple, found)) == by_brute_force(rows, lambda k: k == 0)


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
