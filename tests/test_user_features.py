"""Behaviour features of users come from one pass over the placements.  The placements are made up for the test."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

from canvaslake.operators.users import user_features
from canvaslake.session import checkpoint_root


def test_features_of_repeated_and_untimed_rows_without_a_stored_copy(spark):
    at = lambda minute: datetime(2022, 4, 1, 13, minute)
    rows = [("2022", at(0), "a", "#000000", "1,1"), ("2022", at(2), "a", "#FFFFFF", "4,5"), ("2022", None, "a", "#000000", "1,1")]
    p = spark.createDataFrame(rows * 2, "edition string, timestamp_utc timestamp, user_id string, pixel_color string, coordinate string")
    root = Path(urlparse(checkpoint_root(spark)).path)
    stored = set(root.rglob("part-*"))
    (f,) = user_features(p).collect()
    assert (f.placements, f.mean_gap_s, f.fast_share, f.pixels, f.colours, f.span) == (3, 120.0, 1.0, 2, 2, 5.0)
    assert not set(root.rglob("part-*")) - stored
