"""Approximate and sampled results stay inside their error bounds; regions and scores behave."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from canvaslake.operators import activity, normalize, pixels, users
from canvaslake.operators.regions import same_colour_regions
from canvaslake.sources.tables import read_canvas
from tests.conftest import sf_dir


def _p(spark, folder="sf0.01"):
    return normalize.placements(*read_canvas(spark, sf_dir(folder)))


def test_approx_users_per_hour_within_bounds(spark):
    p = _p(spark)
    est = {(r.edition, r.hour): (r.users_est, r.placements) for r in activity.approx_users_per_hour(p).collect()}
    exact = {(r.edition, r.hour): (r.users, r.placements) for r in activity.distinct_users_per_hour(p).collect()}
    assert est.keys() == exact.keys()
    for key, (users, placements) in exact.items():
        got, got_placements = est[key]
        assert got_placements == placements
        if users == 0:
            assert got == 0
        else:
            assert abs(got - users) / users <= (0.05 if users >= 1000 else 0.10), key


def test_approx_gap_quantiles_rank_error(spark):
    p = _p(spark)
    gaps = defaultdict(list)
    for r in users.user_gaps(p).collect():
        gaps[r.edition].append(r.gap_us / 1e6)
    for r in users.approx_gap_quantiles(p).collect():
        values = sorted(gaps[r.edition])
        n = len(values)
        assert r.n_gaps == n
        lo = sum(1 for v in values if v < r.gap_est)
        hi = sum(1 for v in values if v <= r.gap_est)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_regions_match_union_find(spark):
    # A small hand-made canvas: two white regions split by a black column, one lone red pixel.
    rows = []
    for y in range(4):
        rows.append(("2022-04-01 12:00:00 UTC", "u", "#FFFFFF", f"0,{y}"))
        rows.append(("2022-04-01 12:00:00 UTC", "u", "#000000", f"1,{y}"))
        rows.append(("2022-04-01 12:00:00 UTC", "u", "#FFFFFF", f"2,{y}"))
    rows.append(("2022-04-01 12:00:00 UTC", "u", "#FF0000", "5,5"))
    rows.append(("2022-04-01 13:00:00 UTC", "v", "#FFFFFF", "1,3"))
    new = spark.createDataFrame([(*r, "00") for r in rows], "timestamp string, user_id string, pixel_color string, coordinate string, shard string")
    old = spark.createDataFrame([], "ts string, user_hash string, x_coordinate string, y_coordinate string, color string, shard string")
    got = sorted(tuple(r) for r in same_colour_regions(normalize.placements(old, new)).collect())
    assert got == [
        ("2022", 0, 0, "#FFFFFF", 9, 0, 2, 0, 3),
        ("2022", 1, 0, "#000000", 3, 1, 1, 0, 2),
        ("2022", 5, 5, "#FF0000", 1, 5, 5, 5, 5),
    ]


def test_bot_scores_and_clusters_single_out_a_machine(spark):
    # Made-up users: a machine placing every 10 seconds for an hour, and casual users every ~20 minutes.
    rows = []
    for i in range(360):
        s = 10 * i
        rows.append((f"2022-04-01 12:{s // 60 % 60:02d}:{s % 60:02d} UTC" if s < 3600 else None, "bot", "#000000",
                     f"{i % 7},{i % 5}"))
    for u in range(12):
        for k in range(5):
            minute = (k * 20 + u) % 60
            hour = 12 + (k * 20 + u) // 60
            rows.append((f"2022-04-01 {hour:02d}:{minute:02d}:{(u * 7) % 60:02d} UTC", f"casual{u}", "#FFFFFF",
                         f"{100 + u},{k}"))
    new = spark.createDataFrame([(*r, "00") for r in rows if r[0]],
                                "timestamp string, user_id string, pixel_color string, coordinate string, shard string")
    old = spark.createDataFrame([], "ts string, user_hash string, x_coordinate string, y_coordinate string, color string, shard string")
    p = normalize.placements(old, new)
    scores = {r.user_id: r.score for r in users.bot_account_scores(p).collect()}
    assert scores["bot"] == max(scores.values())
    assert scores["bot"] > 0.6 and all(v < 0.6 for k, v in scores.items() if k != "bot")
    clusters = {r.user_id: r.behaviour for r in users.user_behaviour_clusters(p, k=2).collect()}
    assert clusters["bot"] == "automated"
    assert all(v != "automated" for k, v in clusters.items() if k != "bot")


def test_odd_tables_run_every_estimate(spark):
    p = _p(spark, "odd")
    for df in (activity.approx_users_per_hour(p), users.approx_gap_quantiles(p)):
        df.collect()
    assert os.path.isdir(sf_dir("odd"))


def test_user_communities_match_union_find(spark):
    from canvaslake.operators.communities import user_communities

    # Made-up painters: a and b share pixel 1,1; b and c share 2,2; d paints alone; e shares with nobody.
    rows = [("a", "1,1"), ("b", "1,1"), ("b", "2,2"), ("c", "2,2"), ("c", "2,2"), ("d", "9,9"), ("e", "8,8"),
            ("", "1,1"), (None, "1,1"), ("f", "1,2,3,4")]
    new = spark.createDataFrame([("2022-04-01 12:00:00 UTC", u, "#FFFFFF", c, "00") for u, c in rows],
                                "timestamp string, user_id string, pixel_color string, coordinate string, shard string")
    old = spark.createDataFrame([("2017-04-01 10:00:00 UTC", "a", "1", "1", "0", "2017")],
                                "ts string, user_hash string, x_coordinate string, y_coordinate string, color string, shard string")
    got = sorted(tuple(r) for r in user_communities(normalize.placements(old, new)).collect())
    assert got == [("2022", "a", "a", 3), ("2022", "b", "a", 3), ("2022", "c", "a", 3)]
