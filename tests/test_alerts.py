"""Cooldown alerts are raised once, whatever the order of arrival.  The placements are made up for the test."""

from __future__ import annotations

from canvaslake.streaming.alerts import run_cooldown_alerts
from tests.test_streaming import _shard

LINES = [
    '2022-04-01 12:58:00 UTC,a,#FFFFFF,"1,1"', '2022-04-01 13:02:59 UTC,a,#FFFFFF,"1,1"',  # over the hour
    '2022-04-01 13:07:59 UTC,a,#FFFFFF,"1,1"',  # just in time
    '2022-04-01 12:00:00 UTC,b,#FFFFFF,"1,1"', '2022-04-01 12:00:00 UTC,b,#FFFFFF,"1,1"',  # a repeat
    '2022-04-01 12:00:00 UTC,b,,"1,1"', '2022-04-01 12:00:00 UTC,,#FFFFFF,"1,1"', 'not-a-time,b,#FFFFFF,"1,1"',
    '2022-04-01 13:00:00 UTC,c,#000000,"5,5"', '2022-04-01 13:04:00 UTC,c,#000000,"5,5"',
]
ALERTS = {("a", "13:02:59"), ("b", "12:00:00"), ("c", "13:04:00")}


def _found(table) -> list:
    return sorted((r.user_id, r.timestamp_utc.strftime("%H:%M:%S")) for r in table.collect())


def test_each_alert_is_raised_once_across_restarts(spark, tmp_dir):
    for order, lines in enumerate((LINES, LINES[::-1])):
        folder, run = f"{tmp_dir}/in{order}", lambda: run_cooldown_alerts(spark, {"hex": folder}, f"{tmp_dir}/sink{order}", f"{tmp_dir}/progress{order}", max_files_per_trigger=1)
        for i in range(0, len(lines), 4):
            _shard(folder, f"{i:02}", lines[i : i + 4], 1_700_000_000 + i)
            run()
        _shard(folder, "90", lines[:3], 1_700_000_100)
        assert _found(run()) == sorted(ALERTS)


def test_watermark_drops_rows_that_are_too_late(spark, tmp_dir):
    run = lambda: run_cooldown_alerts(spark, {"hex": f"{tmp_dir}/in"}, f"{tmp_dir}/sink", f"{tmp_dir}/progress", watermark="1 hour")
    for i, line in enumerate(['2022-04-01 13:00:00 UTC,c,#000000,"5,5"', '2022-04-03 13:04:00 UTC,d,#000000,"5,5"', '2022-04-01 13:04:00 UTC,c,#000000,"5,5"']):
        _shard(f"{tmp_dir}/in", f"{i:02}", [line], 1_700_000_000 + i)
        found = run()
    assert _found(found) == []


def test_users_share_states(spark, tmp_dir):
    _shard(f"{tmp_dir}/in", "00", [f'2022-04-01 13:{m}:00 UTC,user{i},#000000,"5,5"' for i in range(100) for m in (10, 12)], 1_700_000_000)
    alerts = run_cooldown_alerts(spark, {"hex": f"{tmp_dir}/in"}, f"{tmp_dir}/sink", f"{tmp_dir}/progress")
    assert _found(alerts) == sorted((f"user{i}", "13:12:00") for i in range(100))
    assert spark.read.format("statestore").load(f"{tmp_dir}/progress").count() <= 16
