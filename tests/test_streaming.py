"""Streams over small shard files: restarts neither lose nor double rows; late rows never win."""

from __future__ import annotations

import os

import pytest

from canvaslake.streaming import placements as streams

HEX_HEADER = "timestamp,user_id,pixel_color,coordinate"


def _shard(folder: str, name: str, lines: list[str], mtime: float) -> None:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}.csv"
    with open(path, "w") as fh:
        fh.write(HEX_HEADER + "\n" + "\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


# Placements made up for the tests; shard 01 carries a row older than shard 00's newest (a late row).
SHARD_00 = [
    '2022-04-01 12:00:00 UTC,a,#FFFFFF,"1,1"',
    '2022-04-01 12:00:00 UTC,a,#FFFFFF,"1,1"',
    '2022-04-01 12:05:00 UTC,b,#000000,"1,1"',
    '2022-04-01 12:00:30 UTC,"",#FFFFFF,"2,2"',
]
SHARD_01 = [
    '2022-04-01 12:01:00 UTC,c,#FF0000,"1,1"',
    '2022-04-01 12:06:00 UTC,c,#ff0000,"2,2"',
    'not-a-time,d,#00FF00,"3,3"',
]


def test_fact_append_survives_restarts(spark, tmp_dir):
    folder = f"{tmp_dir}/in/hex"
    sink, ckpt = f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    _shard(folder, "00", SHARD_00, 1_700_000_000)
    first = streams.run_fact_append(spark, {"hex": folder}, sink, ckpt, max_files_per_trigger=1)
    assert first.count() == 4
    streams.run_fact_append(spark, {"hex": folder}, sink, ckpt, max_files_per_trigger=1)
    _shard(folder, "01", SHARD_01, 1_700_000_100)
    out = streams.run_fact_append(spark, {"hex": folder}, sink, ckpt, max_files_per_trigger=1)
    rows = out.collect()
    assert len(rows) == 7
    assert sorted(r.shard for r in rows) == ["00"] * 4 + ["01"] * 3
    assert sum(1 for r in rows if r.user_id == "") == 1
    assert sum(1 for r in rows if r.timestamp_utc is None) == 1


def test_canvas_state_ignores_late_rows(spark, tmp_dir):
    folder = f"{tmp_dir}/in/hex"
    _shard(folder, "00", SHARD_00, 1_700_000_000)
    _shard(folder, "01", SHARD_01, 1_700_000_100)
    state = streams.run_canvas_state(spark, {"hex": folder}, f"{tmp_dir}/state", f"{tmp_dir}/ckpt",
                                     max_files_per_trigger=1)
    got = {(r.x, r.y): (r.colour, r.user_id) for r in state.collect()}
    assert got == {(1, 1): ("#000000", "b"), (2, 2): ("#FF0000", "c")}


def test_minute_counts_and_user_totals(spark, tmp_dir):
    folder = f"{tmp_dir}/in/hex"
    _shard(folder, "00", SHARD_00, 1_700_000_000)
    _shard(folder, "01", SHARD_01, 1_700_000_100)
    minutes = streams.run_minute_counts(spark, {"hex": folder}, f"{tmp_dir}/m", f"{tmp_dir}/mc", max_files_per_trigger=1)
    got = {r.window_start.strftime("%H:%M"): r.placements for r in minutes.collect()}
    assert got == {"12:00": 3, "12:01": 1, "12:05": 1, "12:06": 1}
    totals = streams.run_user_totals(spark, {"hex": folder}, f"{tmp_dir}/u", f"{tmp_dir}/uc", max_files_per_trigger=1)
    got = {r.user_id: r.placements for r in totals.collect()}
    assert got == {"a": 2, "b": 1, "c": 2, "d": 1}


@pytest.mark.parametrize("header", ["user_id,timestamp,pixel_color,coordinate", "Timestamp,user_id,pixel_color,coordinate"])
def test_wrong_header_stops_the_stream(spark, tmp_dir, header):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/07.csv", "w") as fh:
        fh.write("\n".join([header, *SHARD_00]))
    with pytest.raises(Exception, match="07.csv"):
        streams.run_fact_append(spark, {"hex": f"{tmp_dir}/in"}, f"{tmp_dir}/sink", f"{tmp_dir}/ckpt")


def test_merged_states_replace_earlier_batches(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    for i in range(5):
        _shard(f"{tmp_dir}/in", f"{i:02}", [f'2022-04-01 12:0{i}:00 UTC,u{i // 2},#FFFFFF,"1,1"'], 1_700_000_000 + i)
    totals = streams.run_user_totals(spark, {"hex": f"{tmp_dir}/in"}, f"{tmp_dir}/u", f"{tmp_dir}/c", max_files_per_trigger=1)
    assert {r.user_id: r.placements for r in totals.collect()} == {"u0": 2, "u1": 2, "u2": 1}
    assert len({os.path.dirname(f) for f in totals.inputFiles()}) == 2
