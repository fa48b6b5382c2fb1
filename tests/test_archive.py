"""The ordered archive holds every placement once, in order, in shards of equal size."""

from __future__ import annotations

import datetime as dt
import glob
import random

from canvaslake.operators.normalize import normalize_hex
from canvaslake.sinks.archive import write_ordered_archive
from canvaslake.sources.shards import scan_layout
from tests.conftest import as_multiset

SCHEMA = "timestamp_utc timestamp, user_id string, pixel_color string, coordinate string"


def _key(row):
    return [(x is None, x if x is None else x.encode() if isinstance(x, str) else x) for x in row]


def test_archive(spark, tmp_dir):
    draw = random.Random(6)
    start = dt.datetime(2022, 4, 1)
    times = [None, *(start + dt.timedelta(microseconds=draw.randrange(10**9)) for _ in range(40))]
    texts = [None, "", "a", "B", "é", 'say "x", y', " pad ", "two\nlines"]
    rows = [(draw.choice(times), draw.choice(texts), draw.choice(texts), draw.choice(texts)) for _ in range(500)] + [(start, "bot", "x", "1,1")] * 200
    found = write_ordered_archive(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{tmp_dir}/archive", 9).orderBy("position").collect()
    wanted = sorted(rows, key=lambda r: [(a, b if b is not None else 0) for a, b in _key(r)])
    assert [tuple(r)[2:] for r in found] == wanted
    assert [(r.shard, r.position) for r in found] == [(i * 9 // 700, i) for i in range(700)]
    for shard in range(9):
        (path,) = glob.glob(f"{tmp_dir}/archive/shard={shard}/*.csv.gz")
        stored = normalize_hex(scan_layout(spark, [path], "hex", multi_line=True)).collect()
        own = [tuple(r)[2:] for r in found if r.shard == shard]
        assert as_multiset(tuple(r)[-4:] for r in stored) == as_multiset(own)
        assert [r.timestamp_utc for r in stored] == [r[0] for r in own]


def test_empty_archive(spark, tmp_dir):
    assert write_ordered_archive(spark.createDataFrame([], SCHEMA), f"{tmp_dir}/archive").collect() == []
