"""Manifests from URL templates, and loads of the shards they name."""

from __future__ import annotations

import io

import pytest

from canvaslake.__main__ import main
from canvaslake.sources.manifest import Source, manifest_changes, manifest_from_templates
from canvaslake.sources.shards import ingest_shards
from canvaslake.streaming.placements import run_fact_append
from tests.test_io import HEX_HEADER

DAY = "2027-01-09"


def _shard(tmp_dir, name: str, header: str, lines: list[str]) -> None:
    with open(f"{tmp_dir}/{name}.csv", "w", encoding="utf-8") as file:
        file.write("\n".join([header, *lines]) + "\n")


def test_numbers_fill_every_place_of_a_template(spark):
    sources = [Source("one {:02}", "u/{:03}", "indexed"), Source("{:02}", "u/{:03}/100%/{:01}.csv", "hex", 99, 101)]
    assert sorted(map(tuple, manifest_from_templates(spark, sources).collect())) == [
        ("100", "u/100/100%/100.csv", "hex"), ("101", "u/101/100%/101.csv", "hex"), ("99", "u/099/100%/99.csv", "hex"), ("one {:02}", "u/{:03}", "indexed"),
    ]


def test_shards_of_one_name_are_refused(spark):
    with pytest.raises(ValueError, match="07"):
        manifest_from_templates(spark, [Source("07", "a", "hex"), Source("{:02}", "b{:02}", "hex", 5, 9)])


def test_changes_between_manifests(spark):
    table = lambda rows: spark.createDataFrame(rows, "name string, url string, layout string")
    new, old = table([("a", "u", "hex"), ("b", "u", "hex"), ("c", "u", "hex")]), table([("b", "v", "hex"), ("c", "u", "hex"), ("d", "u", "hex")])
    assert sorted(map(tuple, manifest_changes(new, old).collect())) == [
        ("a", "u", "hex", "new"), ("b", "u", "hex", "changed"), ("c", "u", "hex", "same"), ("d", "u", "hex", "dropped"),
    ]


def test_command_line_writes_a_manifest(spark, tmp_dir):
    assert main(["manifest", tmp_dir, "--source", "2017", "u.csv", "indexed", "--source", "{:02}", "u{:02}.csv", "hex", "0-2"]) == 0
    assert [r.url for r in spark.read.parquet(f"{tmp_dir}/shard_manifest.parquet").orderBy("url").collect()] == ["u.csv", "u00.csv", "u01.csv", "u02.csv"]


def test_streams_keep_line_breaks_in_values(spark, tmp_dir, tmp_path):
    _shard(tmp_path, "00", HEX_HEADER, ['2022-04-01 13:00:00 UTC,"two\nlines",#FFFFFF,"1,2"'])
    rows = run_fact_append(spark, {"hex": str(tmp_path)}, f"{tmp_dir}/fact", f"{tmp_dir}/progress").collect()
    assert [r.user_id for r in rows] == ["two\nlines"]


@pytest.mark.parametrize(("announced", "error"), [(None, None), (8, None), (9, "OSError: 8 of 9 bytes arrived")])
def test_shards_arrive_through_any_client(spark, tmp_dir, announced, error):
    """A byte stream stands in for a web server's answer."""
    manifest = spark.createDataFrame([("00", "https://host.invalid/00.csv", "hex")], "name string, url string, layout string")
    status = ingest_shards(spark, manifest, tmp_dir, DAY, opener=lambda url: (io.BytesIO(b"a,b\n1,2\n"), announced)).collect()
    assert [(r.error, r.bytes) for r in status] == [(error, None if error else 8)]
