"""Round trips through CSV and Parquet, header checks, snapshots, merges and the load."""

from __future__ import annotations

import glob
import gzip
import io
import os

import pytest
from canvaslake.sinks.star import HASH_MASK, read_star_schema, write_star_schema
from canvaslake.sources.fs import open_store
from canvaslake.sources.shards import HeaderMismatch, copy_whole, require_valid_headers, scan_layout, validate_raw_header

HEX_HEADER = "timestamp,user_id,pixel_color,coordinate"
INDEXED_HEADER = "ts,user_hash,x_coordinate,y_coordinate,color"
# Raw rows made up for the tests, with the awkward values a shard can hold.
HEX_ROWS = [
    ("2022-04-01 12:45:00.1 UTC", "a", "#FFFFFF", "1,2"),
    ("2022-04-01 12:45:00.1 UTC", "a", "#FFFFFF", "1,2"),
    ("2022-04-01 12:46:00 UTC", " padded ", '#"q"', "3,4"),
    ("not-a-time", "", None, ""),
    (None, "b", "#ff4500", "1,2,3,4"),
]
INDEXED_ROWS = [
    ("2017-04-01 10:00:00 UTC", "u1", "007", "9", "3"),
    ("2017-04-01 10:00:01 UTC", None, None, "5", " 5"),
]


def _write(path: str, header: str, rows, compress: bool = False) -> str:
    import csv

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    buf.write(header + "\n")
    for r in rows:
        writer.writerow(["" if v is None else v for v in r])
    data = buf.getvalue().encode()
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)
    return path


def test_gzip_and_plain_reads_agree(spark, tmp_dir):
    plain = _write(f"{tmp_dir}/plain/00.csv", HEX_HEADER, HEX_ROWS)
    gz1 = _write(f"{tmp_dir}/gz/00.csv.gzip", HEX_HEADER, HEX_ROWS, compress=True)
    gz2 = _write(f"{tmp_dir}/gz/01.csv.gz", HEX_HEADER, HEX_ROWS, compress=True)
    a = scan_layout(spark, [plain], "hex").collect()
    b = scan_layout(spark, [gz1], "hex").collect()
    c = scan_layout(spark, [gz2], "hex").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str) == sorted(map(tuple, c), key=str)
    assert len(a) == len(HEX_ROWS)


def test_swapped_header_fails_the_read(spark, tmp_dir):
    bad = _write(f"{tmp_dir}/bad/03.csv", "user_id,timestamp,pixel_color,coordinate", HEX_ROWS)
    with pytest.raises(Exception) as info:
        scan_layout(spark, [bad], "hex").collect()
    assert "03.csv" in str(info.value)


def test_gzip_name_with_plain_bytes_fails(spark, tmp_dir):
    path = f"{tmp_dir}/fake/05.csv.gzip"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(HEX_HEADER + "\n2022-04-01 12:45:00 UTC,a,#FFFFFF,\"1,2\"\n")
    with pytest.raises(Exception):
        scan_layout(spark, [path], "hex").collect()


def test_header_report_and_refusal(spark, tmp_dir):
    good = _write(f"{tmp_dir}/h/00.csv.gz", HEX_HEADER, HEX_ROWS, compress=True)
    renamed = _write(f"{tmp_dir}/h/01.csv", "Timestamp,user_id,pixel_color,coordinate", HEX_ROWS)
    extra = _write(f"{tmp_dir}/h/2017.csv", INDEXED_HEADER + ",extra", INDEXED_ROWS)
    files = spark.createDataFrame(
        [("00", "hex", good), ("01", "hex", renamed), ("2017", "indexed", extra)], "shard string, layout string, path string"
    )
    report = {r.shard: r for r in validate_raw_header(files).collect()}
    assert report["00"].ok and not report["01"].ok and not report["2017"].ok
    assert report["2017"].found == INDEXED_HEADER + ",extra"
    with pytest.raises(HeaderMismatch):
        require_valid_headers(validate_raw_header(files))


def _manifest(spark, tmp_dir, with_missing: bool = False):
    remote = f"{tmp_dir}/remote"
    _write(f"{remote}/00.csv.gzip", HEX_HEADER, HEX_ROWS[:3], compress=True)
    _write(f"{remote}/01.csv.gz", HEX_HEADER, HEX_ROWS[3:], compress=True)
    _write(f"{remote}/2017.csv", INDEXED_HEADER, INDEXED_ROWS)
    rows = [
        ("00", f"file://{remote}/00.csv.gzip", "hex"),
        ("01", f"file://{remote}/01.csv.gz", "hex"),
        ("2017", f"file://{remote}/2017.csv", "indexed"),
    ]
    if with_missing:
        rows.append(("02", f"file://{remote}/02.csv.gzip", "hex"))
    return spark.createDataFrame(rows, "name string, url string, layout string")


def test_download_that_falls_short_is_refused():
    packed = gzip.compress(b"a,b\n1,2\n" * 1000)
    copy_whole(io.BytesIO(packed), len(packed), out := io.BytesIO(), unpack=True)
    assert out.getvalue() == b"a,b\n1,2\n" * 1000
    with pytest.raises(OSError):
        copy_whole(io.BytesIO(b"half"), 8, io.BytesIO())
    with pytest.raises(EOFError):
        copy_whole(io.BytesIO(packed[:-20]), None, io.BytesIO(), unpack=True)


def test_stores_are_chosen_by_uri(tmp_dir):
    assert open_store(tmp_dir)[1] == open_store(f"file://{tmp_dir}")[1] == open_store(f"file:{tmp_dir}")[1] == tmp_dir
    with pytest.raises(Exception):
        open_store("unknown://bucket/raw")


@pytest.mark.parametrize("mask", [HASH_MASK, 0x300], ids=["whole hash", "hashes that many values share"])
def test_star_schema_rebuilds_every_placement(spark, tmp_dir, mask):
    values = [None, "", "a", "A", " a", "é", "é", *[str(i) for i in range(40)]]
    rows = [(None, v, values[-i], "1,2") for i, v in enumerate(values)] * 2
    fact = spark.createDataFrame(rows, "timestamp_utc timestamp, user_id string, pixel_color string, coordinate string")
    write_star_schema(spark, fact, tmp_dir, mask)
    back = read_star_schema(spark, tmp_dir)
    assert sorted(map(tuple, back.select(*fact.columns).collect()), key=str) == sorted(rows, key=str)
    users = spark.read.parquet(f"{tmp_dir}/user_dimension").collect()
    assert len(users) == len({r.user_key for r in users}) == len({r.user_id for r in users}) == len(values) - 1
    assert back.where("user_key IS NULL").count() == 2
